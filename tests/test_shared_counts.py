"""Reports over marks that are counted once, and over mark tables without repeated rows."""

from __future__ import annotations

import os

import pytest

from markstar.operators.aggregate import count_marks
from markstar.plans import breakdowns, loading, maintenance, pipelines, rankings
from markstar.sources.mart import Mart

from .helpers import rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def counted(spark, data_dir, tmp_path_factory):
    return count_marks(Mart(spark, os.path.join(data_dir, "odd")), str(tmp_path_factory.mktemp("counts") / "counts"))


@pytest.mark.parametrize("name", pipelines.REPORTS)
def test_reports_on_counts_equal_reports_on_marks(spark, data_dir, counted, name):
    report = pipelines.REPORTS[name]
    result = report(spark, counted)
    assert "/mark.parquet" not in _plan(result)
    assert rows_of(result) == rows_of(report(spark, os.path.join(data_dir, "odd")))


def test_reports_on_a_curated_mart_do_not_drop_copies_again(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    loading.load_marts(spark, root, scratch_dir).collect()
    report = breakdowns.avg_by_group(spark, scratch_dir)
    assert "hashpartitioning(mark_id" not in _plan(report) and "hashpartitioning(mark_id" in _plan(breakdowns.avg_by_group(spark, root))
    assert rows_of(report) == rows_of(breakdowns.avg_by_group(spark, root))


def test_recent_marks_of_any_number(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    many = rankings.recent_marks(spark, root, 1500)
    assert "WindowExec" not in _plan(many) and "hashpartitioning(mark_id" in _plan(many)
    rows = many.collect()
    assert [r.pos for r in rows] == list(range(1, 1501)) and len({r.mark_id for r in rows}) == 1500
    assert rows[:50] == rankings.recent_marks(spark, root, 50).collect()


def test_excellent_marks_are_cut_out_before_any_shuffle_by_key(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    rows = maintenance.copy_excellent_marks(spark, root, scratch_dir, k=7).collect()
    best = Mart(spark, root).all_marks("grade").filter("grade = 5").orderBy("mark_id").limit(7).collect()
    assert sorted(r.mark_id for r in rows) == [r.mark_id for r in best]

"""Restarts, reruns and small worked cases of the running totals, the archive restore, the
order of student edits, the change feed check and the filtered reports."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from markstar.operators.filters import Condition
from markstar.plans import archive, constraints, grids, maintenance, panel, pipelines, stats
from markstar.sources.mart import Mart
from markstar.sources.store import AppendTable
from markstar.streaming import running_totals

from .helpers import rows_of
from .test_reruns import _arrive, _staged_root


def test_change_stats_follow_any_arrival_order_and_restart(spark, data_dir, scratch_dir):
    root, files = _staged_root(data_dir, scratch_dir, "mark_change", 4, reverse=True)
    out = os.path.join(scratch_dir, "out")
    _arrive(root, "mark_change", files[:3])
    running_totals.stream_change_stats(spark, root, out, max_files_per_trigger=1)
    _arrive(root, "mark_change", files[3:])
    final = running_totals.stream_change_stats(spark, root, out, max_files_per_trigger=1)
    assert rows_of(final) == rows_of(stats.refresh_stats_for_changes(spark, root, os.path.join(scratch_dir, "batch")))
    # A batch writes its own students only.
    totals = AppendTable(spark, f"{out}/student_totals")
    assert len(totals.parts()) == 5
    start = spark.read.parquet(totals.part_path("start")).count()
    assert all(spark.read.parquet(totals.part_path(p)).count() < start for p in totals.parts() if p != "start")


def test_grid_survives_restart(spark, data_dir, scratch_dir):
    root, files = _staged_root(data_dir, scratch_dir, "mark", 3)
    out = os.path.join(scratch_dir, "out")
    _arrive(root, "mark", files[:1])
    running_totals.stream_group_subject_grid(spark, root, out)
    _arrive(root, "mark", files[1:])
    final = running_totals.stream_group_subject_grid(spark, root, out)
    assert rows_of(final) == rows_of(grids.dense_group_subject_grid(spark, root))


def test_restore_takes_back_what_the_archive_run_moved(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    archive.archive_move(spark, root, scratch_dir)
    span = {"first": dt.date(2000, 1, 1), "last": dt.date(2024, 6, 30)}
    restored = archive.archive_restore(spark, root, scratch_dir, **span)
    assert restored.count() > 0
    store = maintenance.MartStore(spark, root, scratch_dir, "check")
    in_span = F.col("on_date").between(F.lit(span["first"]), F.lit(span["last"]))
    marks = store.mark.read()
    assert marks.count() == marks.select("mark_id").distinct().count()
    before = Mart(spark, root).all_marks("on_date")
    assert before.filter(in_span).join(marks, "mark_id", "left_anti").count() == 0
    assert archive.dedupe_archive(store.archive().read()).filter(in_span).count() == 0
    assert archive.archive_restore(spark, root, scratch_dir, **span).count() == 0


def test_faultless_changes_are_kept_apart(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    broken = constraints.validate_mark_changes(spark, root, scratch_dir)
    valid = spark.read.parquet(f"{scratch_dir}/change_valid")
    ids = Mart(spark, root).changes.select("change_id").distinct()
    assert valid.join(broken, "change_id", "left_semi").count() == 0
    assert valid.count() + broken.select("change_id").distinct().count() == ids.count()


@pytest.mark.parametrize("condition", [Condition("grade", ">=", "good"), Condition("date", ">=", "20240901")])
def test_unreadable_conditions_are_reported(spark, data_dir, condition):
    with pytest.raises(ValueError):
        panel.filtered_reports(spark, os.path.join(data_dir, "odd"), [condition])


def test_reports_without_matching_marks_are_empty(spark, data_dir):
    none = [Condition("faculty", "contains", "no such faculty")]
    assert panel.filtered_reports(spark, os.path.join(data_dir, "odd"), none).count() == 0


def test_nightly_mart_holds_no_broken_mark(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    pipelines.nightly_mart_refresh(spark, root, scratch_dir)
    marks = Mart(spark, f"{scratch_dir}/mart").mark
    assert marks.count() > 0 and marks.filter("grade NOT BETWEEN 2 AND 5 OR on_date IS NULL").count() == 0

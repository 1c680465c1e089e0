"""A mark table divided by month: merged files, old months archived, reruns and readers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from markstar.plans.archive import archive_old_months
from markstar.plans.compaction import compact_months
from markstar.sources.monthly import MonthlyTable
from markstar.sources.schemas import SCHEMAS
from markstar.sources.store import AppendTable, list_dirs

MONTHS = [dt.date(2024, 5, 1), dt.date(2024, 6, 1), dt.date(2024, 7, 1), None]


def _marks(spark, first: int, n: int):
    """Marks made up for the test: every fourth without a date, the others from three months."""
    rows = [(i, None if i % 4 == 3 else dt.date(2024, 5 + i % 4, 1 + i % 28), i % 5, 1, 1, 1, 2 + i % 4, dt.datetime(2026, 1, 1))
            for i in range(first, first + n)]
    return spark.createDataFrame(rows, "mark_id long, on_date date, student_id long, group_id long, teacher_id long, "
                                       "subject_id long, grade int, loaded_at timestamp").select(*SCHEMAS["mark"].names)


@pytest.fixture()
def table(spark, scratch_dir):
    table = MonthlyTable(spark, f"{scratch_dir}/mark", SCHEMAS["mark"])
    for part in range(3):
        table.append(_marks(spark, 100 * part, 40).repartition(2))
    table.append(_marks(spark, 0, 4))  # repeated rows
    return table


def _rows(df) -> list[str]:
    return sorted(map(repr, df.collect()))


def test_merged_months_hold_the_same_rows(spark, table):
    rows, early = _rows(table.read()), table.read()
    report = {row.month_start: row for row in compact_months(table).collect()}
    assert set(report) == set(MONTHS) == set(table.months())
    assert all(row.n == 31 and row.files_before >= 4 and row.files_after == 1 for row in report.values())
    assert _rows(table.read()) == _rows(early) == rows and len(rows) == 124
    parts = list_dirs(spark, table.path)
    assert all(row.files_before == row.files_after == 1 for row in compact_months(table).collect())
    assert list_dirs(spark, table.path) == parts  # nothing was written
    table.append(_marks(spark, 500, 1))  # only this month is merged again
    assert {row.month_start: row.files_before for row in compact_months(table).collect()} == dict.fromkeys(MONTHS, 1) | {MONTHS[0]: 2}
    assert table.read().count() == 125


def test_large_months_keep_several_files(table):
    size = {row.month_start: row.bytes for row in table.layout().collect()}
    for row in compact_months(table, file_bytes=4000).collect():
        assert 1 <= row.files_after <= 1 + size[row.month_start] / 4000
    assert table.read().count() == 124


def test_a_stopped_merge_changes_nothing(spark, table, monkeypatch):
    rows = _rows(table.read())
    with monkeypatch.context() as stopped:
        stopped.setattr("markstar.sources.monthly.F.trunc", lambda *_: F.raise_error(F.lit("stopped for the test")).cast("date"))
        with pytest.raises(Exception, match="stopped for the test"):
            compact_months(table)
    assert _rows(table.read()) == rows
    table.append(_marks(spark, 900, 4))
    assert table.read().count() == 128
    assert compact_months(table).agg(F.sum("n")).first()[0] == 128


def test_archiving_reads_and_writes_only_old_months(spark, table, scratch_dir):
    seed = _marks(spark, 0, 1).withColumn("archived_at", F.current_timestamp()).drop("loaded_at")
    archive, cutoff = AppendTable(spark, f"{scratch_dir}/archive", seed), dt.date(2024, 6, 15)
    ids = {row.mark_id: row.on_date for row in table.read().collect()}
    old = {i for i, day in ids.items() if day and day < cutoff}
    plan = table.read().filter(F.col("month_start").isin(MONTHS[:2]))._jdf.queryExecution().toString()
    assert "PartitionFilters: [month_start" in plan
    assert {row.mark_id for row in archive_old_months(table, archive, cutoff).collect()} == old - {0}
    assert {row.mark_id for row in table.read().collect()} == set(ids) - old
    assert list_dirs(spark, f"{table.path}/part=r000005") == ["month_start=2024-06-01"]
    assert archive_old_months(table, archive, cutoff).isEmpty()
    assert archive.read().count() == len(old)

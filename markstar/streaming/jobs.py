"""Streaming jobs that keep derived tables current while marks and changes arrive.

Repeated marks are dropped with a streaming de-duplication on mark_id.  Repeats may
arrive at any lateness, so no watermark bounds that state; the state holds one key
per mark, on the executors' disks if the session uses RocksDB (``build_session`` does).
Sums need no state: each micro-batch writes what it adds.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import mean_round, month_start
from ..operators.aggregate import regroup, with_avg
from ..operators.changes import latest_change
from ..plans.breakdowns import MONTHLY_SERIES_SQL
from ..plans.maintenance import APPLY_MARK_CHANGES_SQL, apply_changes
from ..plans.quality import VALIDATE_MARKS_SQL, checked_marks
from ..plans.stats import REFRESH_STUDENT_STATS_SQL
from ..sources.mart import Mart
from ..sources.schemas import MARK_FIELDS
from ..sources.store import AppendTable, VersionedTable, batch_part, run_folder
from .common import run_until_caught_up, stream_checkpoint, stream_table
from .running_totals import keep_totals


def _graded_unique(marks: DataFrame) -> DataFrame:
    return marks.filter(F.col("grade").between(2, 5)).dropDuplicates(["mark_id"])


def stream_student_stats(spark: SparkSession, root: str, out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-student average and count kept current from the mark stream.

    Known students only (a stream-static semi join with the student table).  Returns
    the statistics table after the stream has caught up.
    """
    out = out or run_folder(spark, "stream_student_stats")
    marks = (_graded_unique(stream_table(spark, root, "mark", max_files_per_trigger))
             .join(Mart(spark, root).student.select("student_id"), "student_id", "left_semi"))
    totals = AppendTable(spark, f"{out}/student_totals", spark.createDataFrame([], "student_id bigint, total bigint, n bigint"))
    keep_totals(marks, ["student_id"], totals, stream_checkpoint(spark, out))
    return regroup(totals.read(), ["student_id"]).select(
        "student_id", mean_round("total", "n").cast("decimal(3,2)").alias("avg_grade"), "n")


def stream_monthly_series(spark: SparkSession, root: str, out: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly average and count kept current from the mark stream; a mark arriving
    months late still counts in its month."""
    out = out or run_folder(spark, "stream_monthly_series")
    marks = (_graded_unique(stream_table(spark, root, "mark", max_files_per_trigger))
             .filter(F.col("on_date").isNotNull()).withColumn("month_start", month_start("on_date")))
    totals = AppendTable(spark, f"{out}/monthly_totals", spark.createDataFrame([], "month_start date, total bigint, n bigint"))
    keep_totals(marks, ["month_start"], totals, stream_checkpoint(spark, out))
    return with_avg(regroup(totals.read(), ["month_start"])).select("month_start", "avg_grade", "n")


def stream_mark_ingest(spark: SparkSession, root: str, out: str | None = None,
                       as_of: dt.date = dt.date(2026, 7, 1),
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate arriving marks, drop replays, quarantine rule breakers with their
    rules and append valid marks to the curated fact exactly once.

    Each micro-batch writes one part of the curated and quarantine tables named by its
    batch id; a re-run batch rewrites its own parts.  Returns the curated fact.
    """
    out = out or run_folder(spark, "stream_mark_ingest")
    m = Mart(spark, root)
    fresh = stream_table(spark, root, "mark", max_files_per_trigger).dropDuplicates(["mark_id"])
    curated = AppendTable(spark, f"{out}/mark_curated")
    quarantine = AppendTable(spark, f"{out}/mark_quarantine")

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The rules run on the micro-batch as a plain DataFrame, against the dimensions.  They
        # run once: executors keep the checked marks on their disks until both parts are written.
        tag = batch_part(batch_id)
        checked = checked_marks(m, batch, as_of).persist(StorageLevel.DISK_ONLY)
        try:
            curated.append(checked.filter(F.size("rules") == 0).drop("rules"), tag)
            quarantine.append(checked.filter(F.size("rules") > 0), tag)
        finally:
            checked.unpersist()

    run_until_caught_up(fresh.writeStream.outputMode("append").foreachBatch(sink), stream_checkpoint(spark, out))
    result = curated.read()
    if result is None:
        return spark.createDataFrame([], m.mark.schema)
    return result.select("mark_id", *MARK_FIELDS, "loaded_at")


def stream_apply_changes(spark: SparkSession, root: str, out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a current copy of the mark table in ``out`` from the change feed stream.

    The copy starts from the mark table and takes one part per micro-batch with the latest
    change of each mark in it, so a batch writes only its own marks.  ``current_marks`` reads
    the table at any time, also between batches.  The change with the highest change_id
    decides a mark whatever the order of arrival, and a repeated change is a no-op.
    """
    out = out or run_folder(spark, "stream_apply_changes")
    marks, changes = _mark_copy(spark, out)
    if not marks.versions():
        marks.write(Mart(spark, root).all_marks(*MARK_FIELDS))

    def sink(batch: DataFrame, batch_id: int) -> None:
        changes.merge_before(batch_id, _latest)
        changes.append(_latest(batch), batch_part(batch_id))

    run_until_caught_up(stream_table(spark, root, "mark_change", max_files_per_trigger).writeStream.foreachBatch(sink),
                        stream_checkpoint(spark, out))
    return current_marks(spark, out)


def _mark_copy(spark: SparkSession, out: str) -> tuple[VersionedTable, AppendTable]:
    """The marks as they were at the start, and the changes since."""
    return VersionedTable(spark, f"{out}/mark"), AppendTable(spark, f"{out}/mark_changes")


def _latest(changes: DataFrame) -> DataFrame:
    return latest_change(changes, "mark_id", "change_id", ["op", "after"])


def current_marks(spark: SparkSession, out: str) -> DataFrame:
    """The mark table that ``stream_apply_changes`` keeps in ``out``, as of now."""
    marks, changes = _mark_copy(spark, out)
    applied = changes.read()
    return marks.read() if applied is None else apply_changes(marks.read(), applied)[0]


# Check SQL: once caught up, each stream equals its batch counterpart.
STREAM_MONTHLY_SERIES_SQL = MONTHLY_SERIES_SQL
STREAM_APPLY_CHANGES_SQL = APPLY_MARK_CHANGES_SQL
STREAM_STUDENT_STATS_SQL = REFRESH_STUDENT_STATS_SQL

STREAM_MARK_INGEST_SQL = f"""
SELECT DISTINCT mark_id, on_date, student_id, group_id, teacher_id, subject_id, grade, loaded_at FROM mark
WHERE mark_id NOT IN (SELECT mark_id FROM ({VALIDATE_MARKS_SQL}))
"""

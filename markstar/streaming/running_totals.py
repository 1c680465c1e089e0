"""Tables of averages kept current by adding what each micro-batch changes.

A micro-batch writes one part with the sums and counts that it adds to or takes from its
own keys, so its cost follows the batch and not the table; the current table is the sum of
all parts and can be read between batches.  A repeated batch rewrites its own part, which
makes restarts exact.  Parts of finished batches are merged as the stream goes on, so that
readers never meet more than a few dozen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import mean_round
from ..operators.aggregate import grade_stats, regroup
from ..operators.changes import latest_change
from ..plans.grids import DENSE_GROUP_SUBJECT_GRID_SQL, dense_grid
from ..plans.stats import REFRESH_STATS_FOR_CHANGES_SQL
from ..sources.mart import Mart
from ..sources.store import AppendTable, batch_part, run_folder
from .common import run_until_caught_up, stream_checkpoint, stream_table


def keep_totals(marks: DataFrame, keys: list[str], table: AppendTable, checkpoint: str) -> None:
    """Add the grades of a stream of different marks to ``table``: (*keys, total, n)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge_before(batch_id, lambda parts: regroup(parts, keys))
        table.append(grade_stats(batch, keys), batch_part(batch_id))

    run_until_caught_up(marks.writeStream.outputMode("append").foreachBatch(sink), checkpoint)


def current_student_stats(totals: DataFrame) -> DataFrame:
    """Average, count and time of the last change per student that has marks."""
    return (regroup(totals, ["student_id"], F.max("updated_at").alias("updated_at")).filter("n > 0")
            .select("student_id", mean_round("total", "n").cast("decimal(3,2)").alias("avg_grade"), "n", "updated_at"))


def stream_change_stats(spark: SparkSession, root: str, out: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-student average and count kept current from the stream of mark changes.

    The change with the highest change_id decides a mark, in whatever order changes arrive.
    What a mark counted for before comes from the last change applied to it or from the mark
    table, never from the change's own before image.
    """
    out = out or run_folder(spark, "stream_change_stats")
    m = Mart(spark, root)
    applied = AppendTable(spark, f"{out}/applied_changes", spark.createDataFrame(
        [], "mark_id bigint, change_id bigint, student_id bigint, grade int"))
    totals = AppendTable(spark, f"{out}/student_totals", spark.createDataFrame(
        [], "student_id bigint, total bigint, n bigint, updated_at timestamp"))

    def add(rows: DataFrame, part: str) -> None:
        known = rows.join(m.student.select("student_id"), "student_id", "left_semi")
        totals.append(known.withColumn("updated_at", F.current_timestamp()), part)

    if not totals.has_part("start"):
        add(grade_stats(m.marks("student_id"), ["student_id"]), "start")

    def sink(batch: DataFrame, batch_id: int) -> None:
        part = batch_part(batch_id)
        totals.merge_before(batch_id, lambda parts: regroup(parts, ["student_id"], F.max("updated_at").alias("updated_at")))
        applied.merge_before(batch_id, lambda parts: latest_change(parts, "mark_id", "change_id", ["student_id", "grade"]))
        stays = F.col("op") != "D"
        latest = latest_change(batch, "mark_id", "change_id", ["op", "after"]).select(
            "mark_id", "change_id", F.when(stays, F.col("after.student_id")).alias("student_id"),
            F.when(stays, F.col("after.grade")).alias("grade"))
        last = (applied.read(exclude=part).join(latest.select("mark_id"), "mark_id", "left_semi")
                .groupBy("mark_id").agg(F.max(F.struct("change_id", "student_id", "grade")).alias("_last")))
        stored = m.all_marks("student_id", "grade", semi=(latest, "mark_id")).select(
            "mark_id", F.struct("student_id", "grade").alias("_stored"))
        news = latest.join(last, "mark_id", "left").filter(
            F.col("_last").isNull() | (F.col("change_id") > F.col("_last.change_id"))).join(stored, "mark_id", "left")
        was = [F.when(F.col("_last").isNull(), F.col(f"_stored.{c}")).otherwise(F.col(f"_last.{c}")).alias(f"old_{c}")
               for c in ("student_id", "grade")]
        path = applied.append(news.select("mark_id", "change_id", "student_id", "grade", *was), part)
        moves = spark.read.parquet(path).select(F.inline(F.array(
            F.struct(F.col("old_student_id").alias("student_id"), F.col("old_grade").alias("grade"), F.lit(-1).alias("sign")),
            F.struct("student_id", "grade", F.lit(1).alias("sign")))))
        sums = moves.filter(F.col("grade").between(2, 5)).groupBy("student_id").agg(
            F.sum(F.col("grade") * F.col("sign")).alias("total"), F.sum("sign").alias("n"))
        add(sums.filter("total <> 0 OR n <> 0"), part)

    run_until_caught_up(stream_table(spark, root, "mark_change", max_files_per_trigger)
                        .writeStream.foreachBatch(sink), stream_checkpoint(spark, out))
    return current_student_stats(totals.read()).drop("updated_at")


def stream_group_subject_grid(spark: SparkSession, root: str, out: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """The full group by subject grid kept current while marks arrive, however late.

    Repeated marks are dropped by the stream's state, one key per mark; the sums themselves
    need no state.
    """
    out = out or run_folder(spark, "stream_group_subject_grid")
    keys = ["group_id", "subject_id"]
    cells = AppendTable(spark, f"{out}/grid_totals", spark.createDataFrame(
        [], "group_id bigint, subject_id bigint, total bigint, n bigint"))
    marks = (stream_table(spark, root, "mark", max_files_per_trigger).select("mark_id", *keys, "grade")
             .filter(F.col("grade").between(2, 5)).dropDuplicates(["mark_id"]))

    keep_totals(marks, keys, cells, stream_checkpoint(spark, out))
    return dense_grid(Mart(spark, root), regroup(cells.read(), keys))


# Check SQL: once caught up, each stream equals its batch counterpart.
STREAM_CHANGE_STATS_SQL = REFRESH_STATS_FOR_CHANGES_SQL
STREAM_GROUP_SUBJECT_GRID_SQL = DENSE_GROUP_SUBJECT_GRID_SQL

"""Per-student statistics: average grade and mark count, refreshed in full or only for
the students a change batch touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import mean_round
from ..operators.aggregate import grade_stats
from ..sources.mart import Mart, graded
from ..sources.schemas import MARK_FIELDS
from ..sources.store import VersionedTable, run_folder
from .maintenance import apply_changes
from .sqltext import MARKS, r2

STATS_COLUMNS = ["student_id", "avg_grade", "n"]


def student_stats(marks: DataFrame, students: DataFrame) -> DataFrame:
    """(student_id, avg_grade decimal(3,2), n) for known students with graded marks.

    ``marks`` must hold one row per mark_id.
    """
    stats = (grade_stats(graded(marks).select("student_id", "grade"), ["student_id"])
             .join(students.select("student_id"), "student_id", "left_semi"))
    return stats.select("student_id", mean_round("total", "n").cast("decimal(3,2)").alias("avg_grade"), "n")


def upsert_stats(old: DataFrame | None, new: DataFrame, scope: DataFrame | None = None) -> DataFrame:
    """New statistics table from the old one and freshly computed rows.

    ``scope`` lists the students that were recomputed (all when None): their old rows
    are replaced by the new ones, and removed when a student has no marks left.
    ``updated_at`` changes only on rows whose values changed.
    """
    now = F.current_timestamp()
    if old is None:
        return new.withColumn("updated_at", now)
    kept = old if scope is None else old.join(scope, "student_id", "left_anti")
    in_scope = old if scope is None else old.join(scope, "student_id", "left_semi")
    prev = in_scope.select("student_id", F.col("avg_grade").alias("_a"), F.col("n").alias("_n"),
                           F.col("updated_at").alias("_u"))
    fresh = new.join(prev, "student_id", "left").select(
        *STATS_COLUMNS,
        F.when(F.col("_a").eqNullSafe(F.col("avg_grade")) & F.col("_n").eqNullSafe(F.col("n")), F.col("_u"))
         .otherwise(now).alias("updated_at"))
    return fresh if scope is None else kept.unionByName(fresh)


def refresh_student_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the per-student statistics (upsert by key, emptied students removed)."""
    m = Mart(spark, root)
    t = VersionedTable(spark, f"{out or run_folder(spark, 'refresh_student_stats')}/student_stats")
    new = student_stats(m.all_marks("student_id", "grade"), m.student)
    path = t.write(upsert_stats(t.read(), new))
    return spark.read.parquet(path).select(*STATS_COLUMNS)


REFRESH_STUDENT_STATS_SQL = f"""
WITH {MARKS}
SELECT student_id, CAST({r2('sum(grade)', 'count(*)')} AS DECIMAL(3,2)) AS avg_grade, count(*) AS n
FROM m JOIN student USING (student_id) GROUP BY 1
"""


def refresh_stats_for_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring the statistics up to date after the change feed, recomputing only the
    students named in any before or after image (both ends of a moved mark); students
    left without marks lose their row."""
    m = Mart(spark, root)
    t = VersionedTable(spark, f"{out or run_folder(spark, 'refresh_stats_for_changes')}/student_stats")
    if t.read() is None:
        t.write(upsert_stats(None, student_stats(m.all_marks("student_id", "grade"), m.student)))
    changed_ids = m.changes.select("mark_id").distinct()
    changed_marks = m.all_marks(*MARK_FIELDS, semi=(changed_ids, "mark_id"))
    # Students in the before and after images, plus the stored student of every
    # changed mark (a before image that disagrees with the table must not hide one).
    touched = (m.changes.select(F.col("before.student_id").alias("student_id"))
               .unionByName(m.changes.select(F.col("after.student_id").alias("student_id")))
               .unionByName(changed_marks.select("student_id"))
               .where(F.col("student_id").isNotNull()).distinct())
    new_marks, _ = apply_changes(changed_marks, m.changes)
    grades = ["student_id", "grade"]
    untouched_marks = m.all_marks(*grades, semi=(touched, "student_id")).join(changed_ids, "mark_id", "left_anti")
    # Recompute the touched students from their current marks only; marks are summed before they meet the other tables.
    scoped = untouched_marks.select(*grades).unionByName(new_marks.select(*grades))
    fresh = student_stats(scoped, m.student).join(touched, "student_id", "left_semi")
    path = t.write(upsert_stats(t.read(), fresh, touched))
    return spark.read.parquet(path).select(*STATS_COLUMNS)


def _changed_marks_sql() -> str:
    from .maintenance import APPLY_MARK_CHANGES_SQL
    return APPLY_MARK_CHANGES_SQL


REFRESH_STATS_FOR_CHANGES_SQL = f"""
WITH x AS ({_changed_marks_sql()})
SELECT student_id, CAST({r2('sum(grade)', 'count(*)')} AS DECIMAL(3,2)) AS avg_grade, count(*) AS n
FROM x JOIN student USING (student_id) WHERE grade BETWEEN 2 AND 5 GROUP BY 1
"""

"""Archiving old marks: move (remove from the fact) or copy into the keyed archive,
and collapse repeated archive rows.

The archive is append-only: each run adds one part named after its cutoff, and
only mark_ids not yet archived are added, so a rerun appends nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import years_before
from ..sources.monthly import MonthlyTable, in_months
from ..sources.schemas import MARK_COLUMNS
from ..sources.store import AppendTable, write_report
from .maintenance import MartStore

ARCHIVE_COLUMNS = MARK_COLUMNS + ["archived_at"]


@dataclass
class ArchiveRun:
    appended: DataFrame   # rows this run added to the archive
    moved: DataFrame      # marks older than the cutoff (mark_id), archived before or now
    mark_path: str | None


def _archive(spark: SparkSession, root: str, out: str | None, job: str, as_of: dt.date,
             years: int, remove: bool) -> ArchiveRun:
    cutoff = years_before(as_of, years)
    s = MartStore(spark, root, out, job)
    mt, arch = s.mark, s.archive()
    versions = mt.versions()
    source_version = versions[-1] if versions else 0
    # One part per (cutoff, mark version): a rerun after a stop finds its part and adds
    # nothing; a later run over a newer mark version archives only what is new.
    batch = f"{'move' if remove else 'copy'}{cutoff:%Y%m%d}v{source_version:06d}"
    marks = mt.read()
    old = marks.filter(F.col("on_date") < F.lit(cutoff))
    if arch.has_part(batch):
        appended = spark.createDataFrame([], arch.seed.select(*ARCHIVE_COLUMNS).schema)
    else:
        known = arch.read().select("mark_id")
        new = (old.join(known, "mark_id", "left_anti")
                  .withColumn("archived_at", F.current_timestamp()).select(*ARCHIVE_COLUMNS))
        appended = spark.read.parquet(arch.append(new, batch))
    mark_path = None
    if remove:
        # Kept: on or after the cutoff, and undated marks (their age is unknown).
        kept = marks.filter(~F.coalesce(F.col("on_date") < F.lit(cutoff), F.lit(False)))
        mark_path = mt.write(kept.select(*MARK_COLUMNS), source_version + 1)
    moved = old.select("mark_id")
    counts = {"appended": appended}
    if remove:
        counts["moved"] = moved
    write_report(spark, s.out, job, counts)
    return ArchiveRun(appended, moved, mark_path)


def archive_move(spark: SparkSession, root: str, out: str | None = None,
                 as_of: dt.date = dt.date(2026, 7, 1), years: int = 2) -> ArchiveRun:
    """Move marks dated before ``as_of`` minus ``years`` to the archive.

    The archive part is written before the new mark version, so a run that stops in
    between leaves every old mark either in the fact or in the archive; the rerun
    appends nothing twice and writes the trimmed fact.
    """
    return _archive(spark, root, out, "archive_move_old_marks", as_of, years, remove=True)


def archive_move_old_marks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows the move appended to the archive (as_of 2026-07-01, two years)."""
    return archive_move(spark, root, out).appended


ARCHIVE_MOVE_OLD_MARKS_SQL = """
SELECT DISTINCT mark_id, on_date, student_id, group_id, teacher_id, subject_id, grade FROM mark
WHERE on_date < DATE '2024-07-01' AND mark_id NOT IN (SELECT mark_id FROM mark_archive)
"""


def archive_copy_old_marks(spark: SparkSession, root: str, out: str | None = None,
                           as_of: dt.date = dt.date(2026, 7, 1), years: int = 1) -> DataFrame:
    """Copy marks older than the cutoff into the archive, keeping them in the fact;
    returns the rows appended (none on a rerun)."""
    return _archive(spark, root, out, "archive_copy_old_marks", as_of, years, remove=False).appended


ARCHIVE_COPY_OLD_MARKS_SQL = """
SELECT DISTINCT mark_id, on_date, student_id, group_id, teacher_id, subject_id, grade FROM mark
WHERE on_date < DATE '2025-07-01' AND mark_id NOT IN (SELECT mark_id FROM mark_archive)
"""


def archive_old_months(marks: MonthlyTable, archive: AppendTable, cutoff: dt.date) -> DataFrame:
    """Move marks dated before ``cutoff`` out of a mark table divided by month; returns the rows archived.

    Only files of months that start before the cutoff are read, and only the month that the
    cutoff divides is written again.  The archive is written first and takes no mark twice,
    so a run that stops in between loses nothing and its rerun finishes the move.
    """
    months = [month for month in marks.months() if month is not None and month < cutoff]
    rows = marks.read().filter(in_months(months)).select(*marks.schema.names)
    old = F.col("on_date") < F.lit(cutoff)
    new = rows.filter(old).dropDuplicates(["mark_id"]).join(archive.read().select("mark_id"), "mark_id", "left_anti")
    archived = archive.append(new.withColumn("archived_at", F.current_timestamp()).select(*ARCHIVE_COLUMNS), f"m{uuid.uuid4().hex}")
    if months:
        marks.replace(months, rows.filter(~old))
    return marks.spark.read.parquet(archived)


def dedupe_archive(archive: DataFrame) -> DataFrame:
    """One row per mark_id: earliest archived_at, then smallest grade, on_date and
    student_id (NULL last).  A minimum over a struct, combined map-side."""
    key = F.struct(F.col("archived_at"), F.col("grade"), F.col("on_date"),
                   F.col("student_id").isNull().alias("_sid_null"), F.col("student_id"),
                   *[F.col(c) for c in ("group_id", "teacher_id", "subject_id")])
    best = archive.groupBy("mark_id").agg(F.min(key).alias("_k"))
    return best.select("mark_id", *[F.col(f"_k.{c}").alias(c) for c in ARCHIVE_COLUMNS if c != "mark_id"]) \
               .select(*ARCHIVE_COLUMNS)


def archive_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """The archive collapsed to one row per mark (its earliest archiving)."""
    s = MartStore(spark, root, None, "archive_dedupe")
    return dedupe_archive(s.raw.archive)


ARCHIVE_DEDUPE_SQL = """
SELECT mark_id, on_date, student_id, group_id, teacher_id, subject_id, grade, archived_at FROM (
  SELECT *, row_number() OVER (PARTITION BY mark_id ORDER BY archived_at, grade, on_date, student_id NULLS LAST) AS r
  FROM mark_archive) WHERE r = 1
"""


def archive_restore(spark: SparkSession, root: str, out: str | None = None,
                    first: dt.date = dt.date(2016, 1, 1), last: dt.date = dt.date(2016, 12, 31)) -> DataFrame:
    """Move archived marks dated from ``first`` to ``last`` back into the mark table.

    A mark that the table still holds stays as it is there; its archive rows leave all the
    same.  The mark table is written before the archive, so a stop in between loses no mark,
    and the rerun finds the restored marks in place.  Returns the rows appended.
    """
    s = MartStore(spark, root, out, "archive_restore")
    marks, archive = s.mark.read(), s.archive().read()
    chosen = dedupe_archive(archive).filter(F.col("on_date").between(F.lit(first), F.lit(last)))
    version = max(s.mark.versions(), default=0) + 1
    path = f"{s.out}/mark_restored/v={version:06d}"
    (chosen.join(marks.select("mark_id"), "mark_id", "left_anti")
           .select(*MARK_COLUMNS, F.current_timestamp().alias("loaded_at")).write.mode("overwrite").parquet(path))
    restored = spark.read.parquet(path)
    s.mark.write(marks.select(*MARK_COLUMNS).unionByName(restored.select(*MARK_COLUMNS)), version)
    s.archive_base.write(archive.join(chosen.select("mark_id"), "mark_id", "left_anti").select(*ARCHIVE_COLUMNS))
    write_report(spark, s.out, "archive_restore", {"restored": restored})
    return restored


ARCHIVE_RESTORE_SQL = f"""
SELECT mark_id, on_date, student_id, group_id, teacher_id, subject_id, grade FROM ({ARCHIVE_DEDUPE_SQL})
WHERE on_date BETWEEN DATE '2016-01-01' AND DATE '2016-12-31' AND mark_id NOT IN (SELECT mark_id FROM mark)
"""

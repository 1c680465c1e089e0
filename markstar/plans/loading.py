"""Loading and export jobs: curated copies of the raw tables, quality-gated appends
of arrival windows, CSV export and the seeded mark generator."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.export import write_csv
from ..sources.generate import generate_marks as generate
from ..sources.mart import Mart, declare_unique, table_path
from ..sources.schemas import MART_TABLES, SCHEMAS
from ..sources.store import AppendTable, exists, run_folder, write_marker


class SchemaMismatch(ValueError):
    """A raw table's columns or types differ from the declared schema."""


def read_checked(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table, failing when the schema of any of its files differs from the declared one.

    Spark takes a table's schema from one file and fills what others lack with NULL.  So
    Spark merges the schemas of all files, in parallel on the cluster, which shows other
    types and unknown columns.  A column that a file lacks shows as wholly NULL in one pass
    over the table; only files with such a column are opened on their own.
    """
    declared, path = SCHEMAS[name], table_path(root, name)
    table = spark.read.schema(declared).parquet(path)

    def check(files: str, complete: str) -> None:
        try:
            found = spark.read.option("mergeSchema", complete).parquet(files).schema
        except Py4JJavaError as error:
            raise SchemaMismatch(f"{name}: the files in {files} have different types") from error
        got, want = [{f.name: f.dataType.simpleString() for f in schema.fields} for schema in (found, declared)]
        if got != want:
            raise SchemaMismatch(f"{name}: {files} has {got}, declared is {want}")

    check(path, "true")
    filled = table.groupBy("_metadata.file_path").agg(*[F.count(column).alias(column) for column in declared.names])
    lacking = filled.filter(F.least(*declared.names) == 0).select("file_path").toLocalIterator()
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(lambda row: check(row.file_path, "false"), lacking))
    return table


def load_marts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the nine raw tables with their declared schemas, drop exact repeated rows
    and write one curated table per input (replacing earlier output, never appending).

    The output folder has the raw layout (``{table}.parquet``), so every job can run
    on the curated copy.

    Returns per table the rows read and the distinct rows written.
    """
    out = out or run_folder(spark, "load_marts")
    rows = []
    for name in MART_TABLES:
        raw = read_checked(spark, root, name)
        target = table_path(out, name)
        raw.distinct().write.mode("overwrite").parquet(target)
        if name == "mark":
            declare_unique(spark, out)
        rows.append(raw.agg(F.count(F.lit(1)).alias("rows_read"))
                       .crossJoin(spark.read.parquet(target).agg(F.count(F.lit(1)).alias("rows_written")))
                       .select(F.lit(name).alias("table_name"), "rows_read", "rows_written"))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


LOAD_MARTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_written" for t in MART_TABLES)


def _gate(marks: DataFrame):
    return F.col("grade").between(2, 5) & F.col("on_date").isNotNull()


def append_window(spark: SparkSession, root: str, out: str, t0: dt.datetime, t1: dt.datetime) -> DataFrame:
    """Append the marks that arrived in [t0, t1) to the curated fact after the gate
    (grade 2..5, date present); gated-out rows go to the quarantine.

    The curated table starts as the gated marks that arrived before the first window's
    t0, written once; later windows only add to it.  Only
    mark_ids not yet present are appended; the window is recorded as done after the
    append, so a rerun skips it, and a rerun after a stop in between appends nothing
    twice.  Returns the curated table.
    """
    m = Mart(spark, root)
    # Arrival times are UTC; a bound given without a zone is read as UTC.
    t0, t1 = (t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc) for t in (t0, t1))
    tag = f"w{t0:%Y%m%dT%H%M%S}_{t1:%Y%m%dT%H%M%S}"
    marks, arrived = m.mark, F.col("loaded_at")
    curated = AppendTable(spark, f"{out}/mark_curated")
    if not curated.parts():
        curated.append(marks.filter((arrived < F.lit(t0)) & _gate(marks)).dropDuplicates(["mark_id"]), "start")
    done_marker = f"{out}/_windows/{tag}"
    if not exists(spark, done_marker):
        batch = marks.filter((arrived >= F.lit(t0)) & (arrived < F.lit(t1))).dropDuplicates(["mark_id"])
        batch.filter(~F.coalesce(_gate(batch), F.lit(False))).write.mode("overwrite").parquet(
            f"{out}/mark_quarantine/batch={tag}")
        present = curated.read(exclude=tag).select("mark_id")
        fresh = batch.filter(_gate(batch)).join(present, "mark_id", "left_anti")
        curated.append(fresh, tag)
        write_marker(spark, done_marker, f"{t0.isoformat()} {t1.isoformat()}")
    return curated.read()


def append_mark_batch(spark: SparkSession, root: str, out: str | None = None,
                      t0: dt.datetime = dt.datetime(2026, 1, 1),
                      t1: dt.datetime = dt.datetime(2026, 4, 1)) -> DataFrame:
    """The curated fact after appending the arrival window [t0, t1)."""
    return append_window(spark, root, out or run_folder(spark, "append_mark_batch"), t0, t1)


APPEND_MARK_BATCH_SQL = """
SELECT DISTINCT mark_id, on_date, student_id, group_id, teacher_id, subject_id, grade, loaded_at FROM mark
WHERE grade BETWEEN 2 AND 5 AND on_date IS NOT NULL AND loaded_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""

EXPORT_TABLES = ["mark", "student", "study_group", "teacher", "subject", "season"]


def export_tables_csv(spark: SparkSession, root: str, out: str | None = None, sep: str = ";") -> DataFrame:
    """Export every mart table to a CSV folder (header, UTF-8, ``sep``), replacing the
    folder on rerun; returns the rows written per table."""
    out = out or run_folder(spark, "export_tables_csv")
    m = Mart(spark, root)
    parts = []
    for name in EXPORT_TABLES:
        target = os.path.join(out, name)
        write_csv(m.table(name), target, sep)
        parts.append(spark.read.option("header", "true").option("sep", sep).option("multiLine", "true")
                     .csv(target).agg(F.count(F.lit(1)).alias("rows_written"))
                     .select(F.lit(name).alias("table_name"), "rows_written"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


EXPORT_TABLES_CSV_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written FROM {t}" for t in EXPORT_TABLES)


def generate_marks(spark: SparkSession, root: str, n: int = 100000, seed: int = 1,
                   first_day: dt.date = dt.date(2025, 7, 1),
                   last_day: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """n random marks with keys after the largest mark_id, references drawn from the
    dimensions' ids, grade uniform over 2..5 and dates uniform over the range."""
    m = Mart(spark, root)
    start = m.mark.agg(F.coalesce(F.max("mark_id"), F.lit(0)).alias("_start"))
    dims = {"student_id": m.student.select("student_id"), "group_id": m.group.select("group_id"),
            "teacher_id": m.teacher.select("teacher_id"), "subject_id": m.subject.select("subject_id")}
    rows = generate(spark, n, 0, dims, first_day, last_day, seed)
    return (rows.crossJoin(F.broadcast(start))
                .withColumn("mark_id", F.col("mark_id") + F.col("_start"))
                .select("mark_id", "on_date", "student_id", "group_id", "teacher_id", "subject_id", "grade"))

"""Merging the small files that regular arrivals leave in a table divided by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.monthly import MONTH, MonthlyTable, in_months

#: Size that merged files should have.
FILE_BYTES = 128 << 20


def compact_months(table: MonthlyTable, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of every month that has more than its size calls for.

    A month of b bytes gets at most 1 + b / ``file_bytes`` files; months that have no more
    stay untouched, so a second run rewrites nothing.  All months are merged in one Spark
    job: each row goes to one of its month's files by its hash, which a repeated task
    computes alike.  Readers see the old files or the merged ones, never both.

    Returns per month: month_start, n rows, files_before and files_after.
    """
    spark = table.spark
    before = table.layout().collect()  # one row per month
    wanted = {row[MONTH]: 1 + row["bytes"] // file_bytes for row in before}
    crowded = [row[MONTH] for row in before if row["files"] > wanted[row[MONTH]]]
    if crowded:
        files = spark.createDataFrame([(month, wanted[month]) for month in crowded], "_month date, _files long")
        rows = table.read().filter(in_months(crowded))
        rows = rows.join(F.broadcast(files), F.col(MONTH).eqNullSafe(F.col("_month")))
        spread = F.pmod(F.xxhash64(*table.schema.names), F.col("_files"))
        table.replace(crowded, rows.repartition(sum(wanted[month] for month in crowded), MONTH, spread))
    known = spark.createDataFrame([(row[MONTH], row["files"]) for row in before], "_month date, files_before long")
    return table.layout().join(F.broadcast(known), F.col(MONTH).eqNullSafe(F.col("_month"))).select(
        MONTH, "n", "files_before", F.col("files").alias("files_after"))

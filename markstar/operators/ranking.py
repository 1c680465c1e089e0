"""Top-n and top-k-per-group.

``top_n`` sorts with a limit (Spark keeps a bounded heap per partition and merges
n rows per partition), then numbers only those n rows.  ``top_k_per`` filters on
``row_number() <= k``; Spark plans that as a partial group limit before the
shuffle, so a hot group sends at most k rows per input partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir


def top_n(df: DataFrame, order: Sequence[Column], n: int, pos: str = "pos") -> DataFrame:
    """The first n rows in a total order, numbered 1..n in column ``pos``."""
    if not isinstance(n, int) or n < 1:
        raise ValueError("n must be a positive whole number")
    head = df.orderBy(*order).limit(n)
    # The window spans at most n rows: the limited head, not the input.
    return head.withColumn(pos, F.row_number().over(Window.orderBy(*order)).cast("int"))


#: Most rows that Spark keeps per task when it cuts a ranking before the shuffle.
RANK_LIMIT = 1000


def first_different(df: DataFrame, key: str, order: Sequence[Column], n: int) -> DataFrame:
    """One row of each ``key``, for at least the first n keys in ``order``.

    Rows with the same key are copies and share their rank, so a ranking cut off at n leaves
    them together and moves few rows.  Spark cuts rankings early only up to a limit; beyond it
    copies are dropped by key over all tasks, never in one.
    """
    if n > RANK_LIMIT:
        return df.repartition(key).dropDuplicates([key])
    rank = F.dense_rank().over(Window.orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank").dropDuplicates([key])


def first_by_key(df: DataFrame, key: str, n: int, pos: str = "pos") -> DataFrame:
    """The n rows with the smallest key, numbered (a listing of any dimension)."""
    return top_n(df, [F.col(key).asc()], n, pos).select(pos, *df.columns)


def top_k_per(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
              pos: str = "place") -> DataFrame:
    """The first k rows of each partition in a total order, numbered 1..k."""
    if not isinstance(k, int) or k < 1:
        raise ValueError("k must be a positive whole number")
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn(pos, F.row_number().over(w).cast("int"))
              .filter(F.col(pos) <= k))


def number_rows(df: DataFrame, order: Sequence[Column], pos: str = "pos",
                partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N in a total order without funnelling them into one task.

    Rows are range-partitioned on the order and written once with their range.  Range
    sizes and numbers inside a range both come from those files: a second evaluation of
    the plan could cut the ranges elsewhere.  Each range is shifted by the sizes of the
    ranges before it (one small row per range).
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    path = work_dir(spark, "numbered", uuid.uuid4().hex)
    ranged.withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_offset"))
    local = rows.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    return (local.join(F.broadcast(offsets), "_range")
                 .withColumn(pos, F.col("_offset") + F.col("_local"))
                 .drop("_range", "_local", "_offset"))

"""Small shared steps: reading the corpus, staging tables, and size-checked joins."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ..session import checkpoint_dir

#: Most bytes that Spark hands to a Python worker at once, and the setting that says so.
BATCH = "8m"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Most bytes of a table that every executor gets whole.
BROADCAST = 64 << 20


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back.

    Later steps read the files, so nothing is computed twice and a lost executor costs
    at most the tasks it was running.  Python workers get small batches meanwhile, so that
    long texts don't fill their memory; a limit that the session already sets is kept.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "markstar", "llm", f"{name}-{uuid.uuid4().hex}")
    own = spark.conf.get(BATCH_SETTING, None) is None
    if own:
        spark.conf.set(BATCH_SETTING, BATCH)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if own:
            spark.conf.unset(BATCH_SETTING)
    return spark.read.schema(df.schema).parquet(path)


def _bytes(value: Column, kind: DataType) -> Column:
    """About how many bytes a value takes in memory, from its type and length."""
    if isinstance(kind, (StringType, BinaryType)):
        size = F.octet_length(value) + 16
    elif isinstance(kind, StructType):
        size = sum((_bytes(value[field.name], field.dataType) for field in kind.fields), F.lit(8))
    elif isinstance(kind, ArrayType):
        size = F.aggregate(value, F.lit(16).cast("long"), lambda total, item: total + _bytes(item, kind.elementType).cast("long"))
    else:
        size = F.lit(8)
    return F.coalesce(size, F.lit(8)).cast("long")


def broadcast_if_small(df: DataFrame, most: int = BROADCAST) -> DataFrame:
    """``df`` (a staged table) with a broadcast hint if its values take at most ``most`` bytes.

    Larger tables come back without the hint, and Spark shuffles both sides instead.
    """
    row = sum((_bytes(F.col(field.name), field.dataType) for field in df.schema.fields), F.lit(8))
    return F.broadcast(df) if (df.agg(F.sum(row)).first()[0] or 0) <= most else df


def words_of(text: Column) -> Column:
    """Words of a text between ASCII white space, as an array; none for null or blank."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[ \t\n\x0B\f\r]+")).otherwise(
        F.array().cast("array<string>"))


def number_within(df: DataFrame, key: str, order: list[str], pos: str, parts: int | Column = 64) -> DataFrame:
    """Number the rows of each ``key`` from 0 without a gap, in column ``pos``.

    A key may hold most of the table, so its rows are spread over ``parts`` parts by a hash
    of the ``order`` columns; ``parts`` may depend on the key.  Parts are numbered on their own and
    shifted by the sizes of the parts before them.  The part is a function of the row alone, so sizes
    and numbers agree however often Spark computes them.
    """
    parted = df.withColumn("_part", F.pmod(F.xxhash64(*order), parts if isinstance(parts, Column) else F.lit(parts)))
    sizes = parted.groupBy(F.col(key).alias("_key"), F.col("_part").alias("_p")).agg(
        F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("_key").orderBy("_p")
    shifts = sizes.select("_key", "_p", (F.sum("_size").over(before) - F.col("_size")).alias("_shift"))
    inside = Window.partitionBy(key, "_part").orderBy(*order)
    return (parted.withColumn("_row", F.row_number().over(inside) - 1)
            .join(shifts, (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_p")))
            .withColumn(pos, (F.col("_shift") + F.col("_row")).cast("long"))
            .drop("_part", "_row", "_key", "_p", "_shift"))

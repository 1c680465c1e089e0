"""Seeded generator of random marks over the keys that exist in the dimensions.

Every value is a hash of (seed, field, row number), so the same seed gives the same
rows however the work is split.  Foreign keys are drawn uniformly from the ids
present in each dimension: the dimension is numbered 0..k-1 and the draw is joined
on that number, so gaps in the ids do not skew the draw.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import number_rows


def _draw(seed: int, field: str, modulus: Column | int) -> Column:
    m = modulus if isinstance(modulus, Column) else F.lit(modulus)
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col("_row")), m.cast("bigint"))


def generate_marks(spark: SparkSession, n: int, start_key: Column | int,
                   dims: dict[str, DataFrame], first_day: dt.date, last_day: dt.date,
                   seed: int) -> DataFrame:
    """n marks with keys after ``start_key``; ``dims`` maps a key column to a one-column
    DataFrame of the ids to draw from."""
    days = (last_day - first_day).days + 1
    rows = spark.range(n).withColumnRenamed("id", "_row")
    start = start_key if isinstance(start_key, Column) else F.lit(start_key)
    out = rows.select(
        "_row",
        (start + F.col("_row") + 1).cast("bigint").alias("mark_id"),
        F.date_add(F.lit(first_day), _draw(seed, "date", days).cast("int")).alias("on_date"),
        (F.lit(2) + _draw(seed, "grade", 4)).cast("int").alias("grade"))
    for key, ids in dims.items():
        numbered = number_rows(ids.select(key).distinct(), [F.col(key)], f"_{key}_pos")
        size = numbered.agg(F.count(F.lit(1)).alias(f"_{key}_k"))
        out = (out.crossJoin(F.broadcast(size))
                  .withColumn(f"_{key}_pos", (_draw(seed, key, F.col(f"_{key}_k")) + 1))
                  .join(numbered, f"_{key}_pos")
                  .drop(f"_{key}_pos", f"_{key}_k"))
    return out.drop("_row")

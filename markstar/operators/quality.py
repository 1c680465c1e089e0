"""Data-quality rules as one pass over a table.

Each rule is a named condition that is TRUE when a row breaks it.  A rule whose
condition is unknown (NULL) is not broken, like a CHECK constraint.  All rules are
evaluated together into an array of failed rule names, exploded to (key, rule).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def violations(df: DataFrame, key: str, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """(key, rule) for every rule a row breaks."""
    failed = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                for name, cond in rules]), lambda x: x.isNotNull())
    return (df.select(key, failed.alias("_failed")).filter(F.size("_failed") > 0)
              .select(key, F.explode("_failed").alias("rule")))


def with_reference_flags(df: DataFrame, refs: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Add ``<name>_orphan`` for each (name, dimension, key): TRUE when the row's key is
    not NULL and matches no dimension row, else NULL.

    Each dimension's keys are joined to the rows as they come: small dimensions are
    broadcast by Spark, so only one too large for that moves the rows, and the rows are
    read once.
    """
    out = df
    for name, dim, key in refs:
        known = dim.select(F.col(key).alias("_known")).distinct()
        missing = F.col(key).isNotNull() & F.col("_known").isNull()
        out = (out.join(known, F.col(key) == F.col("_known"), "left")
                  .withColumn(f"{name}_orphan", F.when(missing, True)).drop("_known"))
    return out


def rule_counts(viol: DataFrame, key: str, all_rules: Sequence[str], table: str) -> DataFrame:
    """(table_name, rule, n distinct keys) for every rule, zero included."""
    spark = viol.sparkSession
    names = spark.createDataFrame([(r,) for r in all_rules], "rule string")
    counts = viol.groupBy("rule").agg(F.count_distinct(key).alias("n"))
    return (names.join(counts, "rule", "left")
                 .select(F.lit(table).alias("table_name"), "rule",
                         F.coalesce("n", F.lit(0).cast("bigint")).alias("n")))

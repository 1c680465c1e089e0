"""Keyed bulk changes: set, patch, insert with new keys, apply a change feed, and
compare two versions of a table.

Each operator returns the complete new table (or the rows it adds); callers write it
as a new version.  Per-key "latest change wins" is an aggregate over a struct that
starts with the ordering column, which Spark combines map-side, instead of a sort of
every key's history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import number_rows


def update_where(df: DataFrame, cond: Column, changes: dict[str, Column]) -> DataFrame:
    """Set columns to expressions (over the old values) where ``cond`` holds."""
    hit = F.coalesce(cond, F.lit(False))
    return df.select(*[(F.when(hit, changes[c]).otherwise(F.col(c)).alias(c) if c in changes
                        else F.col(c)) for c in df.columns])


def blank(c: Column) -> Column:
    """NULL or the empty string: the 'keep the old value' marker of a patch."""
    return c.isNull() | (c == "")


def patch(base: DataFrame, edits: DataFrame, key: str, fields: Sequence[str],
          order: str) -> DataFrame:
    """Per key and field, the non-blank value of the edit with the highest ``order``
    replaces the stored value; keys without edits and blank fields keep their values."""
    latest = edits.groupBy(key).agg(*[
        F.max(F.when(~blank(F.col(f)), F.struct(F.col(order).alias("o"), F.col(f).alias("v"))))
         .getField("v").alias(f"_new_{f}") for f in fields])
    joined = base.join(latest, key, "left")
    return joined.select(*[(F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in fields
                            else F.col(c)) for c in base.columns])


def assign_keys(rows: DataFrame, start: Column | int, order: Sequence[Column], key: str) -> DataFrame:
    """Give rows consecutive keys start+1, start+2, ... in ``order`` (distributed numbering)."""
    numbered = number_rows(rows, order, "_pos")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return numbered.withColumn(key, (start_col + F.col("_pos")).cast("bigint")).drop("_pos")


def latest_change(changes: DataFrame, key: str, order: str, payload: Sequence[str]) -> DataFrame:
    """The change with the highest ``order`` per key, as columns ``order`` + payload."""
    best = F.max(F.struct(F.col(order).alias(order), *[F.col(p).alias(p) for p in payload]))
    return changes.groupBy(key).agg(best.alias("_c")).select(key, "_c.*")


def diff_report(before: DataFrame, after: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Keys that differ: 'inserted', 'deleted', or 'updated' with the changed fields
    (NULLs equal each other), fields listed in the given order."""
    b = before.select(key, *[F.col(f).alias(f"_b_{f}") for f in fields], F.lit(True).alias("_in_b"))
    a = after.select(key, *[F.col(f).alias(f"_a_{f}") for f in fields], F.lit(True).alias("_in_a"))
    j = b.join(a, key, "full")
    changed = F.filter(F.array(*[F.when(~F.col(f"_b_{f}").eqNullSafe(F.col(f"_a_{f}")), F.lit(f))
                                 for f in fields]), lambda x: x.isNotNull())
    status = (F.when(F.col("_in_b").isNull(), "inserted")
               .when(F.col("_in_a").isNull(), "deleted")
               .otherwise("updated"))
    out = j.select(key, status.alias("status"),
                   F.when(F.col("_in_b").isNotNull() & F.col("_in_a").isNotNull(), changed)
                    .otherwise(F.array().cast("array<string>")).alias("changed_fields"))
    return out.filter((F.col("status") != "updated") | (F.size("changed_fields") > 0))

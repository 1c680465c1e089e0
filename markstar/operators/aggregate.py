"""Grade aggregates.

Every average is kept as (total, n) until the last step, so partial aggregation
runs map-side, sums can be re-aggregated (pre-aggregate on the fact's foreign keys,
join the small result to a dimension, aggregate again), and rounding happens once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import mean_round
from ..sources.mart import CountedRoot, Mart


def grade_stats(marks: DataFrame, keys: Sequence[str | Column], *extra: Column) -> DataFrame:
    """Group marks and keep ``total`` (sum of grades) and ``n`` (mark count).

    Rows with a column ``times`` stand for that many marks each.
    """
    if "times" in marks.columns:
        return marks.groupBy(*keys).agg(F.sum(F.col("grade") * F.col("times")).alias("total"), F.sum("times").alias("n"), *extra)
    return marks.groupBy(*keys).agg(F.sum("grade").alias("total"),
                                    F.count(F.lit(1)).alias("n"), *extra)


def count_grade(marks: DataFrame, grade: int) -> Column:
    """Number of marks with one grade, as an aggregate over ``marks``."""
    hit = F.col("grade") == grade
    return F.coalesce(F.sum(F.when(hit, F.col("times"))), F.lit(0)) if "times" in marks.columns else F.count(F.when(hit, 1))


#: Sets of columns by which the reports group marks; each set covers reports on parts of it.
COUNTED = [("student_id", "group_id", "subject_id"), ("student_id", "group_id"), ("student_id", "subject_id"), ("group_id", "subject_id"),
           ("group_id", "on_date"), ("teacher_id", "on_date"), ("student_id",), ("on_date",)]


def count_marks(m: Mart, path: str) -> CountedRoot:
    """Count the graded marks by all sets of ``COUNTED`` in one pass and write them to ``path``.

    Reports on the returned root read these counts instead of the marks.
    """
    columns = list(dict.fromkeys(c for some in COUNTED for c in some))
    sets = [[F.col(c) for c in (*some, "grade")] for some in COUNTED]
    place = {sum(1 << (len(columns) - i) for i, c in enumerate(columns) if c not in some): i for i, some in enumerate(COUNTED)}
    number = F.create_map(*[F.lit(x) for pair in place.items() for x in pair])
    counts = m.marks(*columns).groupingSets(sets, *columns, "grade").agg(
        F.count(F.lit(1)).alias("times"), F.grouping_id().cast("int").alias("_id")).withColumn("_set", number[F.col("_id")]).drop("_id")
    counts.write.partitionBy("_set").mode("overwrite").parquet(path)
    sizes = {r["_set"]: r["count"] for r in m.spark.read.parquet(path).groupBy("_set").count().collect()}
    root = CountedRoot(m.root)
    # An empty mart has no counts; its reports read the empty mark table.
    root.counts = [(some, sizes[i], f"{path}/_set={i}") for i, some in enumerate(COUNTED) if i in sizes]
    return root


def regroup(stats: DataFrame, keys: Sequence[str | Column], *extra: Column) -> DataFrame:
    """Re-aggregate (total, n) pairs to coarser keys."""
    return stats.groupBy(*keys).agg(F.sum("total").alias("total"),
                                    F.sum("n").alias("n"), *extra)


def avg_col(total: str = "total", n: str = "n", name: str = "avg_grade") -> Column:
    """Rounded mean from the (total, n) pair."""
    return mean_round(total, n).alias(name)


def with_avg(stats: DataFrame, name: str = "avg_grade") -> DataFrame:
    return stats.withColumn(name, mean_round("total", "n"))


def coverage(dim: DataFrame, key: str, stats: DataFrame) -> DataFrame:
    """Every dimension row with its (total, n); n = 0 and total NULL without marks."""
    return (dim.join(stats, key, "left")
               .withColumn("n", F.coalesce(F.col("n"), F.lit(0).cast("bigint"))))


def global_from(stats: DataFrame) -> DataFrame:
    """One row (g_total, g_n) summed from per-key stats that cover every mark.

    The per-key aggregate must keep all keys (NULL and unknown ones too); then the
    global mean needs no second pass over the marks.
    """
    return stats.agg(F.sum("total").alias("g_total"), F.sum("n").alias("g_n"))


def with_global_from(stats: DataFrame, keep: DataFrame | None = None) -> DataFrame:
    """Rows of ``keep`` (default: ``stats``) with the global pair summed from ``stats``."""
    rows = stats if keep is None else keep
    return rows.crossJoin(F.broadcast(global_from(stats)))

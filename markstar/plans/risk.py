"""Early warning: how likely each coming mark is a fail, judged by earlier marks."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.mart import Mart

#: What a mark's risk may depend on; each adds what those before it leave unexplained.
FACTORS = ("subject_id", "teacher_id", "group_id", "student_id")


def _ratio(top: Column, bottom: Column) -> Column:
    """``top / bottom``, or 0 where nothing can be said."""
    return F.when(bottom > 0, top / bottom).otherwise(0.0)


def factor_effects(marks: DataFrame, factor: str) -> DataFrame:
    """(factor, effect) of marks with a ``rest``: by how much ``rest`` is higher for each value of ``factor``.

    A value's mean is drawn towards 0 the more, the fewer marks it has and the less the
    values differ beyond chance.  How much they differ is estimated from the marks: the
    variance between values against that within them.
    """
    values = marks.filter(F.col(factor).isNotNull()).groupBy(factor).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rest").alias("total"), F.sum(F.col("rest") * F.col("rest")).alias("squares"))
    between = F.col("total") * F.col("total") / F.col("n")
    sums = values.agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("k"), F.sum(F.col("n") * F.col("n")).alias("nn"),
                      F.sum(between).alias("between"), F.sum(F.col("squares") - between).alias("inside"))
    noise = F.greatest(_ratio(F.col("inside"), F.col("all") - F.col("k")), F.lit(0.0))
    spread = sums.filter(F.col("all") > F.col("k")).select(noise.alias("noise"), F.greatest(F.lit(0.0), _ratio(
        F.col("between") - (F.col("k") - 1) * noise, F.col("all") - F.col("nn") / F.col("all"))).alias("spread"))
    return values.crossJoin(F.broadcast(spread)).select(factor, _ratio(
        F.col("spread") * F.col("total"), F.col("spread") * F.col("n") + F.col("noise")).alias("effect"))


def fail_risk(spark: SparkSession, root: str, first: dt.date = dt.date(2026, 1, 1),
              last: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """The risk of each mark from ``first`` to ``last`` to be a fail, and whether it was one.

    The risk is the share of fails among earlier marks, plus what the mark's subject, teacher,
    group and student add to it, kept between 0 and 1.  Later grades play no part.  What is
    unknown or has no earlier marks adds nothing; without any earlier mark the risk is 0.
    """
    m = Mart(spark, root)
    columns = ["on_date", *FACTORS]
    marks = m.marks(*columns, where=F.col("on_date") <= F.lit(last)).join(m.student.select("student_id"), "student_id", "left_semi").join(
        m.subject.select("subject_id"), "subject_id", "left_semi")
    base = work_dir(spark, "fail-risk", uuid.uuid4().hex)

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    marks = written(marks.select("mark_id", (F.col("on_date") >= F.lit(first)).alias("later"), *FACTORS, (F.col("grade") == 2).alias("failed")), "marks")
    earlier = marks.filter("NOT later")
    share = F.broadcast(earlier.agg(F.coalesce(F.avg(F.col("failed").cast("double")), F.lit(0.0)).alias("risk")))  # one row
    effects: list[DataFrame] = []

    def estimated(marks: DataFrame) -> DataFrame:
        """``marks`` with the risk that the factors so far explain."""
        marks = marks.crossJoin(share)
        for factor, effect in zip(FACTORS, effects):
            marks = marks.join(effect, factor, "left").withColumn("risk", F.col("risk") + F.coalesce("effect", F.lit(0.0))).drop("effect")
        return marks

    for factor in FACTORS:
        rest = estimated(earlier).select(factor, (F.col("failed").cast("double") - F.col("risk")).alias("rest"))
        effects.append(written(factor_effects(rest, factor), factor))
    return estimated(marks.filter("later")).select(
        "mark_id", "student_id", "subject_id", "failed", F.least(F.greatest("risk", F.lit(0.0)), F.lit(1.0)).alias("risk"))

"""All panel reports over the marks that meet one set of filter conditions."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import exact_mean, mean_round, month_start
from ..operators.filters import Condition, apply_conditions, mark_condition
from ..operators.ranking import top_n
from ..operators.star import star_view
from ..session import work_dir
from ..sources.mart import Mart
from .sqltext import MARKS, avg2

CONDITIONS = (Condition("faculty", "contains", "engineering"), Condition("grade", ">=", "2,5"),
              Condition("date", ">=", "2024-09-01"))
KEYS = ["student_id", "group_id", "teacher_id", "subject_id", "month_start"]
#: What the reports count by; the empty list is the grand total.
CELLS = [["student_id", "group_id"], ["teacher_id"], ["group_id", "subject_id"], ["group_id"], ["subject_id"],
         ["month_start"], []]


def filtered_reports(spark: SparkSession, root: str, conditions: Sequence[Condition] = CONDITIONS,
                     n: int = 10, groups: int = 8) -> DataFrame:
    """Rankings, group shares, group by subject statistics with margins and the monthly
    series, all over the marks that meet every condition.

    Conditions are checked before anything runs: a grade that is no number or a date not
    written YYYY-MM-DD raises ValueError.  The marks are filtered, joined and aggregated
    once for all reports; the aggregates are written and the reports cut from them.
    """
    conditions = list(conditions)
    m = Mart(spark, root)
    marks = m.marks("on_date", "student_id", "group_id", "teacher_id", "subject_id", where=mark_condition(conditions))
    star = apply_conditions(star_view(m, marks, teacher_parts=True), conditions)
    base = star.select("student_id", "group_id", "subject_id", month_start("on_date").alias("month_start"), "grade",
                       F.when(F.col("t_last_name").isNotNull(), F.col("teacher_id")).alias("teacher_id"))
    path = work_dir(spark, "panel", uuid.uuid4().hex)
    (base.groupingSets([[F.col(k) for k in cell] for cell in CELLS], *KEYS)
         .agg(F.grouping_id().alias("cell"), F.sum("grade").alias("total"), F.count(F.lit(1)).alias("n"),
              F.min("grade").alias("min_grade"), F.max("grade").alias("max_grade"))
         .write.parquet(path))
    cells = spark.read.parquet(path).withColumn("avg_grade", mean_round("total", "n"))

    def by(*keys: str) -> DataFrame:
        """Aggregates by these keys; marks that lack one of them are left out."""
        # Each key that a cell does not count by sets its bit, the first key's being the highest.
        cell = sum(1 << (len(KEYS) - 1 - i) for i, k in enumerate(KEYS) if k not in keys)
        return reduce(lambda df, k: df.filter(F.col(k).isNotNull()), keys, cells.filter(F.col("cell") == cell))

    def ranked(df: DataFrame, keys: list[str], size: int, best: bool = True) -> DataFrame:
        mean = exact_mean("total", "n")
        return top_n(df, [mean.desc() if best else mean.asc(), F.col("n").desc(), *[F.col(k).asc() for k in keys]], size)

    def report(name: str, df: DataFrame, share: Column | None = None) -> DataFrame:
        pos = F.col("pos") if "pos" in df.columns else F.lit(None).cast("int")
        share = F.lit(None) if share is None else share
        return df.select(F.lit(name).alias("report"), pos.alias("pos"), *KEYS, "avg_grade", "min_grade", "max_grade",
                         "n", share.cast("double").alias("share_pct"))

    pair = ["student_id", "group_id"]
    best_groups = ranked(by("group_id"), ["group_id"], groups)
    shares = best_groups.crossJoin(F.broadcast(best_groups.agg(F.sum("avg_grade").alias("_sum"))))
    return reduce(DataFrame.unionByName, [
        report("top_students", ranked(by(*pair), pair, n)),
        report("weak_students", ranked(by(*pair), pair, n, best=False)),
        report("top_teachers", ranked(by("teacher_id"), ["teacher_id"], n)),
        report("group_share", shares, F.col("avg_grade").cast("double") * 100 / F.col("_sum").cast("double")),
        report("group_subject", by("group_id", "subject_id")),
        report("margins", by("group_id")), report("margins", by("subject_id")), report("margins", by()),
        report("monthly", by("month_start")),
    ])


def _ranked_sql(report: str, keys: str, size: int, way: str = "DESC", where: str = "true") -> str:
    return f"""SELECT '{report}' AS report, CAST(row_number() OVER (ORDER BY CAST(sum(grade) AS DECIMAL(38,18)) / count(*) {way},
      count(*) DESC, {keys}) AS INTEGER) AS pos, {keys}, {avg2()} AS avg_grade, min(grade) AS min_grade, max(grade) AS max_grade,
      count(*) AS n FROM b WHERE {where} GROUP BY {keys} QUALIFY pos <= {size}"""


_VALUES = f"{avg2()} AS avg_grade, min(grade) AS min_grade, max(grade) AS max_grade, count(*) AS n FROM b"

FILTERED_REPORTS_SQL = f"""
WITH {MARKS},
b AS (SELECT m.student_id, m.group_id, t.teacher_id, m.subject_id, CAST(date_trunc('month', on_date) AS DATE) AS month_start, grade
      FROM m JOIN student USING (student_id) JOIN study_group g ON g.group_id = m.group_id
      JOIN subject j ON j.subject_id = m.subject_id LEFT JOIN teacher t ON t.teacher_id = m.teacher_id
      WHERE contains(lower(g.faculty), 'engineering') AND grade >= 2.5 AND on_date >= DATE '2024-09-01'),
r AS ({_ranked_sql('top_students', 'student_id, group_id', 10)}
  UNION ALL BY NAME {_ranked_sql('weak_students', 'student_id, group_id', 10, 'ASC')}
  UNION ALL BY NAME {_ranked_sql('top_teachers', 'teacher_id', 10, where='teacher_id IS NOT NULL')}
  UNION ALL BY NAME {_ranked_sql('group_share', 'group_id', 8)}
  UNION ALL BY NAME SELECT 'group_subject' AS report, group_id, subject_id, {_VALUES} GROUP BY group_id, subject_id
  UNION ALL BY NAME SELECT 'margins' AS report, group_id, {_VALUES} GROUP BY group_id
  UNION ALL BY NAME SELECT 'margins' AS report, subject_id, {_VALUES} GROUP BY subject_id
  UNION ALL BY NAME SELECT 'margins' AS report, {_VALUES} HAVING count(*) > 0
  UNION ALL BY NAME SELECT 'monthly' AS report, month_start, {_VALUES} GROUP BY month_start)
SELECT report, pos, student_id, group_id, teacher_id, subject_id, month_start, avg_grade, min_grade, max_grade, n,
       CASE WHEN report = 'group_share' THEN 100 * CAST(avg_grade AS DOUBLE)
            / (SELECT CAST(sum(avg_grade) AS DOUBLE) FROM r WHERE report = 'group_share') END AS share_pct
FROM r
"""

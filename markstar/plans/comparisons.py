"""Comparisons against peer and global averages (the mart's correlated-subquery
reports, written as shared aggregates and joins).

Means are compared exactly by cross-multiplying (total, n) pairs; a global mean is a
one-row aggregate broadcast to the per-entity rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import (contains_any_case, diff_round, exact_mean, mean_gt, mean_round)
from ..operators.aggregate import avg_col, grade_stats, with_global_from
from ..operators.ranking import top_n
from ..sources.mart import Mart
from .sqltext import MARKS, avg2, r2, r2_signed


def _all_student_stats(m: Mart, *extra) -> DataFrame:
    """Per student_id (NULL and unknown ids included): they sum to the global pair."""
    return grade_stats(m.grades("student_id"), ["student_id"], *extra)


def _known(stats: DataFrame, m: Mart) -> DataFrame:
    return stats.join(m.student.select("student_id"), "student_id", "left_semi")


def _known_student_stats(m: Mart, *extra) -> DataFrame:
    return _known(_all_student_stats(m, *extra), m)


def _known_with_global(m: Mart, *extra) -> DataFrame:
    stats = _all_student_stats(m, *extra)
    return with_global_from(stats, _known(stats, m))


def deviation_from_global(spark: SparkSession, root: str) -> DataFrame:
    """Every student's average and its difference from the average over all marks."""
    m = Mart(spark, root)
    return (_known_with_global(m)
            .select("student_id", avg_col(), mean_round("g_total", "g_n").alias("global_avg"),
                    diff_round("total", "n", "g_total", "g_n").alias("deviation"), "n"))


DEVIATION_FROM_GLOBAL_SQL = f"""
WITH {MARKS}, g AS (SELECT sum(grade) AS gt, count(*) AS gn FROM m),
p AS (SELECT student_id, sum(grade) AS total, count(*) AS n FROM m JOIN student USING (student_id) GROUP BY 1)
SELECT p.student_id, {r2('p.total', 'p.n')} AS avg_grade, {r2('g.gt', 'g.gn')} AS global_avg,
       {r2_signed('(p.total*g.gn - g.gt*p.n)', '(p.n*g.gn)')} AS deviation, p.n
FROM p, g
"""


def students_above_avg(spark: SparkSession, root: str) -> DataFrame:
    """Students whose exact average is strictly above the exact average over all marks."""
    m = Mart(spark, root)
    return (_known_with_global(m)
            .filter(mean_gt("total", "n", "g_total", "g_n"))
            .select("student_id", avg_col(), "n"))


STUDENTS_ABOVE_AVG_SQL = f"""
WITH {MARKS}, g AS (SELECT sum(grade) AS gt, count(*) AS gn FROM m),
p AS (SELECT student_id, sum(grade) AS total, count(*) AS n FROM m JOIN student USING (student_id) GROUP BY 1)
SELECT p.student_id, {r2('p.total', 'p.n')} AS avg_grade, p.n FROM p, g
WHERE CAST(p.total AS HUGEINT) * g.gn > CAST(g.gt AS HUGEINT) * p.n
"""


def teachers_above_avg(spark: SparkSession, root: str) -> DataFrame:
    """Teachers whose exact average is strictly above the average over all marks."""
    m = Mart(spark, root)
    stats = grade_stats(m.grades("teacher_id"), ["teacher_id"])
    known = stats.join(m.teacher.select("teacher_id"), "teacher_id", "left_semi")
    return (with_global_from(stats, known)
            .filter(mean_gt("total", "n", "g_total", "g_n"))
            .select("teacher_id", avg_col(),
                    diff_round("total", "n", "g_total", "g_n").alias("deviation"), "n"))


TEACHERS_ABOVE_AVG_SQL = f"""
WITH {MARKS}, g AS (SELECT sum(grade) AS gt, count(*) AS gn FROM m),
p AS (SELECT teacher_id, sum(grade) AS total, count(*) AS n FROM m JOIN teacher USING (teacher_id) GROUP BY 1)
SELECT p.teacher_id, {r2('p.total', 'p.n')} AS avg_grade,
       {r2_signed('(p.total*g.gn - g.gt*p.n)', '(p.n*g.gn)')} AS deviation, p.n
FROM p, g WHERE CAST(p.total AS HUGEINT) * g.gn > CAST(g.gt AS HUGEINT) * p.n
"""


def min_above_global(spark: SparkSession, root: str) -> DataFrame:
    """Students whose lowest grade is strictly above the exact average over all marks."""
    m = Mart(spark, root)
    stats = _known_with_global(m, F.min("grade").alias("min_grade"), F.max("grade").alias("max_grade"))
    return (stats
            .filter(mean_gt(F.col("min_grade"), F.lit(1), "g_total", "g_n"))
            .select("student_id", avg_col(), "n", "min_grade", "max_grade"))


MIN_ABOVE_GLOBAL_SQL = f"""
WITH {MARKS}, g AS (SELECT sum(grade) AS gt, count(*) AS gn FROM m),
p AS (SELECT student_id, sum(grade) AS total, count(*) AS n, min(grade) AS min_grade, max(grade) AS max_grade
      FROM m JOIN student USING (student_id) GROUP BY 1)
SELECT p.student_id, {r2('p.total', 'p.n')} AS avg_grade, p.n, p.min_grade, p.max_grade
FROM p, g WHERE CAST(p.min_grade AS HUGEINT) * g.gn > g.gt
"""


def students_no_low_marks(spark: SparkSession, root: str, floor: int = 4) -> DataFrame:
    """Students with marks and none below ``floor`` (NOT EXISTS as one aggregate:
    grade is never NULL, so 'no mark below 4' is 'lowest mark at least 4')."""
    m = Mart(spark, root)
    return (_known_student_stats(m, F.min("grade").alias("min_grade"))
            .filter(F.col("min_grade") >= floor)
            .select("student_id", "n", avg_col()))


STUDENTS_NO_LOW_MARKS_SQL = f"""
WITH {MARKS}
SELECT s.student_id, count(*) AS n, {avg2('m.grade')} AS avg_grade
FROM student s JOIN m USING (student_id)
WHERE NOT EXISTS (SELECT 1 FROM m m2 WHERE m2.student_id = s.student_id AND m2.grade < 4)
GROUP BY 1
"""


def best_by_all(spark: SparkSession, root: str) -> DataFrame:
    """Students whose exact average is at least every other student's (all ties kept)."""
    m = Mart(spark, root)
    stats = _known_student_stats(m)
    # The best (total, n) pair; every student whose mean equals it exactly is kept.
    best = (stats.orderBy(exact_mean("total", "n").desc()).limit(1)
                 .select(F.col("total").alias("b_total"), F.col("n").alias("b_n")))
    equal = (F.col("total").cast("decimal(38,0)") * F.col("b_n").cast("decimal(38,0)")
             == F.col("b_total").cast("decimal(38,0)") * F.col("n").cast("decimal(38,0)"))
    return stats.crossJoin(F.broadcast(best)).filter(equal).select("student_id", avg_col(), "n")


BEST_BY_ALL_SQL = f"""
WITH {MARKS},
p AS (SELECT student_id, sum(grade) AS total, count(*) AS n FROM m JOIN student USING (student_id) GROUP BY 1)
SELECT student_id, {r2('total', 'n')} AS avg_grade, n FROM p
WHERE CAST(total AS DECIMAL(38,18)) / n >= ALL (SELECT CAST(total AS DECIMAL(38,18)) / n FROM p)
"""


def students_above_threshold(spark: SparkSession, root: str, t: str = "4.0", op: str = ">=",
                             on: str = "rounded") -> DataFrame:
    """Students with marks whose average grade reaches a threshold.

    ``on='rounded'`` compares the average rounded to 2 decimals, ``on='exact'`` the
    exact mean; ``op`` is '>=' or '>'.
    """
    if op not in (">=", ">") or on not in ("rounded", "exact"):
        raise ValueError("op must be '>=' or '>', on must be 'rounded' or 'exact'")
    m = Mart(spark, root)
    names = m.student.select("student_id", "last_name", "first_name")
    stats = grade_stats(m.grades("student_id"), ["student_id"]).join(names, "student_id")
    threshold = F.lit(t).cast("decimal(38,18)")
    value = F.col("avg_grade").cast("decimal(38,18)") if on == "rounded" else exact_mean("total", "n")
    stats = stats.withColumn("avg_grade", avg_col())
    cond = value >= threshold if op == ">=" else value > threshold
    return stats.filter(cond).select("student_id", "last_name", "first_name", "avg_grade", "n")


STUDENTS_ABOVE_THRESHOLD_SQL = f"""
WITH {MARKS}
SELECT * FROM (
  SELECT s.student_id, s.last_name, s.first_name, {avg2('m.grade')} AS avg_grade, count(*) AS n
  FROM m JOIN student s USING (student_id) GROUP BY 1, 2, 3) WHERE avg_grade >= 4.0
"""


def student_subject_above_avg(spark: SparkSession, root: str) -> DataFrame:
    """(student, subject) pairs whose exact average beats the subject's exact average."""
    m = Mart(spark, root)
    # Both references are grouping keys, so the existence checks run on the pairs.
    pairs = (grade_stats(m.grades("student_id", "subject_id"), ["student_id", "subject_id"])
             .join(m.student.select("student_id"), "student_id", "left_semi")
             .join(m.subject.select("subject_id"), "subject_id", "left_semi"))
    # Subject sums come from the pair sums: no second pass over the marks.
    subj = pairs.groupBy("subject_id").agg(F.sum("total").alias("s_total"), F.sum("n").alias("s_n"))
    return (pairs.join(subj, "subject_id")
                 .filter(mean_gt("total", "n", "s_total", "s_n"))
                 .select("student_id", "subject_id", avg_col(name="student_avg"),
                         mean_round("s_total", "s_n").alias("subject_avg"), "n"))


STUDENT_SUBJECT_ABOVE_AVG_SQL = f"""
WITH {MARKS},
k AS (SELECT m.* FROM m JOIN student USING (student_id) JOIN subject USING (subject_id)),
p AS (SELECT student_id, subject_id, sum(grade) AS total, count(*) AS n FROM k GROUP BY 1, 2),
s AS (SELECT subject_id, sum(grade) AS st, count(*) AS sn FROM k GROUP BY 1)
SELECT p.student_id, p.subject_id, {r2('p.total', 'p.n')} AS student_avg, {r2('s.st', 's.sn')} AS subject_avg, p.n
FROM p JOIN s USING (subject_id) WHERE CAST(p.total AS HUGEINT) * s.sn > CAST(s.st AS HUGEINT) * p.n
"""


def marks_above_subject_avg(spark: SparkSession, root: str, text: str = "physical training") -> DataFrame:
    """Marks strictly above their subject's exact average, for subjects whose name
    contains ``text`` ignoring case."""
    m = Mart(spark, root)
    subjects = m.subject.filter(contains_any_case("name", text)).select("subject_id")
    marks = m.marks("subject_id", "student_id", semi=(subjects, "subject_id"))
    subj = grade_stats(marks, ["subject_id"])
    # At most one row per subject; one subject may hold a tenth of all marks, so they stay in place.
    return (marks.join(F.broadcast(subj), "subject_id")
                 .filter(F.col("grade").cast("decimal(38,0)") * F.col("n") > F.col("total"))
                 .select("mark_id", "subject_id", "student_id", "grade",
                         mean_round("total", "n").alias("subject_avg")))


MARKS_ABOVE_SUBJECT_AVG_SQL = f"""
WITH {MARKS},
k AS (SELECT m.* FROM m JOIN subject s USING (subject_id) WHERE lower(s.name) LIKE '%physical training%'),
s AS (SELECT subject_id, sum(grade) AS st, count(*) AS sn FROM k GROUP BY 1)
SELECT k.mark_id, k.subject_id, k.student_id, k.grade, {r2('s.st', 's.sn')} AS subject_avg
FROM k JOIN s USING (subject_id) WHERE CAST(k.grade AS HUGEINT) * s.sn > s.st
"""


def deviation_from_each_group(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n largest gaps (student mean − group mean) over all student × group pairs.

    A group without marks has mean 0.  The pairs are never all formed: a pair can only
    be among the n largest if its student's mean is within 0.01 of the n-th best
    student mean (else n students beat it against the same group by more than one
    rounding step) and its group's mean within 0.01 of the n-th lowest group mean.
    Students with the same exact mean tie on every pair, so only the n smallest ids
    of each mean value are kept.  What remains is crossed with the few candidate groups.
    """
    m = Mart(spark, root)
    margin = F.lit("0.0100001").cast("decimal(38,18)")
    students = (_known_student_stats(m)
                .select("student_id", F.col("total").alias("s_total"), F.col("n").alias("s_n"),
                        exact_mean("total", "n").alias("s_mean")))
    s_cut = (students.orderBy(F.col("s_mean").desc()).limit(n)
                     .agg(F.min("s_mean").alias("s_cut")))
    by_value = Window.partitionBy("s_mean").orderBy("student_id")
    s_cand = (students.crossJoin(F.broadcast(s_cut))
                      .filter(F.col("s_mean") >= F.col("s_cut") - margin)
                      .withColumn("tie_pos", F.row_number().over(by_value))
                      .filter(F.col("tie_pos") <= n))

    g_stats = grade_stats(m.grades("group_id"), ["group_id"])
    groups = (m.group.select("group_id").join(g_stats, "group_id", "left")
              .select("group_id", F.col("total").alias("g_total"), F.col("n").alias("g_n"),
                      F.coalesce(exact_mean("total", "n"), F.lit(0).cast("decimal(38,18)")).alias("g_mean")))
    g_cut = groups.orderBy(F.col("g_mean").asc()).limit(n).agg(F.max("g_mean").alias("g_cut"))
    # Bounded by the group dimension, and in practice by n plus ties.
    g_cand = (groups.crossJoin(F.broadcast(g_cut))
                    .filter(F.col("g_mean") <= F.col("g_cut") + margin))

    pairs = s_cand.crossJoin(F.broadcast(g_cand)).select(
        "student_id", "group_id",
        mean_round("s_total", "s_n").alias("student_avg"),
        mean_round("g_total", "g_n").alias("group_avg"),
        diff_round("s_total", "s_n", F.coalesce("g_total", F.lit(0)),
                   F.coalesce("g_n", F.lit(1))).alias("deviation"))
    order = [F.col("deviation").desc(), F.col("student_id").asc(), F.col("group_id").asc()]
    return top_n(pairs, order, n, "place").select(
        "place", "student_id", "group_id", "student_avg", "group_avg", "deviation")


DEVIATION_FROM_EACH_GROUP_SQL = f"""
WITH {MARKS},
s AS (SELECT student_id, sum(grade) AS st, count(*) AS sn FROM m JOIN student USING (student_id) GROUP BY 1),
ga AS (SELECT group_id, sum(grade) AS gt, count(*) AS gn FROM m GROUP BY 1),
g AS (SELECT sg.group_id, ga.gt, ga.gn FROM study_group sg LEFT JOIN ga USING (group_id)),
p AS (SELECT s.student_id, g.group_id, {r2('s.st', 's.sn')} AS student_avg,
             CASE WHEN g.gn IS NOT NULL THEN {r2('g.gt', 'g.gn')} END AS group_avg,
             {r2_signed('(s.st*coalesce(g.gn,1) - coalesce(g.gt,0)*s.sn)', '(s.sn*coalesce(g.gn,1))')} AS deviation
      FROM s CROSS JOIN g)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY deviation DESC, student_id, group_id) AS INTEGER) AS place,
         student_id, group_id, student_avg, group_avg, deviation FROM p) WHERE place <= 10
"""

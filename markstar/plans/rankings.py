"""Rankings: best and weakest (student, group) pairs, teachers, top students per
faculty, latest and first rows by key.

Order is always total (exact mean, then count, then keys), so every place number is
reproducible.  Names are joined after the limit, to at most n rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import diff_round, exact_mean, mean_round, person
from ..operators.aggregate import avg_col, grade_stats, with_global_from
from ..operators.ranking import first_by_key, first_different, top_k_per, top_n
from ..sources.mart import Mart
from .sqltext import MARKS, r2, r2_signed


def _student_group_ranking(spark: SparkSession, root: str, n: int, best: bool) -> DataFrame:
    m = Mart(spark, root)
    pre = (grade_stats(m.grades("student_id", "group_id"), ["student_id", "group_id"])
           .join(m.student.select("student_id"), "student_id", "left_semi")
           .join(m.group.select("group_id"), "group_id", "left_semi"))
    mean = exact_mean("total", "n")
    order = [mean.desc() if best else mean.asc(), F.col("n").desc(),
             F.col("student_id").asc(), F.col("group_id").asc()]
    head = top_n(pre, order, n, "place")
    students = m.student.select("student_id", "last_name", "first_name")
    groups = m.group.select("group_id", F.col("name").alias("group_name"))
    return (head.join(students, "student_id").join(groups, "group_id")
                .select("place", "student_id", "last_name", "first_name", "group_id",
                        "group_name", avg_col(), "n"))


def top_student_groups(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n best (student, group) pairs by exact average grade, with place numbers."""
    return _student_group_ranking(spark, root, n, best=True)


def weakest_student_groups(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n weakest (student, group) pairs by exact average grade."""
    return _student_group_ranking(spark, root, n, best=False)


_PAIR_SQL = f"""
WITH {MARKS},
p AS (SELECT student_id, group_id, sum(grade) AS total, count(*) AS n,
             CAST(sum(grade) AS DECIMAL(38,18)) / count(*) AS mean
      FROM m JOIN student USING (student_id) JOIN study_group USING (group_id)
      GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY mean {{dir}}, n DESC, student_id, group_id) AS INTEGER) AS place FROM p)
SELECT r.place, r.student_id, s.last_name, s.first_name, r.group_id, g.name AS group_name,
       {r2('r.total', 'r.n')} AS avg_grade, r.n
FROM r JOIN student s USING (student_id) JOIN study_group g USING (group_id)
WHERE r.place <= 10
"""
TOP_STUDENT_GROUPS_SQL = _PAIR_SQL.format(dir="DESC")
WEAKEST_STUDENT_GROUPS_SQL = _PAIR_SQL.format(dir="ASC")


def _teacher_stats(m: Mart) -> DataFrame:
    return (grade_stats(m.grades("teacher_id"), ["teacher_id"])
            .join(m.teacher.select("teacher_id"), "teacher_id", "left_semi"))


def _teacher_order():
    return [exact_mean("total", "n").desc(), F.col("n").desc(), F.col("teacher_id").asc()]


def top_teachers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n teachers with the highest average grade given."""
    m = Mart(spark, root)
    head = top_n(_teacher_stats(m), _teacher_order(), n, "place")
    names = m.teacher.select("teacher_id", person("last_name", "first_name").alias("teacher"))
    return head.join(names, "teacher_id").select("place", "teacher_id", "teacher", avg_col(), "n")


TOP_TEACHERS_SQL = f"""
WITH {MARKS},
p AS (SELECT teacher_id, sum(grade) AS total, count(*) AS n FROM m JOIN teacher USING (teacher_id) GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY CAST(total AS DECIMAL(38,18)) / n DESC, n DESC, teacher_id) AS INTEGER) AS place FROM p)
SELECT r.place, r.teacher_id, t.last_name || ' ' || t.first_name AS teacher, {r2('r.total', 'r.n')} AS avg_grade, r.n
FROM r JOIN teacher t USING (teacher_id) WHERE r.place <= 10
"""


def teacher_rating(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top n teachers by average grade with the global average and the deviation from it.

    The global average covers all graded marks, those without a teacher included.
    """
    m = Mart(spark, root)
    stats = grade_stats(m.grades("teacher_id"), ["teacher_id"])
    known = stats.join(m.teacher.select("teacher_id"), "teacher_id", "left_semi")
    head = top_n(known, _teacher_order(), n, "place")
    return (with_global_from(stats, head)
                .select("place", "teacher_id", avg_col(),
                        mean_round("g_total", "g_n").alias("global_avg"),
                        diff_round("total", "n", "g_total", "g_n").alias("deviation"), "n"))


TEACHER_RATING_SQL = f"""
WITH {MARKS}, g AS (SELECT sum(grade) AS gt, count(*) AS gn FROM m),
p AS (SELECT teacher_id, sum(grade) AS total, count(*) AS n FROM m JOIN teacher USING (teacher_id) GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY CAST(total AS DECIMAL(38,18)) / n DESC, n DESC, teacher_id) AS INTEGER) AS place FROM p)
SELECT r.place, r.teacher_id, {r2('r.total', 'r.n')} AS avg_grade, {r2('g.gt', 'g.gn')} AS global_avg,
       {r2_signed('(r.total*g.gn - g.gt*r.n)', '(r.n*g.gn)')} AS deviation, r.n
FROM r, g WHERE r.place <= 10
"""


def top3_per_faculty(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k best students of each faculty by their average over that faculty's marks."""
    m = Mart(spark, root)
    pre = grade_stats(m.grades("student_id", "group_id"), ["group_id", "student_id"])
    per_fac = (pre.join(m.group.select("group_id", "faculty"), "group_id")
                  .groupBy("faculty", "student_id")
                  .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
                  .join(m.student.select("student_id"), "student_id", "left_semi"))
    order = [exact_mean("total", "n").desc(), F.col("n").desc(), F.col("student_id").asc()]
    top = top_k_per(per_fac, ["faculty"], order, k, "place")
    names = m.student.select("student_id", "last_name", "first_name")
    return (top.join(names, "student_id")
               .select("faculty", "place", "student_id", "last_name", "first_name", avg_col(), "n"))


TOP3_PER_FACULTY_SQL = f"""
WITH {MARKS},
p AS (SELECT g.faculty, m.student_id, sum(grade) AS total, count(*) AS n
      FROM m JOIN study_group g USING (group_id) JOIN student s USING (student_id) GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY faculty ORDER BY CAST(total AS DECIMAL(38,18)) / n DESC, n DESC, student_id) AS INTEGER) AS place FROM p)
SELECT r.faculty, r.place, r.student_id, s.last_name, s.first_name, {r2('r.total', 'r.n')} AS avg_grade, r.n
FROM r JOIN student s USING (student_id) WHERE r.place <= 3
"""


def recent_marks(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The n most recent marks: date descending with undated marks last, then key descending."""
    m = Mart(spark, root)
    order = [F.col("on_date").desc_nulls_last(), F.col("mark_id").desc()]
    marks = m.mark.select("mark_id", "on_date", "student_id", "subject_id", "grade")
    return top_n(first_different(marks, "mark_id", order, n), order, n).select("pos", *marks.columns)


RECENT_MARKS_SQL = """
WITH am AS (SELECT DISTINCT mark_id, on_date, student_id, subject_id, grade FROM mark)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY on_date DESC NULLS LAST, mark_id DESC) AS INTEGER) AS pos,
         mark_id, on_date, student_id, subject_id, grade FROM am) WHERE pos <= 50
"""

STUDENT_COLUMNS = ["student_id", "last_name", "first_name", "middle_name", "phone", "email", "enrolled_on"]


def list_students(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first n students by key, numbered."""
    m = Mart(spark, root)
    return first_by_key(m.student.select(*STUDENT_COLUMNS), "student_id", n)


LIST_STUDENTS_SQL = """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY student_id) AS INTEGER) AS pos, * FROM student) WHERE pos <= 100
"""


def latest_student(spark: SparkSession, root: str) -> DataFrame:
    """The most recently added student: the largest key."""
    m = Mart(spark, root)
    return m.student.orderBy(F.col("student_id").desc()).limit(1).select(*STUDENT_COLUMNS)


LATEST_STUDENT_SQL = "SELECT * FROM student ORDER BY student_id DESC LIMIT 1"

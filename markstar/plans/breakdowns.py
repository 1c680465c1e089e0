"""Breakdown reports: average grade and mark count by season, weekday, course, group,
faculty, month and grade value, and coverage of the dimensions.

All of them aggregate the de-duplicated, graded fact on its foreign keys first, so
the joins to the dimensions see at most one row per key value, never the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import contains_any_case, initial_label, iso_weekday, month_start, ratio_round
from ..operators.aggregate import avg_col, count_grade, coverage, grade_stats, regroup
from ..sources.mart import Mart
from .sqltext import MARKS, avg2, r2


def avg_by_season(spark: SparkSession, root: str, keep_unknown: bool = False) -> DataFrame:
    """Average grade and mark count per season of the year (``season_order`` gives the
    order: winter 1 .. autumn 4).

    Undated marks are left out, or with ``keep_unknown`` reported as season 'unknown'
    with order 5.
    """
    m = Mart(spark, root)
    where = None if keep_unknown else F.col("on_date").isNotNull()
    by_month = grade_stats(m.grades("on_date", where=where), [F.month("on_date").alias("month")])
    seasons = m.season
    if keep_unknown:
        seasons = seasons.unionByName(spark.createDataFrame(
            [(None, "unknown", 5)], "month int, season string, season_order int"))
    joined = by_month.join(seasons, by_month["month"].eqNullSafe(seasons["month"])).drop(seasons["month"])
    return (regroup(joined, ["season", "season_order"])
            .select("season", "season_order", avg_col(), "n"))


AVG_BY_SEASON_SQL = f"""
WITH {MARKS}
SELECT s.season, s.season_order, {avg2()} AS avg_grade, count(*) AS n
FROM m JOIN season s ON month(m.on_date) = s.month
GROUP BY s.season, s.season_order
"""


def avg_by_faculty_season(spark: SparkSession, root: str) -> DataFrame:
    """Average grade and mark count for every (faculty, season); faculty as stored."""
    m = Mart(spark, root)
    pre = grade_stats(m.grades("on_date", "group_id", where=F.col("on_date").isNotNull()),
                      ["group_id", F.month("on_date").alias("month")])
    joined = pre.join(m.group.select("group_id", "faculty"), "group_id").join(m.season, "month")
    return (regroup(joined, ["faculty", "season", "season_order"])
            .select("faculty", "season", "season_order", avg_col(), "n"))


AVG_BY_FACULTY_SEASON_SQL = f"""
WITH {MARKS}
SELECT g.faculty, s.season, s.season_order, {avg2()} AS avg_grade, count(*) AS n
FROM m JOIN study_group g USING (group_id) JOIN season s ON month(m.on_date) = s.month
GROUP BY g.faculty, s.season, s.season_order
"""


def avg_by_weekday_teacher(spark: SparkSession, root: str) -> DataFrame:
    """Average grade and count per ISO weekday (1 = Monday) and teacher."""
    m = Mart(spark, root)
    pre = grade_stats(m.grades("on_date", "teacher_id", where=F.col("on_date").isNotNull()),
                      [iso_weekday("on_date").alias("weekday"), "teacher_id"])
    teacher = m.teacher.select("teacher_id", initial_label("last_name", "first_name").alias("teacher"))
    return (pre.join(teacher, "teacher_id")
               .select(F.col("weekday").cast("int"), "teacher_id", "teacher", avg_col(), "n"))


AVG_BY_WEEKDAY_TEACHER_SQL = f"""
WITH {MARKS}
SELECT CAST(isodow(m.on_date) AS INTEGER) AS weekday, t.teacher_id,
       t.last_name || ' ' || substr(t.first_name, 1, 1) || '.' AS teacher,
       {avg2()} AS avg_grade, count(*) AS n
FROM m JOIN teacher t USING (teacher_id)
WHERE m.on_date IS NOT NULL
GROUP BY 1, 2, 3
"""


def subject_averages(m: Mart, marks: DataFrame) -> DataFrame:
    """Per subject known to the subject table: name, rounded mean and count."""
    pre = grade_stats(marks, ["subject_id"])
    return (pre.join(m.subject.select("subject_id", F.col("name").alias("subject")), "subject_id")
               .select("subject_id", "subject", avg_col(), "n"))


def avg_by_subject_for_weekday(spark: SparkSession, root: str, weekday: int = 7) -> DataFrame:
    """Average grade per subject for marks given on one ISO weekday (7 = Sunday)."""
    if not 1 <= weekday <= 7:
        raise ValueError("weekday must be 1 (Monday) .. 7 (Sunday)")
    m = Mart(spark, root)
    marks = m.grades("on_date", "subject_id", where=iso_weekday("on_date") == weekday)
    return subject_averages(m, marks)


AVG_BY_SUBJECT_FOR_WEEKDAY_SQL = f"""
WITH {MARKS}
SELECT s.subject_id, s.name AS subject, {avg2()} AS avg_grade, count(*) AS n
FROM m JOIN subject s USING (subject_id)
WHERE isodow(m.on_date) = 7
GROUP BY 1, 2
"""


def avg_by_subject_on_date(spark: SparkSession, root: str,
                           day: dt.date = dt.date(2026, 1, 15)) -> DataFrame:
    """Average grade and count per subject for the marks of one calendar day."""
    m = Mart(spark, root)
    marks = m.grades("on_date", "subject_id", where=F.col("on_date") == F.lit(day))
    return subject_averages(m, marks)


AVG_BY_SUBJECT_ON_DATE_SQL = f"""
WITH {MARKS}
SELECT s.subject_id, s.name AS subject, {avg2()} AS avg_grade, count(*) AS n
FROM m JOIN subject s USING (subject_id)
WHERE m.on_date = DATE '2026-01-15'
GROUP BY 1, 2
"""


def avg_by_course(spark: SparkSession, root: str) -> DataFrame:
    """Average grade, mark count and distinct students by year of study (group's course)."""
    m = Mart(spark, root)
    # (group, student) pre-aggregate keeps the distinct-student count exact after the join.
    pre = grade_stats(m.grades("group_id", "student_id"), ["group_id", "student_id"])
    joined = pre.join(m.group.select("group_id", "course"), "group_id")
    return (regroup(joined, ["course"], F.count_distinct("student_id").alias("students"))
            .select("course", avg_col(), "n", "students"))


AVG_BY_COURSE_SQL = f"""
WITH {MARKS}
SELECT g.course, {avg2()} AS avg_grade, count(*) AS n, count(DISTINCT m.student_id) AS students
FROM m JOIN study_group g USING (group_id)
GROUP BY g.course
"""


def _group_stats(m: Mart) -> DataFrame:
    return grade_stats(m.grades("group_id"), ["group_id"])


def avg_by_group(spark: SparkSession, root: str, text: str = "") -> DataFrame:
    """Average grade per group with marks; optionally only names containing ``text``
    (ignoring case)."""
    m = Mart(spark, root)
    groups = m.group.select("group_id", F.col("name").alias("group_name"))
    if text:
        groups = groups.filter(contains_any_case("group_name", text))
    return (_group_stats(m).join(groups, "group_id")
            .select("group_id", "group_name", avg_col(), "n"))


AVG_BY_GROUP_SQL = f"""
WITH {MARKS}
SELECT g.group_id, g.name AS group_name, {avg2()} AS avg_grade, count(*) AS n
FROM m JOIN study_group g USING (group_id)
GROUP BY 1, 2
"""


def marks_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Number of marks per group that has marks (a size check before changing groups)."""
    m = Mart(spark, root)
    groups = m.group.select("group_id", F.col("name").alias("group_name"))
    return _group_stats(m).join(groups, "group_id").select("group_id", "group_name", "n")


MARKS_PER_GROUP_SQL = f"""
WITH {MARKS}
SELECT g.group_id, g.name AS group_name, count(*) AS n
FROM m JOIN study_group g USING (group_id)
GROUP BY 1, 2
"""


def group_bands(spark: SparkSession, root: str, good: str = "4.50", weak: str = "3.50") -> DataFrame:
    """Each group's rounded average labelled 'good' (>= 4.50), 'weak' (< 3.50) or 'normal'."""
    m = Mart(spark, root)
    stats = (_group_stats(m).join(m.group.select("group_id"), "group_id")
             .select("group_id", avg_col(), "n"))
    g, w = F.lit(good).cast("decimal(18,2)"), F.lit(weak).cast("decimal(18,2)")
    band = (F.when(F.col("avg_grade") >= g, "good")
             .when(F.col("avg_grade") < w, "weak").otherwise("normal"))
    return stats.select("group_id", "avg_grade", "n", band.alias("band"))


GROUP_BANDS_SQL = f"""
WITH {MARKS}, a AS (SELECT group_id, {avg2()} AS avg_grade, count(*) AS n
                    FROM m JOIN study_group USING (group_id) GROUP BY 1)
SELECT group_id, avg_grade, n,
       CASE WHEN avg_grade >= 4.50 THEN 'good' WHEN avg_grade < 3.50 THEN 'weak' ELSE 'normal' END AS band
FROM a
"""


def grade_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Number of marks per grade value and its share of all marks in percent."""
    m = Mart(spark, root)
    per_grade = grade_stats(m.grades(), ["grade"])
    # At most four rows reach the window: the grand total is a sum over the grades.
    total = F.sum("n").over(Window.partitionBy())
    return per_grade.select("grade", "n", ratio_round(F.col("n") * 100, total).alias("pct"))


GRADE_DISTRIBUTION_SQL = f"""
WITH {MARKS}, g AS (SELECT grade, count(*) AS n FROM m GROUP BY grade)
SELECT grade, n, {r2('100*n', '(SELECT sum(n) FROM g)')} AS pct FROM g
"""


def monthly_series(spark: SparkSession, root: str) -> DataFrame:
    """Average grade and mark count per calendar month that has marks."""
    m = Mart(spark, root)
    marks = m.grades("on_date", where=F.col("on_date").isNotNull())
    return (grade_stats(marks, [month_start("on_date").alias("month_start")])
            .select("month_start", avg_col(), "n"))


MONTHLY_SERIES_SQL = f"""
WITH {MARKS}
SELECT CAST(date_trunc('month', on_date) AS DATE) AS month_start, {avg2()} AS avg_grade, count(*) AS n
FROM m WHERE on_date IS NOT NULL GROUP BY 1
"""


def group_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per group (all groups): distinct students, average, counts of 5s and 2s, min, max, n."""
    m = Mart(spark, root)
    marks = m.grades("group_id", "student_id")
    pre = grade_stats(
        marks, ["group_id", "student_id"],
        count_grade(marks, 5).alias("n5"), count_grade(marks, 2).alias("n2"),
        F.min("grade").alias("min_grade"), F.max("grade").alias("max_grade"))
    per_group = regroup(pre, ["group_id"],
                        F.count("student_id").alias("students"),
                        F.sum("n5").alias("n5"), F.sum("n2").alias("n2"),
                        F.min("min_grade").alias("min_grade"), F.max("max_grade").alias("max_grade"))
    groups = m.group.select("group_id", F.col("name").alias("group_name"))
    zero = F.lit(0).cast("bigint")
    return (coverage(groups, "group_id", per_group)
            .select("group_id", "group_name",
                    F.coalesce("students", zero).alias("students"), avg_col(),
                    F.coalesce("n5", zero).alias("n5"), F.coalesce("n2", zero).alias("n2"),
                    "min_grade", "max_grade", "n"))


GROUP_PROFILE_SQL = f"""
WITH {MARKS}
SELECT g.group_id, g.name AS group_name, count(DISTINCT m.student_id) AS students,
       CASE WHEN count(m.mark_id) > 0 THEN {avg2('m.grade')} END AS avg_grade,
       count(CASE WHEN m.grade = 5 THEN 1 END) AS n5, count(CASE WHEN m.grade = 2 THEN 1 END) AS n2,
       min(m.grade) AS min_grade, max(m.grade) AS max_grade, count(m.mark_id) AS n
FROM study_group g LEFT JOIN m USING (group_id)
GROUP BY 1, 2
"""


def _faculty_pre(m: Mart) -> DataFrame:
    # One row per (group, student, subject) with sums: exact distinct counts survive
    # the re-aggregation to faculty, and the join to groups sees no raw marks.
    pre = grade_stats(m.grades("group_id", "student_id", "subject_id"),
                      ["group_id", "student_id", "subject_id"])
    return pre.join(m.group.select("group_id", "faculty"), "group_id")


def faculty_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per faculty: distinct students, distinct subjects, average grade and mark count."""
    m = Mart(spark, root)
    return (regroup(_faculty_pre(m), ["faculty"],
                    F.count_distinct("student_id").alias("students"),
                    F.count_distinct("subject_id").alias("subjects"))
            .select("faculty", "students", "subjects", avg_col(), "n"))


FACULTY_STATS_SQL = f"""
WITH {MARKS}
SELECT g.faculty, count(DISTINCT m.student_id) AS students, count(DISTINCT m.subject_id) AS subjects,
       {avg2()} AS avg_grade, count(*) AS n
FROM m JOIN study_group g USING (group_id)
GROUP BY g.faculty
"""


def approx_faculty_stats(spark: SparkSession, root: str, lg_config_k: int = 12) -> DataFrame:
    """Faculty statistics with estimated distinct students and subjects, for mark
    tables too large for exact distinct counts.

    Each group gets a mergeable HyperLogLog sketch of its student and subject ids;
    the sketches of a faculty's groups are unioned, so only one small row per group
    reaches the join.  ``lg_config_k = 12`` gives about 1.6 % standard error.
    Average and count stay exact.
    """
    m = Mart(spark, root)
    per_group = grade_stats(
        m.grades("group_id", "student_id", "subject_id"), ["group_id"],
        F.hll_sketch_agg("student_id", lg_config_k).alias("students_hll"),
        F.hll_sketch_agg("subject_id", lg_config_k).alias("subjects_hll"))
    joined = per_group.join(m.group.select("group_id", "faculty"), "group_id")
    per_faculty = regroup(joined, ["faculty"],
                          F.hll_union_agg("students_hll").alias("students_hll"),
                          F.hll_union_agg("subjects_hll").alias("subjects_hll"))
    return per_faculty.select(
        "faculty",
        F.hll_sketch_estimate("students_hll").cast("double").alias("students_est"),
        F.hll_sketch_estimate("subjects_hll").cast("double").alias("subjects_est"),
        avg_col(), "n")


def student_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Every student with mark count and average, including students without marks."""
    m = Mart(spark, root)
    stats = grade_stats(m.grades("student_id"), ["student_id"])
    students = m.student.select("student_id", "last_name", "first_name")
    return (coverage(students, "student_id", stats)
            .select("student_id", "last_name", "first_name", "n", avg_col()))


STUDENT_COVERAGE_SQL = f"""
WITH {MARKS}
SELECT s.student_id, s.last_name, s.first_name, count(m.mark_id) AS n,
       CASE WHEN count(m.mark_id) > 0 THEN {avg2('m.grade')} END AS avg_grade
FROM student s LEFT JOIN m USING (student_id)
GROUP BY 1, 2, 3
"""


def subject_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Every subject with mark count and average, including subjects never graded."""
    m = Mart(spark, root)
    stats = grade_stats(m.grades("subject_id"), ["subject_id"])
    subjects = m.subject.select("subject_id", F.col("name").alias("subject"))
    return coverage(subjects, "subject_id", stats).select("subject_id", "subject", "n", avg_col())


SUBJECT_COVERAGE_SQL = f"""
WITH {MARKS}
SELECT s.subject_id, s.name AS subject, count(m.mark_id) AS n,
       CASE WHEN count(m.mark_id) > 0 THEN {avg2('m.grade')} END AS avg_grade
FROM subject s LEFT JOIN m USING (subject_id)
GROUP BY 1, 2
"""


def students_with_marks(spark: SparkSession, root: str) -> DataFrame:
    """Students that have at least one graded mark (an EXISTS test as a semi join)."""
    m = Mart(spark, root)
    # Distinct student ids first: the semi join then probes one row per student.
    with_marks = m.mark.filter(F.col("grade").between(2, 5)).select("student_id").distinct()
    return (m.student.select("student_id", "last_name", "first_name")
            .join(with_marks, "student_id", "left_semi"))


STUDENTS_WITH_MARKS_SQL = f"""
WITH {MARKS}
SELECT s.student_id, s.last_name, s.first_name FROM student s
WHERE EXISTS (SELECT 1 FROM m WHERE m.student_id = s.student_id)
"""


def distinct_faculties(spark: SparkSession, root: str) -> DataFrame:
    """Distinct faculty labels exactly as stored, numbered in code-point order."""
    m = Mart(spark, root)
    faculties = m.group.select("faculty").distinct()
    # Spark compares strings by UTF-8 bytes, which orders like Unicode code points.
    w = Window.orderBy("faculty")
    return faculties.select(F.row_number().over(w).cast("int").alias("pos"), "faculty")


DISTINCT_FACULTIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY faculty COLLATE "C") AS INTEGER) AS pos, faculty
FROM (SELECT DISTINCT faculty FROM study_group)
"""


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every mart table as stored (repeated rows counted each time)."""
    m = Mart(spark, root)
    names = ["mark", "student", "study_group", "teacher", "subject", "season", "mark_archive"]
    parts = [m.table(t).agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("table_name"), "n")
             for t in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = """
SELECT 'mark' AS table_name, count(*) AS n FROM mark
UNION ALL SELECT 'student', count(*) FROM student
UNION ALL SELECT 'study_group', count(*) FROM study_group
UNION ALL SELECT 'teacher', count(*) FROM teacher
UNION ALL SELECT 'subject', count(*) FROM subject
UNION ALL SELECT 'season', count(*) FROM season
UNION ALL SELECT 'mark_archive', count(*) FROM mark_archive
"""


def search_with_stats(spark: SparkSession, root: str, text: str = "ов") -> DataFrame:
    """Students whose last or first name contains ``text`` (ignoring case), each with
    average grade and mark count, including students without marks."""
    m = Mart(spark, root)
    hits = (m.student.select("student_id", "last_name", "first_name")
            .filter(contains_any_case("last_name", text) | contains_any_case("first_name", text)))
    # Only the hits' marks are aggregated: the semi join prunes the fact first.
    marks = m.marks("student_id", semi=(hits, "student_id"))
    stats = grade_stats(marks, ["student_id"])
    return (coverage(hits, "student_id", stats)
            .select("student_id", "last_name", "first_name", avg_col(), "n"))


SEARCH_WITH_STATS_SQL = f"""
WITH {MARKS}
SELECT s.student_id, s.last_name, s.first_name,
       CASE WHEN count(m.mark_id) > 0 THEN {avg2('m.grade')} END AS avg_grade, count(m.mark_id) AS n
FROM student s LEFT JOIN m USING (student_id)
WHERE lower(s.last_name) LIKE '%ов%' OR lower(s.first_name) LIKE '%ов%'
GROUP BY 1, 2, 3
"""


def late_arrivals(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Per month of the mark date: marks, marks loaded more than ``days`` days after their
    date, their share in percent and the longest delay in days.

    Shows how much of each month was still arriving late, which decides how long
    streaming aggregates must accept late marks.
    """
    m = Mart(spark, root)
    marks = m.all_marks("on_date", "loaded_at", where=F.col("on_date").isNotNull())
    # Days from the mark's date to the UTC day of arrival, whatever the session's zone.
    arrival_day = F.floor(F.unix_seconds("loaded_at") / 86400)
    delay = (arrival_day - F.datediff(F.col("on_date"), F.lit(dt.date(1970, 1, 1)))).cast("int")
    per_month = marks.groupBy(month_start("on_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(delay > days, 1)).alias("late"),
        F.max(delay).alias("max_delay_days"))
    return per_month.select("month_start", "n", "late",
                            ratio_round(F.col("late") * 100, "n").alias("late_pct"),
                            "max_delay_days")


LATE_ARRIVALS_SQL = """
WITH am AS (SELECT DISTINCT mark_id, on_date, loaded_at FROM mark WHERE on_date IS NOT NULL)
SELECT CAST(date_trunc('month', on_date) AS DATE) AS month_start, count(*) AS n,
       count(CASE WHEN CAST(loaded_at AS DATE) - on_date > 30 THEN 1 END) AS late,
       CAST(((200*100*count(CASE WHEN CAST(loaded_at AS DATE) - on_date > 30 THEN 1 END) + count(*)) // (2*count(*))) * 0.01 AS DECIMAL(18,2)) AS late_pct,
       CAST(max(CAST(loaded_at AS DATE) - on_date) AS INTEGER) AS max_delay_days
FROM am GROUP BY 1
"""

"""Views, lookups and searches: the readable mark views, key lookups, name searches,
the typed filter builder, trigram fuzzy search and per-student history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import contains_any_case, contains_exact, exact_mean
from ..operators.aggregate import avg_col, grade_stats
from ..operators.filters import Condition, apply_conditions, mark_condition
from ..operators.fuzzy import scored
from ..operators.ranking import first_different, number_rows, top_n
from ..operators.star import star_view, teacher_names, user_view
from ..sources.mart import Mart
from .rankings import STUDENT_COLUMNS
from .sqltext import ALL_MARKS, MARKS

_MARK_KEYS = ["on_date", "student_id", "group_id", "teacher_id", "subject_id", "grade"]


def marks_user_view(spark: SparkSession, root: str) -> DataFrame:
    """Every mark with its references replaced by names (NULL when missing)."""
    m = Mart(spark, root)
    return user_view(m).select("mark_id", "on_date", "student", "group_name", "teacher",
                               "subject", "grade")


_USER_VIEW_JOINS = """
FROM am LEFT JOIN student s USING (student_id) LEFT JOIN study_group g USING (group_id)
LEFT JOIN teacher t USING (teacher_id) LEFT JOIN subject j USING (subject_id)
"""
MARKS_USER_VIEW_SQL = f"""
WITH {ALL_MARKS}
SELECT am.mark_id, am.on_date, s.last_name || ' ' || s.first_name AS student, g.name AS group_name,
       t.last_name || ' ' || t.first_name AS teacher, j.name AS subject, am.grade
{_USER_VIEW_JOINS}
"""


def marks_tech_view(spark: SparkSession, root: str) -> DataFrame:
    """Every mark with both the id and the name of each reference."""
    m = Mart(spark, root)
    return user_view(m).select("mark_id", "on_date", "student_id", "student", "group_id",
                               "group_name", "teacher_id", "teacher", "subject_id", "subject", "grade")


MARKS_TECH_VIEW_SQL = f"""
WITH {ALL_MARKS}
SELECT am.mark_id, am.on_date, am.student_id, s.last_name || ' ' || s.first_name AS student,
       am.group_id, g.name AS group_name, am.teacher_id, t.last_name || ' ' || t.first_name AS teacher,
       am.subject_id, j.name AS subject, am.grade
{_USER_VIEW_JOINS}
"""

_STAR_COLUMNS = ["mark_id", "on_date", "last_name", "first_name", "group_name", "faculty",
                 "course", "subject", "teacher", "grade"]


def marks_star_view(spark: SparkSession, root: str) -> DataFrame:
    """Marks with student, group and subject required and teacher optional, carrying the
    group's faculty and course."""
    m = Mart(spark, root)
    return star_view(m).select(*_STAR_COLUMNS)


_STAR_SQL = f"""
WITH {ALL_MARKS}
SELECT am.mark_id, am.on_date, s.last_name, s.first_name, g.name AS group_name, g.faculty, g.course,
       j.name AS subject, t.last_name || ' ' || t.first_name AS teacher, am.grade,
       t.last_name AS t_last, t.first_name AS t_first
FROM am JOIN student s USING (student_id) JOIN study_group g USING (group_id)
JOIN subject j USING (subject_id) LEFT JOIN teacher t USING (teacher_id)
"""
MARKS_STAR_VIEW_SQL = f"SELECT {', '.join(_STAR_COLUMNS)} FROM ({_STAR_SQL})"


def mark_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key-only projection of the fact: one row per mark_id."""
    m = Mart(spark, root)
    return m.all_marks(*_MARK_KEYS).select("mark_id", "student_id", "group_id", "teacher_id",
                                           "subject_id", "grade", "on_date")


MARK_KEYS_SQL = """
SELECT DISTINCT mark_id, student_id, group_id, teacher_id, subject_id, grade, on_date FROM mark
"""


def preview_rows(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """A few rows of the user view and of the raw fact, labelled by source."""
    m = Mart(spark, root)
    first = first_different(m.mark, "mark_id", [F.col("mark_id")], k)
    view = user_view(m, first).select(F.lit("view").alias("source"), "mark_id", "grade")
    raw = m.mark.select(F.lit("raw").alias("source"), "mark_id", "grade").limit(k)
    return view.unionByName(raw)


def student_by_id(spark: SparkSession, root: str, ids: list[int] | None = None) -> DataFrame:
    """Students whose key is in ``ids`` (pushed into the scan as an IN filter)."""
    ids = ids if ids is not None else [1, 2, 3, 999999999]
    m = Mart(spark, root)
    return m.student.filter(F.col("student_id").isin(ids)).select(*STUDENT_COLUMNS)


STUDENT_BY_ID_SQL = "SELECT * FROM student WHERE student_id IN (1, 2, 3, 999999999)"


def search_students_exact_case(spark: SparkSession, root: str, text: str = "Ко") -> DataFrame:
    """Students whose last or first name contains ``text`` exactly (case-sensitive, literal)."""
    m = Mart(spark, root)
    return (m.student.filter(contains_exact("last_name", text) | contains_exact("first_name", text))
            .select("student_id", "last_name", "first_name"))


SEARCH_STUDENTS_EXACT_CASE_SQL = """
SELECT student_id, last_name, first_name FROM student
WHERE contains(last_name, 'Ко') OR contains(first_name, 'Ко')
"""


def search_students_any_case(spark: SparkSession, root: str, text: str = "ко") -> DataFrame:
    """Students whose last name, first name, phone or email contains ``text`` ignoring case."""
    m = Mart(spark, root)
    cols = ["last_name", "first_name", "phone", "email"]
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(contains_any_case(c, text), F.lit(False))
    return m.student.filter(cond).select("student_id", *cols)


SEARCH_STUDENTS_ANY_CASE_SQL = """
SELECT student_id, last_name, first_name, phone, email FROM student
WHERE contains(lower(last_name), 'ко') OR contains(lower(first_name), 'ко')
   OR contains(lower(phone), 'ко') OR contains(lower(email), 'ко')
"""


def groups_of_faculty(spark: SparkSession, root: str, text: str = "physics") -> DataFrame:
    """Groups of faculties whose label contains ``text`` ignoring case, by course and name."""
    m = Mart(spark, root)
    groups = m.group.filter(contains_any_case("faculty", text))
    order = [F.col("course"), F.col("name"), F.col("group_id")]
    return number_rows(groups, order).select(F.col("pos").cast("int"), "group_id", "name", "course", "faculty")


GROUPS_OF_FACULTY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY course, name, group_id) AS INTEGER) AS pos, group_id, name, course, faculty
FROM study_group WHERE contains(lower(faculty), 'physics')
"""

DEFAULT_FILTER = [
    Condition("faculty", "contains", "engineering"),
    Condition("grade", ">=", 4),
    Condition("date", ">=", "2025-01-01"),
    Condition("teacher", "contains", "а"),
]


def filter_marks(spark: SparkSession, root: str,
                 conditions: list[Condition] | None = None,
                 fuzzy: tuple[str, float] | None = None) -> DataFrame:
    """Star rows meeting every typed condition (default: engineering faculties, grade >= 4,
    dated from 2025, teacher's name containing 'а').

    ``fuzzy=(text, threshold)`` also requires a trigram match of the names, as in
    ``fuzzy_search_marks``.
    """
    m = Mart(spark, root)
    conditions = conditions if conditions is not None else DEFAULT_FILTER
    # Conditions on the mark's own columns narrow the fact before it is de-duplicated.
    marks = m.all_marks("on_date", "student_id", "group_id", "teacher_id", "subject_id", "grade",
                        where=mark_condition(conditions))
    star = star_view(m, marks, teacher_parts=True)
    hits = apply_conditions(star, conditions)
    if fuzzy is not None:
        hits = hits.join(fuzzy_search_marks(spark, root, *fuzzy).select("mark_id"), "mark_id", "left_semi")
    return hits.select("mark_id", "on_date", "faculty", "subject", "grade")


FILTER_MARKS_SQL = f"""
SELECT mark_id, on_date, faculty, subject, grade FROM ({_STAR_SQL})
WHERE contains(lower(faculty), 'engineering') AND grade >= 4 AND on_date >= DATE '2025-01-01'
  AND (contains(lower(t_last), 'а') OR contains(lower(t_first), 'а'))
"""


def fuzzy_search_marks(spark: SparkSession, root: str, q: str = "Physcal Trainng",
                       t: float = 0.3) -> DataFrame:
    """Star marks whose student, teacher, group or subject names resemble ``q``
    (trigram similarity >= t); score = the best similarity over the six names."""
    m = Mart(spark, root)
    marks = m.mark.select("mark_id", "student_id", "group_id", "teacher_id", "subject_id")
    s = scored(m.student, "student_id", q, t, "last_name", "first_name", name="s_score")
    g = scored(m.group, "group_id", q, t, "name", name="g_score")
    j = scored(m.subject, "subject_id", q, t, "name", name="j_score")
    tt = scored(m.teacher, "teacher_id", q, t, "last_name", "first_name", name="t_score")
    joined = (marks.join(s, "student_id").join(g, "group_id").join(j, "subject_id")
                   .join(tt, "teacher_id", "left"))
    score = F.greatest("s_score", "g_score", "j_score", "t_score")
    hits = joined.select("mark_id", score.alias("score")).filter(F.col("score").isNotNull())
    return hits.dropDuplicates(["mark_id"])  # copies of a mark have equal scores


def student_history(spark: SparkSession, root: str, student_id: int = 1) -> DataFrame:
    """All marks of one student, newest first (undated last), with group, subject and
    teacher names."""
    m = Mart(spark, root)
    marks = m.all_marks("on_date", "student_id", "group_id", "teacher_id", "subject_id", "grade",
                        where=F.col("student_id") == student_id)
    joined = (marks.join(m.group.select("group_id", F.col("name").alias("group_name")), "group_id", "left")
                   .join(m.subject.select("subject_id", F.col("name").alias("subject")), "subject_id", "left")
                   .join(teacher_names(m), "teacher_id", "left"))
    order = [F.col("on_date").desc_nulls_last(), F.col("mark_id").desc()]
    return number_rows(joined, order).select(F.col("pos").cast("int"), "mark_id", "on_date", "group_name", "subject",
                                             "teacher", "grade")


STUDENT_HISTORY_SQL = f"""
WITH {ALL_MARKS}
SELECT CAST(row_number() OVER (ORDER BY am.on_date DESC NULLS LAST, am.mark_id DESC) AS INTEGER) AS pos,
       am.mark_id, am.on_date, g.name AS group_name, j.name AS subject,
       t.last_name || ' ' || t.first_name AS teacher, am.grade
FROM am LEFT JOIN study_group g USING (group_id) LEFT JOIN subject j USING (subject_id)
LEFT JOIN teacher t USING (teacher_id) WHERE am.student_id = 1
"""


def top_group_share(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """The n best groups by exact average over star marks, each with its share (in %)
    of the sum of those n rounded averages."""
    m = Mart(spark, root)
    # Reduce to (group, student, subject) sums before checking the star's references.
    pre = (grade_stats(m.marks("group_id", "student_id", "subject_id"),
                       ["group_id", "student_id", "subject_id"])
           .join(m.student.select("student_id"), "student_id", "left_semi")
           .join(m.subject.select("subject_id"), "subject_id", "left_semi")
           .join(m.group.select("group_id"), "group_id", "left_semi"))
    per_group = pre.groupBy("group_id").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    order = [exact_mean("total", "n").desc(), F.col("n").desc(), F.col("group_id").asc()]
    head = top_n(per_group, order, n, "rank").withColumn("avg_grade", avg_col())
    shares = head.crossJoin(F.broadcast(head.agg(F.sum("avg_grade").alias("sum_avg"))))
    names = m.group.select("group_id", F.col("name").alias("group_name"))
    return (shares.join(names, "group_id")
                  .select("rank", "group_id", "group_name", "avg_grade", "n",
                          (F.col("avg_grade").cast("double") * 100 / F.col("sum_avg").cast("double")).alias("share_pct")))


TOP_GROUP_SHARE_SQL = f"""
WITH {MARKS},
p AS (SELECT m.group_id, g.name AS group_name, sum(grade) AS total, count(*) AS n
      FROM m JOIN student USING (student_id) JOIN study_group g USING (group_id) JOIN subject USING (subject_id)
      GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY CAST(total AS DECIMAL(38,18)) / n DESC, n DESC, group_id) AS INTEGER) AS rank
      FROM p),
h AS (SELECT rank, group_id, group_name, CAST(((200*total+n) // (2*n)) * 0.01 AS DECIMAL(18,2)) AS avg_grade, n FROM r WHERE rank <= 8)
SELECT rank, group_id, group_name, avg_grade, n, CAST(avg_grade AS DOUBLE) * 100 / (SELECT CAST(sum(avg_grade) AS DOUBLE) FROM h) AS share_pct FROM h
"""


def group_count_share(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """The n groups with the most graded marks and each one's share (in %) of all graded
    marks of known groups; ties by group_id.  The count-based companion of
    ``top_group_share`` (a pie of mark counts by group)."""
    m = Mart(spark, root)
    per_group = (grade_stats(m.marks("group_id"), ["group_id"])
                 .join(m.group.select("group_id"), "group_id", "left_semi"))
    total = per_group.agg(F.sum("n").alias("all_n"))
    head = top_n(per_group, [F.col("n").desc(), F.col("group_id").asc()], n, "rank")
    names = m.group.select("group_id", F.col("name").alias("group_name"))
    return (head.crossJoin(F.broadcast(total)).join(names, "group_id")
                .select("rank", "group_id", "group_name", "n",
                        (F.col("n") * 100.0 / F.col("all_n")).alias("share_pct")))


GROUP_COUNT_SHARE_SQL = f"""
WITH {MARKS}, p AS (SELECT group_id, name AS group_name, count(*) AS n FROM m JOIN study_group USING (group_id) GROUP BY 1, 2)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, group_id) AS INTEGER) AS rank, group_id, group_name, n,
         n * 100.0 / (SELECT sum(n) FROM p) AS share_pct FROM p) WHERE rank <= 8
"""

"""Data-quality jobs: mark rules, student rules, orphaned references and a summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import rule_counts, violations, with_reference_flags
from ..sources.mart import Mart
from ..sources.schemas import MARK_FIELDS
from ..sources.store import run_folder

MARK_RULES = ["grade_domain", "date_missing", "date_range",
              "fk_student", "fk_group", "fk_teacher", "fk_subject"]
STUDENT_RULES = ["phone_len", "email_unique", "name_len", "name_missing"]
_REFS = [("student", "student_id"), ("group", "group_id"), ("teacher", "teacher_id"),
         ("subject", "subject_id")]


def mark_rules(as_of: dt.date):
    rules = [
        ("grade_domain", ~F.col("grade").between(2, 5)),
        ("date_missing", F.col("on_date").isNull()),
        ("date_range", (F.col("on_date") < F.lit(dt.date(2000, 1, 1))) | (F.col("on_date") > F.lit(as_of))),
    ]
    for name, key in _REFS:
        rules.append((f"fk_{name}", F.col(f"{name}_orphan")))
    return rules


def flagged_marks(m: Mart, marks: DataFrame) -> DataFrame:
    dims = {"student": m.student, "group": m.group, "teacher": m.teacher, "subject": m.subject}
    return with_reference_flags(marks, [(name, dims[name], key) for name, key in _REFS])


def mark_violations(m: Mart, marks: DataFrame, as_of: dt.date) -> DataFrame:
    """(mark_id, rule) for every rule a mark breaks (marks: one row per mark_id)."""
    return violations(flagged_marks(m, marks), "mark_id", mark_rules(as_of))


def checked_marks(m: Mart, marks: DataFrame, as_of: dt.date) -> DataFrame:
    """Marks with ``rules``: the sorted names of the rules each one breaks (empty if none)."""
    failed = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                for name, cond in mark_rules(as_of)]), lambda x: x.isNotNull())
    return flagged_marks(m, marks).select(*marks.columns, failed.alias("rules"))


def validate_marks(spark: SparkSession, root: str, out: str | None = None,
                   as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """List every (mark, broken rule); write valid marks, quarantined marks with their
    failed rules, and a count of marks per rule.

    The rules are evaluated once: the checked marks are written, and the valid and the
    quarantined marks are cut from those files.  The list and the counts need only the
    quarantined ones.
    """
    m = Mart(spark, root)
    out = out or run_folder(spark, "validate_marks")
    checked_path = f"{out}/mark_checked"
    checked_marks(m, m.all_marks(*MARK_FIELDS, "loaded_at"), as_of).write.mode("overwrite").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    checked.filter(F.size("rules") == 0).drop("rules").write.mode("overwrite").parquet(f"{out}/mark_valid")
    checked.filter(F.size("rules") > 0).write.mode("overwrite").parquet(f"{out}/mark_quarantine")
    viol = spark.read.parquet(f"{out}/mark_quarantine").select("mark_id", F.explode("rules").alias("rule"))
    rule_counts(viol, "mark_id", MARK_RULES, "mark").write.mode("overwrite").parquet(f"{out}/mark_rule_counts")
    return viol


VALIDATE_MARKS_SQL = """
WITH am AS (SELECT DISTINCT mark_id, on_date, student_id, group_id, teacher_id, subject_id, grade FROM mark)
SELECT mark_id, 'grade_domain' AS rule FROM am WHERE grade NOT BETWEEN 2 AND 5
UNION ALL SELECT mark_id, 'date_missing' FROM am WHERE on_date IS NULL
UNION ALL SELECT mark_id, 'date_range' FROM am WHERE on_date < DATE '2000-01-01' OR on_date > DATE '2026-07-01'
UNION ALL SELECT mark_id, 'fk_student' FROM am WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM student)
UNION ALL SELECT mark_id, 'fk_group' FROM am WHERE group_id IS NOT NULL AND group_id NOT IN (SELECT group_id FROM study_group)
UNION ALL SELECT mark_id, 'fk_teacher' FROM am WHERE teacher_id IS NOT NULL AND teacher_id NOT IN (SELECT teacher_id FROM teacher)
UNION ALL SELECT mark_id, 'fk_subject' FROM am WHERE subject_id IS NOT NULL AND subject_id NOT IN (SELECT subject_id FROM subject)
"""


def student_violations(students: DataFrame) -> DataFrame:
    """(student_id, rule) for every rule a student breaks."""
    repeated = (students.where(F.col("email").isNotNull()).groupBy("email")
                .agg(F.count(F.lit(1)).alias("_holders")).where(F.col("_holders") > 1)
                .select("email", F.lit(True).alias("_email_repeated")))
    flagged = students.join(repeated, "email", "left")
    rules = [
        ("phone_len", F.col("phone").isNotNull() & (F.length("phone") < 10)),
        ("email_unique", F.col("_email_repeated").isNotNull()),
        ("name_len", (F.length("last_name") > 50) | (F.length("first_name") > 50)
                     | (F.length("middle_name") > 50)),
        ("name_missing", F.col("last_name").isNull() | F.col("first_name").isNull()),
    ]
    return violations(flagged, "student_id", rules)


def validate_students(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """List every (student, broken rule) and write a count of students per rule."""
    m = Mart(spark, root)
    out = out or run_folder(spark, "validate_students")
    path = f"{out}/student_violations"
    student_violations(m.student).write.mode("overwrite").parquet(path)
    viol = spark.read.parquet(path)
    rule_counts(viol, "student_id", STUDENT_RULES, "student").write.mode("overwrite").parquet(
        f"{out}/student_rule_counts")
    return viol


VALIDATE_STUDENTS_SQL = """
SELECT student_id, 'phone_len' AS rule FROM student WHERE phone IS NOT NULL AND length(phone) < 10
UNION ALL SELECT s.student_id, 'email_unique' FROM student s
  WHERE s.email IS NOT NULL AND (SELECT count(*) FROM student t WHERE t.email = s.email) > 1
UNION ALL SELECT student_id, 'name_len' FROM student
  WHERE length(last_name) > 50 OR length(first_name) > 50 OR length(middle_name) > 50
UNION ALL SELECT student_id, 'name_missing' FROM student WHERE last_name IS NULL OR first_name IS NULL
"""


def dq_rule_counts(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """One line per rule of both validations with the number of violating records."""
    m = Mart(spark, root)
    marks = rule_counts(mark_violations(m, m.all_marks(*MARK_FIELDS), as_of), "mark_id", MARK_RULES, "mark")
    students = rule_counts(student_violations(m.student), "student_id", STUDENT_RULES, "student")
    return marks.unionByName(students)


DQ_RULE_COUNTS_SQL = f"""
WITH v AS ({VALIDATE_MARKS_SQL}), w AS ({VALIDATE_STUDENTS_SQL}),
r AS (SELECT * FROM (VALUES ('mark', 'grade_domain'), ('mark', 'date_missing'), ('mark', 'date_range'),
        ('mark', 'fk_student'), ('mark', 'fk_group'), ('mark', 'fk_teacher'), ('mark', 'fk_subject'),
        ('student', 'phone_len'), ('student', 'email_unique'), ('student', 'name_len'), ('student', 'name_missing')) t(table_name, rule))
SELECT r.table_name, r.rule,
  CASE WHEN r.table_name = 'mark' THEN (SELECT count(DISTINCT mark_id) FROM v WHERE v.rule = r.rule)
       ELSE (SELECT count(DISTINCT student_id) FROM w WHERE w.rule = r.rule) END AS n
FROM r
"""


def fk_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Per reference column and value: marks pointing to no dimension row.

    Each mark gives one (reference, value) row per reference; these are counted in one
    aggregate, so the anti join sees one row per value, not the fact.
    """
    m = Mart(spark, root)
    marks = m.all_marks("student_id", "group_id", "teacher_id", "subject_id")
    dims = {"student": m.student, "group": m.group, "teacher": m.teacher, "subject": m.subject}
    refs = marks.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("ref"), F.col(key).alias("ref_id")) for name, key in _REFS])))
    counts = refs.filter("ref_id IS NOT NULL").groupBy("ref", "ref_id").agg(F.count(F.lit(1)).alias("n"))
    known = None
    for name, key in _REFS:
        ids = dims[name].select(F.lit(name).alias("ref"), F.col(key).alias("ref_id"))
        known = ids if known is None else known.unionByName(ids)
    return counts.join(known, ["ref", "ref_id"], "left_anti")


FK_ORPHANS_SQL = """
WITH am AS (SELECT DISTINCT mark_id, student_id, group_id, teacher_id, subject_id FROM mark)
SELECT 'student' AS ref, student_id AS ref_id, count(*) AS n FROM am
  WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM student) GROUP BY 2
UNION ALL SELECT 'group', group_id, count(*) FROM am
  WHERE group_id IS NOT NULL AND group_id NOT IN (SELECT group_id FROM study_group) GROUP BY 2
UNION ALL SELECT 'teacher', teacher_id, count(*) FROM am
  WHERE teacher_id IS NOT NULL AND teacher_id NOT IN (SELECT teacher_id FROM teacher) GROUP BY 2
UNION ALL SELECT 'subject', subject_id, count(*) FROM am
  WHERE subject_id IS NOT NULL AND subject_id NOT IN (SELECT subject_id FROM subject) GROUP BY 2
"""

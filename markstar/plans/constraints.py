"""Declared constraints of every table, and a check of the change feed before it is applied."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.quality import rule_counts, violations, with_reference_flags
from ..sources.mart import Mart
from ..sources.schemas import MARK_FIELDS
from ..sources.store import run_folder

FIRST_DAY = dt.date(2000, 1, 1)
#: Key of each table, and the most characters its text columns may have.
TABLES = {
    "mark": ("mark_id", {}),
    "student": ("student_id", {"phone": 20, "email": 100}),
    "study_group": ("group_id", {"name": 20, "faculty": 50}),
    "teacher": ("teacher_id", {"last_name": 50, "first_name": 50, "middle_name": 50, "degree": 50, "position": 50}),
    "subject": ("subject_id", {"name": 100}),
    "season": ("month", {"season": 10}),
    "mark_archive": ("mark_id", {}),
}


def _any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions])


def table_violations(m: Mart, table: str, as_of: dt.date) -> tuple[DataFrame, list[str]]:
    """(record_id, rule) for each constraint of one table that a record breaks, and the
    names of the table's rules.

    Rows are partitioned on the key once; repeated rows are dropped and the rows of a key
    compared there.
    """
    key, lengths = TABLES[table]
    broken = {}
    if lengths:
        broken["text_length"] = _any_of([F.length(c) > most for c, most in lengths.items()])
    if table == "mark_archive":
        broken["grade_domain"] = ~F.col("grade").between(2, 5)
        broken["date_range"] = (F.col("on_date") < F.lit(FIRST_DAY)) | (F.col("on_date") > F.lit(as_of))
    rows = m.table(table).filter(F.col(key).isNotNull()).repartition(key).distinct()
    records = rows.groupBy(F.col(key).alias("record_id")).agg(
        (F.count(F.lit(1)) > 1).alias("key_unique"), *[F.bool_or(c).alias(rule) for rule, c in broken.items()])
    rules = ["key_unique", *broken]
    found = violations(records, "record_id", [(rule, F.col(rule)) for rule in rules])
    if table == "study_group":
        names = m.group.filter("name IS NOT NULL AND group_id IS NOT NULL").select("name", "group_id").distinct()
        shared = names.groupBy("name").agg(F.count(F.lit(1)).alias("_holders")).filter("_holders > 1")
        found = found.unionByName(names.join(shared, "name", "left_semi").select(
            F.col("group_id").alias("record_id"), F.lit("name_unique").alias("rule")).distinct())
        rules.append("name_unique")
    return found, rules


def validate_constraints(spark: SparkSession, root: str, out: str | None = None,
                         as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """Records that break a declared key, unique name, text length or value range, over all
    tables of the mart; also writes a count of records per table and rule, zeros included."""
    m = Mart(spark, root)
    out = out or run_folder(spark, "validate_constraints")
    found = {table: table_violations(m, table, as_of) for table in TABLES}
    path = f"{out}/constraint_violations"
    reduce(DataFrame.unionByName, [rows.select(F.lit(table).alias("table_name"), "record_id", "rule")
                                   for table, (rows, _) in found.items()]).write.mode("overwrite").parquet(path)
    broken = spark.read.parquet(path)
    counts = [rule_counts(broken.filter(F.col("table_name") == table), "record_id", rules, table)
              for table, (_, rules) in found.items()]
    reduce(DataFrame.unionByName, counts).write.mode("overwrite").parquet(f"{out}/constraint_counts")
    return broken


def _key_sql(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, {key} AS record_id, 'key_unique' AS rule FROM (SELECT DISTINCT * FROM {table}) "
            f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1")


VALIDATE_CONSTRAINTS_SQL = " UNION ALL ".join(_key_sql(table, key) for table, (key, _) in TABLES.items()) + """
UNION SELECT 'study_group', g.group_id, 'name_unique' FROM study_group g JOIN study_group h ON g.name = h.name AND g.group_id <> h.group_id
UNION SELECT 'study_group', group_id, 'text_length' FROM study_group WHERE length(name) > 20 OR length(faculty) > 50
UNION SELECT 'teacher', teacher_id, 'text_length' FROM teacher WHERE length(last_name) > 50 OR length(first_name) > 50
  OR length(middle_name) > 50 OR length(degree) > 50 OR length(position) > 50
UNION SELECT 'subject', subject_id, 'text_length' FROM subject WHERE length(name) > 100
UNION SELECT 'season', month, 'text_length' FROM season WHERE length(season) > 10
UNION SELECT 'student', student_id, 'text_length' FROM student WHERE length(phone) > 20 OR length(email) > 100
UNION SELECT 'mark_archive', mark_id, 'grade_domain' FROM mark_archive WHERE grade NOT BETWEEN 2 AND 5
UNION SELECT 'mark_archive', mark_id, 'date_range' FROM mark_archive WHERE on_date < DATE '2000-01-01' OR on_date > DATE '2026-07-01'
"""

REFERENCES = ["student", "group", "teacher", "subject"]
CHANGE_RULES = ["op", "exists", "absent", "before", "after", "grade_domain", "date_missing", "date_range",
                *[f"fk_{name}" for name in REFERENCES]]


def checked_changes(m: Mart) -> DataFrame:
    """The change feed, one row per change_id, with ``rules``: the rules each change breaks.

    A mark's state before a change is what its previous change left, else its stored row.
    Only marks that the feed names are read from the mark table.
    """
    changes = m.changes.dropDuplicates(["change_id"])
    known_op = F.coalesce(F.col("op").isin("I", "U", "D"), F.lit(False))
    stored = m.all_marks(*MARK_FIELDS, semi=(m.changes.select("mark_id").distinct(), "mark_id"))
    image = F.struct(*MARK_FIELDS)
    # A change of unknown kind leaves no state, so it is ordered among its own kind.
    order = Window.partitionBy("mark_id", "_valid_op").orderBy("change_id")
    rows = (changes.withColumn("_valid_op", known_op)
                   .withColumn("_last", F.lag(F.struct("op", "after")).over(order))
                   .join(stored.select("mark_id", image.alias("_stored")), "mark_id", "left"))
    first = F.col("_last").isNull()
    rows = (rows.withColumn("_present", F.when(first, F.col("_stored").isNotNull()).otherwise(F.col("_last.op") != "D"))
                .withColumn("_state", F.when(first, F.col("_stored")).otherwise(F.col("_last.after")))
                .select("*", *[F.col(f"after.{f}").alias(f) for f in MARK_FIELDS]))
    dims = {"student": m.student, "group": m.group, "teacher": m.teacher, "subject": m.subject}
    rows = with_reference_flags(rows, [(name, dims[name], f"{name}_id") for name in REFERENCES])

    known, present, op = F.col("_valid_op"), F.col("_present"), F.col("op")
    differs = _any_of([~F.col(f"before.{f}").eqNullSafe(F.col(f"_state.{f}")) for f in MARK_FIELDS])
    sets = known & (op != "D")
    new = sets & F.col("after").isNotNull()
    # Days are those of UTC, whatever the session's time zone.
    changed_on = F.date_from_unix_date(F.floor(F.unix_seconds("changed_at") / 86400).cast("int"))
    rules = {
        "op": ~known,
        "exists": known & (op == "I") & present,
        "absent": known & (op != "I") & ~present,
        "before": known & (op != "I") & present & (F.col("before").isNull() | differs),
        "after": sets & F.col("after").isNull(),
        "grade_domain": new & ~F.coalesce(F.col("grade").between(2, 5), F.lit(False)),
        "date_missing": new & F.col("on_date").isNull(),
        "date_range": new & ((F.col("on_date") < F.lit(FIRST_DAY)) | (F.col("on_date") > changed_on)),
        **{f"fk_{name}": new & F.col(f"{name}_orphan") for name in REFERENCES},
    }
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules.items()]))
    return rows.select(*m.changes.columns, failed.alias("rules"))


def validate_mark_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Faults of the mark change feed, one row per change and broken rule.

    Changes are checked once and written; faulty ones go to a quarantine table with their
    rules, the others to a table ready to apply, and the number of changes per rule to a third.
    """
    out = out or run_folder(spark, "validate_mark_changes")
    path = f"{out}/change_checked"
    checked_changes(Mart(spark, root)).write.mode("overwrite").parquet(path)
    checked = spark.read.parquet(path)
    checked.filter(F.size("rules") > 0).write.mode("overwrite").parquet(f"{out}/change_quarantine")
    checked.filter(F.size("rules") == 0).drop("rules").write.mode("overwrite").parquet(f"{out}/change_valid")
    broken = checked.select("change_id", "mark_id", F.explode("rules").alias("rule"))
    rule_counts(broken, "change_id", CHANGE_RULES, "mark_change").write.mode("overwrite").parquet(
        f"{out}/change_rule_counts")
    return broken


VALIDATE_MARK_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM mark_change),
k AS (SELECT *, lag(change_id) OVER w AS last_id, lag(op) OVER w AS last_op, lag(after) OVER w AS last_after
      FROM c WHERE op IN ('I', 'U', 'D') WINDOW w AS (PARTITION BY mark_id ORDER BY change_id)),
m AS (SELECT DISTINCT mark_id, on_date, student_id, group_id, teacher_id, subject_id, grade FROM mark),
s AS (SELECT k.*, CASE WHEN last_id IS NULL THEN m.mark_id IS NOT NULL ELSE last_op <> 'D' END AS present,
        CASE WHEN last_id IS NULL THEN m.on_date ELSE last_after.on_date END AS d,
        CASE WHEN last_id IS NULL THEN m.student_id ELSE last_after.student_id END AS st,
        CASE WHEN last_id IS NULL THEN m.group_id ELSE last_after.group_id END AS g,
        CASE WHEN last_id IS NULL THEN m.teacher_id ELSE last_after.teacher_id END AS t,
        CASE WHEN last_id IS NULL THEN m.subject_id ELSE last_after.subject_id END AS j,
        CASE WHEN last_id IS NULL THEN m.grade ELSE last_after.grade END AS gr
      FROM k LEFT JOIN m ON m.mark_id = k.mark_id),
a AS (SELECT change_id, mark_id, changed_at, after.* FROM k WHERE op <> 'D' AND after IS NOT NULL)
SELECT change_id, mark_id, 'op' AS rule FROM c WHERE op IS NULL OR op NOT IN ('I', 'U', 'D')
UNION ALL SELECT change_id, mark_id, 'exists' FROM s WHERE op = 'I' AND present
UNION ALL SELECT change_id, mark_id, 'absent' FROM s WHERE op <> 'I' AND NOT present
UNION ALL SELECT change_id, mark_id, 'before' FROM s WHERE op <> 'I' AND present AND (before IS NULL
  OR before.on_date IS DISTINCT FROM d OR before.student_id IS DISTINCT FROM st OR before.group_id IS DISTINCT FROM g
  OR before.teacher_id IS DISTINCT FROM t OR before.subject_id IS DISTINCT FROM j OR before.grade IS DISTINCT FROM gr)
UNION ALL SELECT change_id, mark_id, 'after' FROM k WHERE op <> 'D' AND after IS NULL
UNION ALL SELECT change_id, mark_id, 'grade_domain' FROM a WHERE grade IS NULL OR grade NOT BETWEEN 2 AND 5
UNION ALL SELECT change_id, mark_id, 'date_missing' FROM a WHERE on_date IS NULL
UNION ALL SELECT change_id, mark_id, 'date_range' FROM a WHERE on_date < DATE '2000-01-01' OR on_date > CAST(changed_at AS DATE)
UNION ALL SELECT change_id, mark_id, 'fk_student' FROM a WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM student)
UNION ALL SELECT change_id, mark_id, 'fk_group' FROM a WHERE group_id IS NOT NULL AND group_id NOT IN (SELECT group_id FROM study_group)
UNION ALL SELECT change_id, mark_id, 'fk_teacher' FROM a WHERE teacher_id IS NOT NULL AND teacher_id NOT IN (SELECT teacher_id FROM teacher)
UNION ALL SELECT change_id, mark_id, 'fk_subject' FROM a WHERE subject_id IS NOT NULL AND subject_id NOT IN (SELECT subject_id FROM subject)
"""

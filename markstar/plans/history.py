"""Reports over time that need more than the current marks: every version of a mark, and
the progress of each enrolment year over live and archived marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import mean_round, month_start
from ..operators.aggregate import grade_stats
from ..sources.mart import Mart, divided, graded, table_path
from ..sources.schemas import MARK_FIELDS
from ..sources.store import stored_bytes
from .archive import ARCHIVE_DEDUPE_SQL, dedupe_archive
from .sqltext import r2


def mark_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every mark with the time span in which it held.

    The stored row is version 1, each insert or update starts another, and any change
    ends the one before it.  Marks and changes are partitioned on mark_id once, which
    serves the removal of repeated rows and the ordering of the versions.
    """
    m = Mart(spark, root)
    stored = m.mark.select("mark_id", F.lit(None).cast("bigint").alias("change_id"), F.lit("I").alias("op"),
                           *MARK_FIELDS, F.col("loaded_at").alias("valid_from"))
    changes = m.changes.select("mark_id", "change_id", "op", *[F.col(f"after.{f}").alias(f) for f in MARK_FIELDS],
                               F.col("changed_at").alias("valid_from"))
    events = stored.unionByName(changes).repartition("mark_id").dropDuplicates(["mark_id", "change_id"])
    order = Window.partitionBy("mark_id").orderBy(F.col("change_id").asc_nulls_first())
    starts = F.col("op").isin("I", "U")
    return (events.withColumn("valid_to", F.lead("valid_from").over(order))
                  .withColumn("version", F.count(F.when(starts, 1)).over(order).cast("int"))
                  .filter(starts)
                  .select("mark_id", "version", "change_id", *MARK_FIELDS, "valid_from", "valid_to"))


MARK_VERSIONS_SQL = """
WITH e AS (
  SELECT DISTINCT mark_id, NULL::BIGINT AS change_id, 'I' AS op, on_date, student_id, group_id, teacher_id, subject_id,
         grade, loaded_at AS valid_from FROM mark
  UNION ALL
  SELECT DISTINCT mark_id, change_id, op, after.on_date, after.student_id, after.group_id, after.teacher_id,
         after.subject_id, after.grade, changed_at FROM mark_change),
t AS (SELECT *, lead(valid_from) OVER (PARTITION BY mark_id ORDER BY change_id NULLS FIRST) AS valid_to FROM e)
SELECT mark_id, CAST(row_number() OVER (PARTITION BY mark_id ORDER BY change_id NULLS FIRST) AS INTEGER) AS version,
       change_id, on_date, student_id, group_id, teacher_id, subject_id, grade, valid_from, valid_to
FROM t WHERE op IN ('I', 'U')
"""


def cohort_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per enrolment year and year of study: how many of the cohort had marks, their
    average and count, over live marks and archived marks that are no longer live.

    Marks are reduced to one row per student and year before they meet the students, so
    counting students needs no distinct count.
    """
    m = Mart(spark, root)
    columns = ["on_date", "student_id", "grade"]
    archived = dedupe_archive(m.archive).join(m.mark.select("mark_id"), "mark_id", "left_anti")
    marks = m.marks(*columns, where=F.col("on_date").isNotNull()).select(*columns).unionByName(
        graded(archived).filter(F.col("on_date").isNotNull()).select(*columns))
    yearly = grade_stats(marks, ["student_id", F.year("on_date").alias("_year")])
    students = m.student.filter(F.col("enrolled_on").isNotNull()).select(
        "student_id", F.year("enrolled_on").alias("cohort"))
    sizes = students.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    rows = (yearly.join(students, "student_id")
                  .groupBy("cohort", (F.col("_year") - F.col("cohort")).alias("year_no"))
                  .agg(F.count(F.lit(1)).alias("students"), F.sum("total").alias("total"), F.sum("n").alias("n")))
    return rows.join(sizes, "cohort").select(
        "cohort", "year_no", "cohort_size", "students",
        (F.col("students") * 100 / F.col("cohort_size")).alias("active_pct"),
        mean_round("total", "n").alias("avg_grade"), "n")


COHORT_PROGRESS_SQL = f"""
WITH a AS ({ARCHIVE_DEDUPE_SQL}),
m AS (SELECT DISTINCT mark_id, on_date, student_id, grade FROM mark
      UNION ALL SELECT mark_id, on_date, student_id, grade FROM a WHERE mark_id NOT IN (SELECT mark_id FROM mark)),
s AS (SELECT student_id, year(enrolled_on) AS cohort FROM student WHERE enrolled_on IS NOT NULL),
c AS (SELECT cohort, count(*) AS cohort_size FROM s GROUP BY 1)
SELECT CAST(cohort AS INTEGER) AS cohort, CAST(year(on_date) - cohort AS INTEGER) AS year_no, any_value(cohort_size) AS cohort_size,
       count(DISTINCT student_id) AS students, 100.0::DOUBLE * count(DISTINCT student_id) / any_value(cohort_size) AS active_pct,
       {r2('sum(grade)', 'count(*)')} AS avg_grade, count(*) AS n
FROM m JOIN s USING (student_id) JOIN c USING (cohort)
WHERE grade BETWEEN 2 AND 5 AND on_date IS NOT NULL GROUP BY 1, 2
"""


def restated_months(spark: SparkSession, root: str) -> DataFrame:
    """How far each month's average and count have moved since the month was published.

    A month is published on the 10th of the next one.  For each month that any version of a
    mark falls in, the mark is taken as it stood then and as it is now: late arrivals,
    corrections and deletions all show as a difference.  Everything about a mark meets in the
    partition of its mark_id, and only sums per month go on.
    """
    m = Mart(spark, root)
    stored = m.mark.select("mark_id", F.lit(-1).cast("bigint").alias("change_id"), F.lit("I").alias("op"), "on_date", "grade",
                           F.col("loaded_at").alias("since"))
    changes = m.changes.select("mark_id", "change_id", "op", F.col("after.on_date").alias("on_date"), F.col("after.grade").alias("grade"),
                               F.col("changed_at").alias("since"))
    month = F.when((F.col("op") != "D") & F.col("grade").between(2, 5), month_start("on_date"))
    versions = stored.unionByName(changes).repartition("mark_id").dropDuplicates(["mark_id", "change_id"]).withColumn("month", month)
    months = versions.filter("month IS NOT NULL").select("mark_id", F.col("month").alias("month_start")).distinct()
    published = F.to_timestamp(F.date_add(F.add_months("month_start", 1), 9))
    state = F.struct("change_id", "month", "grade")
    marks = months.join(versions, "mark_id").groupBy("mark_id", "month_start").agg(
        F.max(F.when(F.col("since") <= published, state)).alias("then"), F.max(state).alias("now"))
    grades = marks.select("month_start", *[F.when(F.col(f"{x}.month") == F.col("month_start"), F.col(f"{x}.grade")).alias(x) for x in ("then", "now")])
    then, now = F.col("then"), F.col("now")
    sums = grades.filter(then.isNotNull() | now.isNotNull()).groupBy("month_start").agg(
        F.count("then").alias("n_then"), F.sum("then").alias("then"), F.count("now").alias("n_now"), F.sum("now").alias("now"),
        F.count(F.when(then.isNull(), 1)).alias("added"), F.count(F.when(now.isNull(), 1)).alias("removed"),
        F.count(F.when(then != now, 1)).alias("regraded"))
    return sums.select("month_start", "n_then", mean_round("then", "n_then").alias("avg_then"), "n_now", mean_round("now", "n_now").alias("avg_now"),
                       "added", "removed", "regraded")


RESTATED_MONTHS_SQL = f"""
WITH v AS (
  SELECT DISTINCT mark_id, -1 AS change_id, 'I' AS op, on_date, grade, loaded_at AS since FROM mark
  UNION ALL
  SELECT DISTINCT mark_id, change_id, op, after.on_date, after.grade, changed_at FROM mark_change),
w AS (SELECT *, CASE WHEN op <> 'D' AND grade BETWEEN 2 AND 5 THEN CAST(date_trunc('month', on_date) AS DATE) END AS month FROM v),
c AS (SELECT DISTINCT mark_id, month AS month_start FROM w WHERE month IS NOT NULL),
s AS (SELECT c.mark_id, c.month_start,
        (SELECT CASE WHEN arg_max(coalesce(month, DATE '1900-01-01'), change_id) = c.month_start THEN arg_max(coalesce(grade, 0), change_id) END
         FROM w WHERE w.mark_id = c.mark_id AND since <= CAST(c.month_start + INTERVAL 1 MONTH + INTERVAL 9 DAY AS TIMESTAMP)) AS t,
        (SELECT CASE WHEN arg_max(coalesce(month, DATE '1900-01-01'), change_id) = c.month_start THEN arg_max(coalesce(grade, 0), change_id) END
         FROM w WHERE w.mark_id = c.mark_id) AS n
      FROM c)
SELECT month_start, count(t) AS n_then, CASE WHEN count(t) > 0 THEN {r2('sum(t)', 'count(t)')} END AS avg_then,
       count(n) AS n_now, CASE WHEN count(n) > 0 THEN {r2('sum(n)', 'count(n)')} END AS avg_now,
       count(CASE WHEN t IS NULL THEN 1 END) AS added, count(CASE WHEN n IS NULL THEN 1 END) AS removed,
       count(CASE WHEN t <> n THEN 1 END) AS regraded
FROM s WHERE t IS NOT NULL OR n IS NOT NULL GROUP BY month_start
"""


def student_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Per student every subject once with its latest grade, and the number still failed.

    Live and archived marks count together; of a mark in both, the live one does.  A
    student's list has at most one entry per subject.  Entries move to their student as
    narrow rows; names and lists are added there.
    """
    m = Mart(spark, root)
    columns = ["mark_id", "on_date", "student_id", "subject_id", "grade"]
    live = m.all_marks(*columns[1:])
    rank = F.struct("archived_at", "grade", "on_date", F.col("student_id").isNull(), "student_id", F.col("subject_id").isNull(), "subject_id")
    first = m.archive.groupBy("mark_id").agg(F.min(rank).alias("first")).select("mark_id", *[f"first.{c}" for c in columns[1:]])
    if m.is_unique:
        marks = live.select(*columns).unionByName(first.join(live.select("mark_id"), "mark_id", "left_anti"))
    else:
        # Removing repeated marks has divided the live ones by mark_id already, so archived ones join them there.
        both = live.withColumn("is_live", F.lit(True)).alias("live").join(
            first.alias("old"), F.col("live.mark_id") == F.col("old.mark_id"), "full_outer")
        marks = both.select(*[F.when(F.col("is_live"), F.col(f"live.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in columns])
    latest = graded(marks).filter("on_date IS NOT NULL AND student_id IS NOT NULL").groupBy("student_id", "subject_id").agg(
        F.max(F.struct("on_date", "mark_id", "grade")).alias("latest"), F.count(F.lit(1)).alias("attempts"))
    entries = latest.select("student_id", "subject_id", "latest.grade", "latest.on_date", "attempts")
    by_student = divided(entries, "student_id", m.mark_bytes + stored_bytes(spark, table_path(root, "mark_archive")))
    entry = F.struct("subject_id", "name", "grade", "on_date", "attempts")
    lists = by_student.join(m.subject.select("subject_id", "name"), "subject_id").groupBy("student_id").agg(
        F.sort_array(F.collect_list(entry)).alias("subjects"), F.sum("grade").alias("total"), F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("grade") == 2, 1)).alias("debts"))
    return m.student.select("student_id", "last_name", "first_name").join(lists, "student_id", "left").select(
        "student_id", "last_name", "first_name", F.coalesce("subjects", F.array()).alias("subjects"),
        mean_round("total", "n").alias("avg_grade"), F.coalesce("debts", F.lit(0).cast("bigint")).alias("debts"))


STUDENT_TRANSCRIPTS_SQL = f"""
WITH a AS (SELECT DISTINCT ON (mark_id) mark_id, on_date, student_id, subject_id, grade FROM mark_archive
           ORDER BY mark_id, archived_at, grade, on_date, student_id NULLS LAST, subject_id NULLS LAST),
k AS (SELECT DISTINCT mark_id, on_date, student_id, subject_id, grade FROM mark
      UNION ALL SELECT * FROM a WHERE mark_id NOT IN (SELECT mark_id FROM mark)),
e AS (SELECT student_id, subject_id, s.name, arg_max(grade, (on_date, mark_id)) AS grade, max(on_date) AS on_date, count(*) AS attempts
      FROM k JOIN subject s USING (subject_id) WHERE grade BETWEEN 2 AND 5 AND on_date IS NOT NULL GROUP BY ALL),
l AS (SELECT student_id, list(row(subject_id, name, grade, on_date, attempts) ORDER BY subject_id) AS subjects,
             {r2('sum(grade)', 'count(*)')} AS avg_grade, count(CASE WHEN grade = 2 THEN 1 END) AS debts FROM e GROUP BY 1)
SELECT s.student_id, s.last_name, s.first_name, coalesce(l.subjects, []) AS subjects, l.avg_grade, coalesce(l.debts, 0) AS debts
FROM student s LEFT JOIN l USING (student_id)
"""

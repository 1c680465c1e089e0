"""Listings of the dimensions: all rows by key, and ordered value lists for filter fields."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import number_rows
from ..sources.mart import Mart


def list_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """All groups, teachers and subjects with their attributes as stored, numbered by key
    within each role; attributes a role lacks are NULL."""
    m = Mart(spark, root)
    parts = [dim.withColumnRenamed(key, "id").withColumn("role", F.lit(role))
             for role, dim, key in [("group", m.group, "group_id"), ("teacher", m.teacher, "teacher_id"),
                                    ("subject", m.subject, "subject_id")]]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # These three tables have a fixed size, so one task can number each of them.
    pos = F.row_number().over(Window.partitionBy("role").orderBy("id")).cast("int")
    return rows.withColumn("pos", pos).select(
        "role", "id", "pos", "name", "course", "faculty", "last_name", "first_name", "middle_name",
        "degree", "position", "hours", "semester")


LIST_DIMENSIONS_SQL = """
WITH d AS (SELECT 'group' AS role, group_id AS id, name, course, faculty FROM study_group
  UNION ALL BY NAME SELECT 'teacher' AS role, teacher_id AS id, last_name, first_name, middle_name, degree, position FROM teacher
  UNION ALL BY NAME SELECT 'subject' AS role, subject_id AS id, name, hours, semester FROM subject)
SELECT role, id, CAST(row_number() OVER (PARTITION BY role ORDER BY id) AS INTEGER) AS pos, name, course, faculty,
       last_name, first_name, middle_name, degree, position, hours, semester FROM d
"""


def dimension_value_lists(spark: SparkSession, root: str) -> DataFrame:
    """The distinct values offered by each filter field, in code point order, with the
    number of dimension rows that hold them.

    Surnames grow with the students, so all fields are numbered together in ranges and
    each field's first position is subtracted.
    """
    m = Mart(spark, root)
    fields = [("group", m.group, "name"), ("faculty", m.group, "faculty"), ("student", m.student, "last_name"),
              ("subject", m.subject, "name"), ("teacher", m.teacher, "last_name")]
    values = reduce(DataFrame.unionByName, [dim.select(F.lit(field).alias("field"), F.col(c).alias("value"))
                                            for field, dim, c in fields])
    counts = values.filter("value IS NOT NULL").groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    numbered = number_rows(counts, [F.col("field"), F.col("value")], "_place")
    first = numbered.groupBy("field").agg(F.min("_place").alias("_first"))
    return numbered.join(F.broadcast(first), "field").select(
        "field", (F.col("_place") - F.col("_first") + 1).cast("int").alias("pos"), "value", "n")


DIMENSION_VALUE_LISTS_SQL = """
WITH v AS (SELECT 'group' AS field, name AS value FROM study_group UNION ALL SELECT 'faculty', faculty FROM study_group
  UNION ALL SELECT 'student', last_name FROM student UNION ALL SELECT 'subject', name FROM subject
  UNION ALL SELECT 'teacher', last_name FROM teacher)
SELECT field, CAST(row_number() OVER (PARTITION BY field ORDER BY value) AS INTEGER) AS pos, value, count(*) AS n
FROM v WHERE value IS NOT NULL GROUP BY field, value
"""

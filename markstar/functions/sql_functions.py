"""SQL surface: the mart's tables as temporary views and two SQL table functions.

For analysts who work in ``spark.sql``: after ``register_mart(spark, root)``,

    SELECT * FROM students_above_grade(4.5);
    SELECT * FROM faculty_season_avg() ORDER BY faculty, season_order;

Both are set-based (one aggregate each), with the same rules as the DataFrame jobs
``students_above_threshold`` and ``avg_by_faculty_season``: marks one per mark_id,
grade 2..5, means from exact sums rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..sources.mart import Mart
from ..sources.schemas import MART_TABLES

GRADED_MARKS_VIEW = """
CREATE OR REPLACE TEMPORARY VIEW graded_marks AS
SELECT DISTINCT mark_id, on_date, student_id, group_id, teacher_id, subject_id, grade
FROM mark WHERE grade BETWEEN 2 AND 5
"""

_MEAN = "CAST(round(CAST(sum(grade) AS DECIMAL(20,0)) / count(*), 2) AS DECIMAL(18,2))"

STUDENTS_ABOVE_GRADE = f"""
CREATE OR REPLACE TEMPORARY FUNCTION students_above_grade(t DECIMAL(18,2) DEFAULT 4.0)
RETURNS TABLE (student_id BIGINT, last_name STRING, first_name STRING,
               avg_grade DECIMAL(18,2), n BIGINT)
RETURN SELECT s.student_id, s.last_name, s.first_name, {_MEAN}, count(*)
       FROM graded_marks g JOIN student s ON s.student_id = g.student_id
       GROUP BY s.student_id, s.last_name, s.first_name
       HAVING {_MEAN} >= t
"""

FACULTY_SEASON_AVG = f"""
CREATE OR REPLACE TEMPORARY FUNCTION faculty_season_avg()
RETURNS TABLE (faculty STRING, season STRING, season_order INT, avg_grade DECIMAL(18,2), n BIGINT)
RETURN SELECT sg.faculty, se.season, se.season_order, {_MEAN}, count(*)
       FROM graded_marks g
       JOIN study_group sg ON sg.group_id = g.group_id
       JOIN season se ON se.month = month(g.on_date)
       GROUP BY sg.faculty, se.season, se.season_order
"""


def register_mart(spark: SparkSession, root: str) -> None:
    """Register the mart's tables under their names, ``graded_marks``, and the SQL
    table functions ``students_above_grade(t)`` and ``faculty_season_avg()``."""
    m = Mart(spark, root)
    for name in MART_TABLES:
        m.table(name).createOrReplaceTempView(name)
    for statement in (GRADED_MARKS_VIEW, STUDENTS_ABOVE_GRADE, FACULTY_SEASON_AVG):
        spark.sql(statement)

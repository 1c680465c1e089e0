"""Denormalised views of the marks: references replaced by names.

The fact is joined to each dimension on its key.  Spark picks the join strategy
from the dimension's size (broadcast while it is under the broadcast threshold,
adaptive execution switching at run time), so a dimension that grows with the data
falls back to a shuffle join instead of being broadcast blindly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import person
from ..sources.mart import Mart


def student_names(m: Mart) -> DataFrame:
    return m.student.select("student_id", "last_name", "first_name")


def teacher_names(m: Mart) -> DataFrame:
    return m.teacher.select("teacher_id", person("last_name", "first_name").alias("teacher"))


def group_names(m: Mart) -> DataFrame:
    return m.group.select("group_id", F.col("name").alias("group_name"), "faculty", "course")


def subject_names(m: Mart) -> DataFrame:
    return m.subject.select("subject_id", F.col("name").alias("subject"))


def user_view(m: Mart, marks: DataFrame | None = None) -> DataFrame:
    """Every mark with ids kept and names attached (NULL when the reference is missing)."""
    marks = marks if marks is not None else m.all_marks(
        "on_date", "student_id", "group_id", "teacher_id", "subject_id", "grade")
    students = m.student.select("student_id", person("last_name", "first_name").alias("student"))
    return (marks.join(students, "student_id", "left")
                 .join(m.group.select("group_id", F.col("name").alias("group_name")), "group_id", "left")
                 .join(teacher_names(m), "teacher_id", "left")
                 .join(subject_names(m), "subject_id", "left"))


def star_view(m: Mart, marks: DataFrame | None = None, teacher_parts: bool = False) -> DataFrame:
    """Marks whose student, group and subject exist, with the teacher optional.

    ``teacher_parts`` adds the teacher's ``t_last_name`` and ``t_first_name`` for
    conditions on either part.
    """
    marks = marks if marks is not None else m.all_marks(
        "on_date", "student_id", "group_id", "teacher_id", "subject_id", "grade")
    teachers = teacher_names(m)
    if teacher_parts:
        teachers = m.teacher.select("teacher_id", person("last_name", "first_name").alias("teacher"),
                                    F.col("last_name").alias("t_last_name"),
                                    F.col("first_name").alias("t_first_name"))
    return (marks.join(student_names(m), "student_id")
                 .join(group_names(m), "group_id")
                 .join(subject_names(m), "subject_id")
                 .join(teachers, "teacher_id", "left"))

"""Declared schemas of the raw mart tables.

Ids are BIGINT, text is UTF-8, timestamps are UTC.  The schemas are what the loader guarantees
to every job: a file whose columns or types differ is rejected.
"""

from __future__ import annotations

from pyspark.sql import types as T

_MARK_FIELDS = [
    T.StructField("mark_id", T.LongType()),
    T.StructField("on_date", T.DateType()),
    T.StructField("student_id", T.LongType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("teacher_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("grade", T.IntegerType()),
]

# The six mark fields a change can carry, in their stored order.
MARK_FIELDS = ["on_date", "student_id", "group_id", "teacher_id", "subject_id", "grade"]
MARK_COLUMNS = ["mark_id"] + MARK_FIELDS

MARK_IMAGE = T.StructType(_MARK_FIELDS[1:])

SCHEMAS: dict[str, T.StructType] = {
    "mark": T.StructType(_MARK_FIELDS + [T.StructField("loaded_at", T.TimestampType())]),
    "student": T.StructType([
        T.StructField("student_id", T.LongType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("middle_name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("enrolled_on", T.DateType()),
    ]),
    "study_group": T.StructType([
        T.StructField("group_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("course", T.IntegerType()),
        T.StructField("faculty", T.StringType()),
    ]),
    "teacher": T.StructType([
        T.StructField("teacher_id", T.LongType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("middle_name", T.StringType()),
        T.StructField("degree", T.StringType()),
        T.StructField("position", T.StringType()),
    ]),
    "subject": T.StructType([
        T.StructField("subject_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("hours", T.IntegerType()),
        T.StructField("semester", T.IntegerType()),
    ]),
    "season": T.StructType([
        T.StructField("month", T.IntegerType()),
        T.StructField("season", T.StringType()),
        T.StructField("season_order", T.IntegerType()),
    ]),
    "mark_archive": T.StructType(_MARK_FIELDS + [T.StructField("archived_at", T.TimestampType())]),
    "mark_change": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("mark_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("before", MARK_IMAGE),
        T.StructField("after", MARK_IMAGE),
    ]),
    "student_edit": T.StructType([
        T.StructField("edit_id", T.LongType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("middle_name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]),
}

MART_TABLES = ["mark", "student", "study_group", "teacher", "subject", "season",
               "mark_archive", "mark_change", "student_edit"]

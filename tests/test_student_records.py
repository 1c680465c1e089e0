"""Clusters of student records that share contacts, and the risk of coming fails."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from markstar.plans.duplicates import clusters, contacts
from markstar.plans.risk import fail_risk


def test_long_chains_and_crowded_contacts_form_one_cluster_each(spark):
    ids = list(range(1, 60))
    random.Random(3).shuffle(ids)
    chain = [(student, f"c{i + step}") for i, student in enumerate(ids) for step in (0, 1)]
    crowd = [(student, "shared") for student in range(100, 400)]
    found = clusters(spark.createDataFrame([*chain, *crowd, (500, "alone"), (500, "alone")], "student_id long, contact string"))
    assert {row.student_id: row.cluster_id for row in found.collect()} == dict.fromkeys(ids, 1) | dict.fromkeys(range(100, 400), 100)


def test_contacts_are_compared_by_what_identifies_them(spark):
    # Addresses and numbers made up for the test.
    rows = [(1, " A@x.org ", "+7 (900) 123-45-67"), (2, "a@X.org", "8 900 1234567"), (3, "  ", "12345"), (4, None, None)]
    found = contacts(spark.createDataFrame(rows, "student_id long, email string, phone string"))
    assert sorted(map(tuple, found.collect())) == [(1, "9001234567"), (1, "@a@x.org"), (2, "9001234567"), (2, "@a@x.org")]


def _mart(spark, folder: str, marks: list[tuple]) -> str:
    spark.createDataFrame(marks, "mark_id long, on_date date, student_id long, group_id long, teacher_id long, subject_id long, grade int").withColumn(
        "loaded_at", F.current_timestamp()).write.parquet(f"{folder}/mark.parquet")
    spark.range(40).select(F.col("id").alias("student_id")).write.parquet(f"{folder}/student.parquet")
    spark.range(5).select(F.col("id").alias("subject_id")).write.parquet(f"{folder}/subject.parquet")
    return folder


def test_risk_follows_students_and_ignores_later_grades(spark, scratch_dir):
    rng = random.Random(1)
    marks = []
    for i in range(3000):  # made up: every fifth student fails six times in ten, the others once in twenty
        student = rng.randrange(39)
        fails = rng.random() < (0.6 if student % 5 == 0 else 0.05)
        marks.append((i, dt.date(2025, 1, 1) + dt.timedelta(i % 540), student, student % 3, None if i % 9 == 0 else i % 7, i % 5, 2 if fails else 4))
    marks.append((9000, dt.date(2026, 6, 30), 39, 99, 99, 4, 2))  # everything but the subject is new
    rows = fail_risk(spark, _mart(spark, f"{scratch_dir}/a", marks)).collect()
    assert len(rows) == sum(dt.date(2026, 1, 1) <= mark[1] <= dt.date(2026, 6, 30) for mark in marks)
    early = [mark[6] == 2 for mark in marks if mark[1] < dt.date(2026, 1, 1)]
    share = sum(early) / len(early)
    assert sum((row.risk - row.failed) ** 2 for row in rows) < 0.8 * sum((share - row.failed) ** 2 for row in rows)
    turned = [(*mark[:6], 6 - mark[6]) if mark[1] >= dt.date(2026, 1, 1) else mark for mark in marks]
    again = fail_risk(spark, _mart(spark, f"{scratch_dir}/b", turned)).collect()
    assert {row.mark_id: round(row.risk, 9) for row in again} == {row.mark_id: round(row.risk, 9) for row in rows}


def test_risk_without_earlier_marks_is_zero(spark, scratch_dir):
    rows = fail_risk(spark, _mart(spark, scratch_dir, [(1, dt.date(2026, 2, 1), 1, 1, 1, 1, 2)])).collect()
    assert [(row.failed, row.risk) for row in rows] == [(True, 0.0)]

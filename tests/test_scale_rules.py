"""Properties that only show on more than a handful of rows or files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from markstar.operators.filters import Condition, apply_conditions
from markstar.operators.ranking import number_rows
from markstar.plans import loading
from markstar.plans.maintenance import accept_inserts
from markstar.sources.schemas import SCHEMAS


def test_every_insert_gets_the_next_key(spark, scratch_dir):
    n = 300_000
    edits = spark.range(n, 0, -1).select(
        F.col("id").alias("edit_id"), F.lit("insert").alias("action"),
        *[F.concat(F.lit(f"{name} made up for this test "), "id").alias(name)
          for name in ("last_name", "first_name", "middle_name", "phone", "email")])
    students = spark.createDataFrame([(7, None)], "student_id long, email string")
    accepted, rejected = accept_inserts(students, edits)
    accepted.write.parquet(f"{scratch_dir}/accepted")
    keys = spark.read.parquet(f"{scratch_dir}/accepted")
    got = keys.agg(F.count(F.lit(1)), F.min("student_id"), F.max("student_id"), F.countDistinct("student_id"),
                   F.sum((F.col("student_id") - F.col("edit_id") != 7).cast("int"))).first()
    assert tuple(got) == (n, 8, n + 7, n, 0) and rejected.isEmpty()


def test_numbers_survive_column_pruning(spark, scratch_dir):
    wide = spark.range(200_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 50).alias("pad"), "id")
    number_rows(wide, [F.col("k"), F.col("id")]).select("pos", "k").write.parquet(f"{scratch_dir}/numbered")
    rows = spark.read.parquet(f"{scratch_dir}/numbered")
    assert rows.agg(F.countDistinct("pos"), F.min("pos"), F.max("pos")).first()[:] == (200_000, 1, 200_000)


def test_adjoining_windows_add_each_mark_once(spark, data_dir, scratch_dir):
    root, days = f"{data_dir}/sf0.001", [dt.datetime(2025, 1, 1), dt.datetime(2025, 9, 1), dt.datetime(2026, 4, 1)]
    loading.append_mark_batch(spark, root, scratch_dir, *days[:2])
    both = loading.append_mark_batch(spark, root, scratch_dir, *days[1:])
    once = loading.append_mark_batch(spark, root, f"{scratch_dir}-once", days[0], days[2])
    assert both.count() == both.select("mark_id").distinct().count() == once.count()
    assert both.exceptAll(once.select(both.columns)).isEmpty()


@pytest.mark.parametrize("change", [lambda df: df.drop("hours"), lambda df: df.withColumn("hours", F.col("hours").cast("string"))])
def test_one_bad_file_fails_the_load(spark, data_dir, scratch_dir, change):
    good = spark.read.schema(SCHEMAS["subject"]).parquet(f"{data_dir}/sf0.001/subject.parquet")
    path = f"{scratch_dir}/subject.parquet"
    good.repartition(3).write.parquet(path)
    assert loading.read_checked(spark, scratch_dir, "subject").count() == good.count()
    change(good.limit(1)).write.mode("append").parquet(path)
    with pytest.raises(loading.SchemaMismatch):
        loading.read_checked(spark, scratch_dir, "subject")


def test_grade_and_date_conditions(spark):
    marks = spark.createDataFrame([(4, dt.date(2025, 1, 1)), (5, None), (None, None)], "grade int, on_date date")
    grades = lambda *c: sorted(r.grade for r in apply_conditions(marks, [Condition(*c)]).collect())
    assert grades("grade", ">=", "4,5") == [5] and grades("grade", "<=", 4.5) == [4] and grades("grade", "=", 4.5) == []
    with pytest.raises(ValueError):
        Condition("date", ">=", "20250101").column()

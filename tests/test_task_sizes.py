"""The work of one task stays the same when the tables grow."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from markstar.sources import export, mart


@pytest.mark.parametrize("graded", [True, False])
def test_tasks_that_drop_repeated_marks_grow_in_number_only(spark, scratch_dir, monkeypatch, graded):
    monkeypatch.setattr(mart, "TASK_BYTES", 20_000)
    most = []
    for n in (40_000, 160_000):
        root = f"{scratch_dir}/{n}"
        rows = spark.range(n).unionByName(spark.range(500)).select(
            F.xxhash64("id").alias("mark_id"), F.current_date().alias("on_date"), *[(F.col("id") % 90).alias(c) for c in ("student_id", "group_id", "teacher_id", "subject_id")],
            F.lit(4).alias("grade"), F.lit(None).cast("timestamp").alias("loaded_at"))
        rows.write.parquet(f"{root}/mark.parquet")
        marks = mart.Mart(spark, root).marks("student_id") if graded else mart.Mart(spark, root).all_marks()
        tasks = marks.groupBy(F.spark_partition_id()).count().collect()
        assert sum(t["count"] for t in tasks) == n
        most.append(max(t["count"] for t in tasks))
    assert most[1] < 1.5 * most[0] < 6_000


def test_rows_made_from_marks_are_divided_by_the_size_of_the_marks(spark):
    rows = spark.range(1000)
    for tasks in (20, 200):
        parts = mart.divided(rows, "id", tasks * mart.TASK_BYTES).groupBy(F.spark_partition_id()).count()
        assert parts.count() > 0.9 * tasks


def test_exported_files_have_a_bounded_number_of_rows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(export, "FILE_ROWS", 100, raising=False)
    names = spark.range(950).coalesce(1).select("id", F.lit("two\nlines").alias("name"))
    export.write_csv(names, scratch_dir)
    assert len([f for f in os.listdir(scratch_dir) if f.endswith(".csv")]) == 10
    back = export.read_csv(spark, scratch_dir, names.schema)
    assert back.exceptAll(names).isEmpty() and back.count() == 950

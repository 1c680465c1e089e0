"""Jobs that write tables: reruns add nothing, restarts lose and double nothing."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from markstar.plans import archive, loading, maintenance, stats
from markstar.sources.mart import Mart
from markstar.streaming import jobs

from .helpers import rows_of


def test_archive_move_twice_moves_nothing_more(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    first = archive.archive_move(spark, root, scratch_dir)
    n_first = first.appended.count()
    assert n_first > 0 and first.moved.count() >= n_first
    second = archive.archive_move(spark, root, scratch_dir)
    assert second.appended.count() == 0 and second.moved.count() == 0
    kept = spark.read.parquet(second.mark_path)
    assert kept.filter(F.col("on_date") < F.lit(dt.date(2024, 7, 1))).count() == 0
    # Every mark is either kept or archived: nothing lost.
    all_ids = Mart(spark, root).all_marks().select("mark_id")
    archived = maintenance.MartStore(spark, root, scratch_dir, "x").archive().read().select("mark_id")
    assert all_ids.join(kept.select("mark_id").union(archived), "mark_id", "left_anti").count() == 0


def test_archive_copy_twice_appends_once(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    first = archive.archive_copy_old_marks(spark, root, scratch_dir).count()
    assert first > 0
    assert archive.archive_copy_old_marks(spark, root, scratch_dir).count() == 0


def test_apply_mark_changes_rerun_changes_nothing(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    first = rows_of(maintenance.apply_mark_changes(spark, root, scratch_dir))
    second = rows_of(maintenance.apply_mark_changes(spark, root, scratch_dir))
    assert first == second


def test_append_window_rerun_yields_same_table(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    first = rows_of(loading.append_mark_batch(spark, root, scratch_dir))
    second = rows_of(loading.append_mark_batch(spark, root, scratch_dir))
    assert first == second
    assert len(first) == len({r.split(",")[0] for r in first})


def test_refresh_stats_for_changes_equals_full_refresh(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    m = Mart(spark, root)
    changed = maintenance.apply_mark_changes(spark, root, os.path.join(scratch_dir, "a"))
    full = stats.student_stats(changed, m.student)
    inc = stats.refresh_stats_for_changes(spark, root, os.path.join(scratch_dir, "b"))
    assert rows_of(inc) == rows_of(full)


def _split_table(src: str, dst_folder: str, pieces: int, reverse: bool = False) -> list[str]:
    """Write a table as several files (one per piece), the way arrivals accumulate."""
    table = pq.read_table(src)
    os.makedirs(dst_folder, exist_ok=True)
    step = -(-table.num_rows // pieces)
    paths = []
    order = range(pieces - 1, -1, -1) if reverse else range(pieces)
    for k, i in enumerate(order):
        part = table.slice(i * step, step)
        path = os.path.join(dst_folder, f"part-{k:03d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def _staged_root(data_dir: str, scratch: str, table: str, pieces: int, reverse=False) -> tuple[str, list[str]]:
    """A copy of the odd mart where one table is a folder of files; returns the files."""
    src_root = os.path.join(data_dir, "odd")
    root = os.path.join(scratch, "mart")
    os.makedirs(root, exist_ok=True)
    for name in ["mark", "student", "study_group", "teacher", "subject", "season",
                 "mark_archive", "mark_change", "student_edit"]:
        if name != table:
            os.symlink(os.path.join(src_root, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    staging = os.path.join(scratch, "staging")
    files = _split_table(os.path.join(src_root, f"{table}.parquet"), staging, pieces, reverse)
    os.makedirs(os.path.join(root, f"{table}.parquet"))
    return root, files


def _arrive(root: str, table: str, files: list[str]) -> None:
    for f in files:
        shutil.copyfile(f, os.path.join(root, f"{table}.parquet", os.path.basename(f)))


def test_stream_student_stats_survives_restart(spark, data_dir, scratch_dir):
    root, files = _staged_root(data_dir, scratch_dir, "mark", 4, reverse=True)
    out = os.path.join(scratch_dir, "out")
    _arrive(root, "mark", files[:2])
    jobs.stream_student_stats(spark, root, out, max_files_per_trigger=1)
    _arrive(root, "mark", files[2:])
    final = jobs.stream_student_stats(spark, root, out, max_files_per_trigger=1)
    m = Mart(spark, root)
    assert rows_of(final) == rows_of(stats.student_stats(m.all_marks(), m.student))


def test_stream_monthly_and_ingest_survive_restart(spark, data_dir, scratch_dir):
    from markstar.plans import breakdowns, quality
    root, files = _staged_root(data_dir, scratch_dir, "mark", 3)
    out_a, out_b = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    _arrive(root, "mark", files[:1])
    jobs.stream_monthly_series(spark, root, out_a)
    jobs.stream_mark_ingest(spark, root, out_b)
    _arrive(root, "mark", files[1:])
    monthly = jobs.stream_monthly_series(spark, root, out_a)
    ingested = jobs.stream_mark_ingest(spark, root, out_b)
    assert rows_of(monthly) == rows_of(breakdowns.monthly_series(spark, root))
    m = Mart(spark, root)
    bad = quality.mark_violations(m, m.all_marks(), dt.date(2026, 7, 1)).select("mark_id")
    valid = m.mark.dropDuplicates(["mark_id"]).join(bad, "mark_id", "left_anti")
    assert rows_of(ingested) == rows_of(valid, ingested.columns)


def test_stream_apply_changes_any_arrival_order(spark, data_dir, scratch_dir):
    root, files = _staged_root(data_dir, scratch_dir, "mark_change", 4, reverse=True)
    out = os.path.join(scratch_dir, "out")
    _arrive(root, "mark_change", files[:3])
    jobs.stream_apply_changes(spark, root, out, max_files_per_trigger=1)
    _arrive(root, "mark_change", files[3:])
    final = jobs.stream_apply_changes(spark, root, out, max_files_per_trigger=1)
    batch = maintenance.apply_mark_changes(spark, root, os.path.join(scratch_dir, "batch"))
    assert rows_of(final) == rows_of(batch)


def test_jobs_report_their_counts(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    out = os.path.join(scratch_dir, "move")
    run = archive.archive_move(spark, root, out)
    report = {r.metric: r.value for r in spark.read.parquet(os.path.join(out, "_report")).collect()}
    assert report["moved"] == run.moved.count() and report["appended"] == run.appended.count() > 0
    out = os.path.join(scratch_dir, "delete")
    change = maintenance.delete_failing(spark, root, out)
    report = {r.metric: r.value for r in spark.read.parquet(os.path.join(out, "_report")).collect()}
    before = Mart(spark, root).all_marks().count()
    assert report["rows_deleted"] == before - change.table.count() > 0


def test_load_marts_rejects_a_changed_schema(spark, data_dir, scratch_dir):
    import pytest
    from markstar.plans.loading import SchemaMismatch
    src = os.path.join(data_dir, "sf0.001")
    root = os.path.join(scratch_dir, "mart")
    os.makedirs(root)
    for name in ["student", "study_group", "teacher", "subject", "season", "mark_archive",
                 "mark_change", "student_edit"]:
        os.symlink(os.path.join(src, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    # A mark table whose grade is stored as text: made up for the test.
    (spark.read.parquet(os.path.join(src, "mark.parquet"))
     .withColumn("grade", F.col("grade").cast("string"))
     .write.parquet(os.path.join(root, "mark.parquet")))
    with pytest.raises(SchemaMismatch):
        loading.load_marts(spark, root, os.path.join(scratch_dir, "out")).collect()
    counts = {r.table_name: (r.rows_read, r.rows_written)
              for r in loading.load_marts(spark, src, os.path.join(scratch_dir, "ok")).collect()}
    assert counts["mark"][1] == Mart(spark, src).mark.select("mark_id").distinct().count()
    again = {r.table_name: (r.rows_read, r.rows_written)
             for r in loading.load_marts(spark, src, os.path.join(scratch_dir, "ok")).collect()}
    assert again == counts

"""Multi-step jobs: the set of analytic reports, and the nightly refresh of the mart."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import years_before
from ..operators.aggregate import count_marks
from ..sources.mart import Mart, declare_unique, table_path
from ..sources.schemas import MARK_COLUMNS
from ..session import work_dir
from ..sources.store import run_folder
from . import breakdowns, comparisons, grids, rankings
from .archive import ARCHIVE_COLUMNS
from .loading import load_marts
from .maintenance import apply_changes
from .quality import mark_violations
from .stats import student_stats
from .student_edits import decide_edits, deleted_students, edited_students

REPORTS = {
    "avg_by_season": breakdowns.avg_by_season,
    "avg_by_faculty_season": breakdowns.avg_by_faculty_season,
    "avg_by_weekday_teacher": breakdowns.avg_by_weekday_teacher,
    "avg_by_course": breakdowns.avg_by_course,
    "grade_distribution": breakdowns.grade_distribution,
    "group_profile": breakdowns.group_profile,
    "faculty_stats": breakdowns.faculty_stats,
    "monthly_series": breakdowns.monthly_series,
    "student_coverage": breakdowns.student_coverage,
    "subject_coverage": breakdowns.subject_coverage,
    "top_student_groups": rankings.top_student_groups,
    "weakest_student_groups": rankings.weakest_student_groups,
    "top_teachers": rankings.top_teachers,
    "top3_per_faculty": rankings.top3_per_faculty,
    "teacher_rating": rankings.teacher_rating,
    "deviation_from_global": comparisons.deviation_from_global,
    "deviation_from_each_group": comparisons.deviation_from_each_group,
    "students_above_avg": comparisons.students_above_avg,
    "teachers_above_avg": comparisons.teachers_above_avg,
    "student_subject_above_avg": comparisons.student_subject_above_avg,
    "students_no_low_marks": comparisons.students_no_low_marks,
    "min_above_global": comparisons.min_above_global,
    "best_by_all": comparisons.best_by_all,
    "students_above_threshold": comparisons.students_above_threshold,
    "dense_group_subject_grid": grids.dense_group_subject_grid,
    "pivot_wide": grids.pivot_wide,
    "pivot_margins": grids.pivot_margins,
    "report_subtotals": grids.report_subtotals,
}


def run_report_set(spark: SparkSession, root: str, out: str | None = None,
                   reports: dict | None = None, parallel: int = 4) -> DataFrame:
    """Run every analytic report over the mart in ``root`` and write each result to
    ``{out}/{report}``; returns (report, rows, path) per report.

    The marks are read once: one pass counts them by all sets of columns that reports group
    by, and each report takes the smallest set of counts that covers it.  Reports are then
    independent small jobs, so a few run at once from a thread pool and keep the cluster busy
    while another report's last stage drains.
    """
    out = out or run_folder(spark, "run_report_set")
    root = count_marks(Mart(spark, root), f"{work_dir(spark, 'report-set', out)}/counts")
    reports = reports or REPORTS

    def run(item):
        name, fn = item
        path = f"{out}/{name}"
        fn(spark, root).write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        done = list(pool.map(run, reports.items()))
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(name).alias("report"), "rows", F.lit(path).alias("path"))
             for name, path in done]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def nightly_mart_refresh(spark: SparkSession, root: str, out: str | None = None,
                         as_of: dt.date = dt.date(2026, 7, 1), archive_years: int = 2) -> DataFrame:
    """The nightly run, writing a complete new mart under ``{out}/mart``:

    1. load: curated copies with declared schemas and repeated rows dropped;
    2. apply the mark change feed (latest change per mark);
    3. validate: marks that break a rule, as stored or as changed, leave the mart and are
       listed with their rules in ``{out}/mark_quarantine``;
    4. apply the student edit batch (patches, inserts, cascading deletes) in submission order;
       what became of each edit is listed in ``{out}/student_edit_log``;
    5. refresh per-student statistics;
    6. move marks older than ``archive_years`` to the archive;
    7. rebuild the analytic reports from the new mart into ``{out}/reports``.

    The new mart has no changes or edits left to apply, so that the next night starts with
    those that arrive until then.

    Returns the row count of every table of the new mart.
    """
    out = out or run_folder(spark, "nightly_mart_refresh")
    curated_root = f"{out}/curated"
    load_marts(spark, root, curated_root).collect()
    c = Mart(spark, curated_root)

    changed = f"{work_dir(spark, 'nightly', out)}/changed_mark"
    apply_changes(c.mark.select(*MARK_COLUMNS), c.changes)[0].write.mode("overwrite").parquet(changed)
    marks = spark.read.parquet(changed)
    bad = mark_violations(c, marks, as_of)
    bad.write.mode("overwrite").parquet(f"{out}/mark_quarantine")
    marks = marks.join(spark.read.parquet(f"{out}/mark_quarantine").select("mark_id").distinct(),
                       "mark_id", "left_anti")

    log = f"{out}/student_edit_log"
    decide_edits(c.student, c.edits).write.mode("overwrite").parquet(log)
    decided = spark.read.parquet(log)
    students = edited_students(c.student, decided)
    marks = marks.join(deleted_students(decided), "student_id", "left_anti")

    mart = f"{out}/mart"
    # Written tables cut the lineage: every later step reads files, not the plan above.
    staged = f"{work_dir(spark, 'nightly', out)}/staged_mark"
    marks.write.mode("overwrite").parquet(staged)
    students.write.mode("overwrite").parquet(table_path(mart, "student"))
    marks = spark.read.parquet(staged)
    students = spark.read.parquet(table_path(mart, "student"))

    cutoff = years_before(as_of, archive_years)
    old = marks.filter(F.col("on_date") < F.lit(cutoff))
    archived = c.archive.select("mark_id")
    (c.archive.unionByName(old.join(archived, "mark_id", "left_anti")
                              .withColumn("archived_at", F.current_timestamp()).select(*ARCHIVE_COLUMNS))
     .write.mode("overwrite").parquet(table_path(mart, "mark_archive")))
    kept = marks.filter(~F.coalesce(F.col("on_date") < F.lit(cutoff), F.lit(False)))
    kept.join(c.mark.select("mark_id", "loaded_at").dropDuplicates(["mark_id"]), "mark_id", "left") \
        .select(*MARK_COLUMNS, "loaded_at").write.mode("overwrite").parquet(table_path(mart, "mark"))
    declare_unique(spark, mart)
    for name in ("study_group", "teacher", "subject", "season"):
        c.table(name).write.mode("overwrite").parquet(table_path(mart, name))
    c.changes.limit(0).write.mode("overwrite").parquet(table_path(mart, "mark_change"))
    c.edits.limit(0).write.mode("overwrite").parquet(table_path(mart, "student_edit"))
    student_stats(spark.read.parquet(table_path(mart, "mark")), students) \
        .write.mode("overwrite").parquet(table_path(mart, "student_stats"))

    run_report_set(spark, mart, f"{out}/reports").collect()
    names = ["mark", "student", "study_group", "teacher", "subject", "season", "mark_archive", "student_stats"]
    parts = [spark.read.parquet(table_path(mart, t)).agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(t).alias("table_name"), "rows") for t in names]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result

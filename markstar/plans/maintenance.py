"""Table changes as batch jobs: every job reads the current tables, computes the
complete new version with joins, and writes it under its own folder, never in place.

``out`` is the folder holding the job's tables (the warehouse run folder when not
given).  The raw input tables are the seeds: a table the job has not yet written
reads as the raw table.  Jobs return the changed table read back from what they wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.changes import assign_keys, blank, diff_report, latest_change, patch, update_where
from ..operators.ranking import first_different
from ..sources.mart import Mart
from ..sources.schemas import MARK_COLUMNS, MARK_FIELDS
from ..sources.store import AppendTable, VersionedTable, run_folder, write_report
from .rankings import STUDENT_COLUMNS

EDIT_FIELDS = ["last_name", "first_name", "middle_name", "phone", "email"]


class MartStore:
    """The tables one run of a job may change, seeded from the raw mart."""

    def __init__(self, spark: SparkSession, root: str, out: str | None, job: str):
        self.spark = spark
        self.raw = Mart(spark, root)
        self.out = out or run_folder(spark, job)

    def table(self, name: str, seed: DataFrame | None) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.out}/{name}", seed)

    @property
    def mark(self) -> VersionedTable:
        return self.table("mark", self.raw.all_marks(*MARK_FIELDS))

    @property
    def student(self) -> VersionedTable:
        return self.table("student", self.raw.student)

    @property
    def group(self) -> VersionedTable:
        return self.table("study_group", self.raw.group)

    def archive(self) -> AppendTable:
        """The archive: its base rows and the parts appended since the base was written."""
        base = self.archive_base
        written = base.versions()
        path = f"{self.out}/mark_archive" + (f"_{written[-1]:06d}" if written else "")
        return AppendTable(self.spark, path, base.read())

    @property
    def archive_base(self) -> VersionedTable:
        """Base rows of the archive; a new version replaces the base and all parts at once."""
        return self.table("mark_archive_base", self.raw.archive)


@dataclass
class Change:
    """A written table version and the rows the change touched."""
    table: DataFrame
    path: str
    touched: DataFrame


def _write(t: VersionedTable, df: DataFrame) -> DataFrame:
    path = t.write(df)
    return t.spark.read.parquet(path)


def advance_course(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Move every first-year group to the second year; returns all groups."""
    s = MartStore(spark, root, out, "advance_course")
    t = s.group
    groups = t.read()
    return _write(t, update_where(groups, F.col("course") == 1, {"course": F.lit(2)}))


ADVANCE_COURSE_SQL = """
SELECT group_id, name, CASE WHEN course = 1 THEN 2 ELSE course END AS course, faculty FROM study_group
"""


def raise_grades(spark: SparkSession, root: str, out: str | None = None,
                 students: list[int] | None = None, first_k: int = 3) -> Change:
    """Raise by one every grade below 5 of the listed students (default: the
    ``first_k`` smallest student ids), capped at 5."""
    s = MartStore(spark, root, out, "raise_grades_capped")
    t = s.mark
    marks = t.read()
    if students is None:
        listed = s.raw.student.select("student_id").orderBy("student_id").limit(first_k)
    else:
        listed = spark.createDataFrame([(i,) for i in students], "student_id bigint")
    marks = marks.join(F.broadcast(listed.withColumn("_listed", F.lit(True))), "student_id", "left")
    cond = F.col("_listed") & (F.col("grade") < 5)
    touched = marks.filter(F.coalesce(cond, F.lit(False))).select("mark_id")
    new = update_where(marks, cond, {"grade": F.least(F.lit(5), F.col("grade") + 1)}).select(*MARK_COLUMNS)
    path = t.write(new)
    write_report(spark, s.out, "raise_grades_capped", {"rows_changed": touched})
    return Change(spark.read.parquet(path), path, touched)


def raise_grades_capped(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole mark table after raising the three first students' grades below 5."""
    return raise_grades(spark, root, out).table


RAISE_GRADES_CAPPED_SQL = """
WITH am AS (SELECT DISTINCT mark_id, on_date, student_id, group_id, teacher_id, subject_id, grade FROM mark),
l AS (SELECT student_id FROM student ORDER BY student_id LIMIT 3)
SELECT mark_id, on_date, student_id, group_id, teacher_id, subject_id,
       CASE WHEN student_id IN (SELECT student_id FROM l) AND grade < 5 THEN least(5, grade + 1) ELSE grade END AS grade
FROM am
"""


def delete_failing(spark: SparkSession, root: str, out: str | None = None) -> Change:
    """Delete failing marks (grade 2) of known students; others, and failing marks of
    unknown or missing students, remain."""
    s = MartStore(spark, root, out, "delete_failing_marks")
    t = s.mark
    marks = t.read()
    known = s.raw.student.select("student_id")
    failing = marks.filter(F.col("grade") == 2).join(known, "student_id", "left_semi")
    keep = marks.join(failing.select("mark_id"), "mark_id", "left_anti")
    path = t.write(keep.select(*MARK_COLUMNS))
    write_report(spark, s.out, "delete_failing_marks", {"rows_deleted": failing.select("mark_id")})
    return Change(spark.read.parquet(path), path, failing.select("mark_id"))


def delete_failing_marks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The marks that remain after deleting known students' failing marks."""
    return delete_failing(spark, root, out).table


DELETE_FAILING_MARKS_SQL = """
SELECT DISTINCT mark_id, on_date, student_id, group_id, teacher_id, subject_id, grade FROM mark
WHERE NOT (grade = 2 AND coalesce(student_id IN (SELECT student_id FROM student), false))
"""


def _delete_targets(s: MartStore) -> DataFrame:
    return (s.raw.edits.filter(F.col("action") == "delete")
            .select("student_id").where(F.col("student_id").isNotNull()).distinct())


def _student_stats(marks: DataFrame, students: DataFrame) -> DataFrame:
    from .stats import student_stats
    return student_stats(marks, students)


def delete_students_cascade(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete the students named by delete edits with all their marks and statistics.

    Writes the student table without them, the mark table without their marks and
    the statistics table without their rows; returns the remaining marks.
    """
    s = MartStore(spark, root, out, "delete_students_cascade")
    targets = _delete_targets(s)
    st, mt = s.student, s.mark
    students = st.read().join(targets, "student_id", "left_anti")
    _write(st, students)
    marks = mt.read().join(targets, "student_id", "left_anti")
    kept = _write(mt, marks.select(*MARK_COLUMNS))
    stats_t = s.table("student_stats", None)
    old_stats = stats_t.read()
    stats = (old_stats.join(targets, "student_id", "left_anti") if old_stats is not None
             else _student_stats(kept, students))
    stats_t.write(stats)
    return kept


DELETE_STUDENTS_CASCADE_SQL = """
SELECT DISTINCT mark_id, on_date, student_id, group_id, teacher_id, subject_id, grade FROM mark
WHERE student_id IS NULL OR student_id NOT IN
      (SELECT student_id FROM student_edit WHERE action = 'delete' AND student_id IS NOT NULL)
"""


def accept_inserts(students: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split insert edits into accepted rows (with new keys) and rejected rows (with reason).

    A candidate is rejected when its email is already a student's, or when an earlier
    candidate (by edit_id) carries the same email; NULL emails never clash.  Keys
    follow the current maximum in edit_id order.
    """
    cand = (edits.filter(F.col("action") == "insert").dropDuplicates(["edit_id"])
                 .select("edit_id", *EDIT_FIELDS))
    used = students.select("email")
    clash = cand.join(used, "email", "left_semi")
    fresh = cand.join(used, "email", "left_anti")
    first = fresh.groupBy("email").agg(F.min("edit_id").alias("edit_id"))
    accepted = fresh.filter(F.col("email").isNull()).unionByName(fresh.join(first, ["email", "edit_id"], "left_semi"))
    repeated = fresh.join(accepted.select("edit_id"), "edit_id", "left_anti")
    rejected = (clash.withColumn("reason", F.lit("email_in_use"))
                .unionByName(repeated.withColumn("reason", F.lit("email_repeated"))))
    start = students.agg(F.coalesce(F.max("student_id"), F.lit(0)).alias("_start"))
    keyed = assign_keys(accepted.crossJoin(F.broadcast(start)), F.col("_start"),
                        [F.col("edit_id")], "student_id").drop("_start")
    return keyed.select("edit_id", "student_id", *EDIT_FIELDS), rejected


def insert_students(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Insert new students from the edit batch with keys after the current maximum,
    rejecting emails already in use; returns the accepted rows with their new keys."""
    s = MartStore(spark, root, out, "insert_students")
    st = s.student
    students = st.read()
    accepted, rejected = accept_inserts(students, s.raw.edits)
    acc_path = f"{s.out}/student_insert_accepted"
    accepted.write.mode("overwrite").parquet(acc_path)
    accepted = spark.read.parquet(acc_path)
    rejected.write.mode("overwrite").parquet(f"{s.out}/student_insert_rejected")
    new_rows = accepted.select("student_id", *EDIT_FIELDS, F.lit(None).cast("date").alias("enrolled_on"))
    st.write(students.unionByName(new_rows))
    write_report(spark, s.out, "insert_students",
                 {"accepted": accepted, "rejected": spark.read.parquet(f"{s.out}/student_insert_rejected")})
    return accepted


INSERT_STUDENTS_SQL = """
WITH c AS (SELECT DISTINCT edit_id, last_name, first_name, middle_name, phone, email FROM student_edit WHERE action = 'insert'),
f AS (SELECT * FROM c WHERE email IS NULL OR email NOT IN (SELECT email FROM student WHERE email IS NOT NULL)),
a AS (SELECT * FROM f WHERE email IS NULL OR edit_id = (SELECT min(edit_id) FROM f f2 WHERE f2.email = f.email))
SELECT edit_id, (SELECT max(student_id) FROM student) + row_number() OVER (ORDER BY edit_id) AS student_id,
       last_name, first_name, middle_name, phone, email FROM a
"""


def patched_students(students: DataFrame, edits: DataFrame) -> DataFrame:
    updates = (edits.filter(F.col("action") == "update").dropDuplicates(["edit_id"])
                    .join(students.select("student_id"), "student_id", "left_semi"))
    return patch(students, updates, "student_id", EDIT_FIELDS, "edit_id")


def patch_students(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply update edits: per field the latest non-blank value wins, blank keeps the old."""
    s = MartStore(spark, root, out, "patch_students")
    st = s.student
    return _write(st, patched_students(st.read(), s.raw.edits).select(*STUDENT_COLUMNS))


PATCH_STUDENTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM student_edit WHERE action = 'update' AND student_id IN (SELECT student_id FROM student))
SELECT s.student_id,
  coalesce((SELECT e.last_name FROM e WHERE e.student_id = s.student_id AND coalesce(e.last_name, '') <> '' ORDER BY edit_id DESC LIMIT 1), s.last_name) AS last_name,
  coalesce((SELECT e.first_name FROM e WHERE e.student_id = s.student_id AND coalesce(e.first_name, '') <> '' ORDER BY edit_id DESC LIMIT 1), s.first_name) AS first_name,
  coalesce((SELECT e.middle_name FROM e WHERE e.student_id = s.student_id AND coalesce(e.middle_name, '') <> '' ORDER BY edit_id DESC LIMIT 1), s.middle_name) AS middle_name,
  coalesce((SELECT e.phone FROM e WHERE e.student_id = s.student_id AND coalesce(e.phone, '') <> '' ORDER BY edit_id DESC LIMIT 1), s.phone) AS phone,
  coalesce((SELECT e.email FROM e WHERE e.student_id = s.student_id AND coalesce(e.email, '') <> '' ORDER BY edit_id DESC LIMIT 1), s.email) AS email,
  s.enrolled_on
FROM student s
"""


def set_student_phone(spark: SparkSession, root: str, out: str | None = None,
                      student_id: int = 1, phone: str = "+70009999999") -> DataFrame:
    """Set the phone of one student by key; an unknown key changes nothing."""
    s = MartStore(spark, root, out, "set_student_phone")
    st = s.student
    new = update_where(st.read(), F.col("student_id") == student_id, {"phone": F.lit(phone)})
    return _write(st, new.select(*STUDENT_COLUMNS))


SET_STUDENT_PHONE_SQL = """
SELECT student_id, last_name, first_name, middle_name,
       CASE WHEN student_id = 1 THEN '+70009999999' ELSE phone END AS phone, email, enrolled_on FROM student
"""


def masked_choice(students: DataFrame, k: int, seed: int) -> DataFrame:
    """The k students picked for masking: smallest seeded hash of the key (bounded heap
    per partition), so the pick does not depend on how the table is split."""
    rank_key = F.xxhash64(F.lit(seed), F.lit("pick"), F.col("student_id"))
    return (students.select("student_id", rank_key.alias("_h"))
            .orderBy("_h", "student_id").limit(k).select("student_id"))


def mask_phones(spark: SparkSession, root: str, out: str | None = None,
                k: int = 1000, seed: int = 7) -> DataFrame:
    """Give k randomly chosen students a placeholder phone '+79' + 8 random digits.

    Choice and digits come from a seeded hash of the student key, so the same seed
    gives the same result however the table is partitioned.
    """
    s = MartStore(spark, root, out, "mask_phones")
    st = s.student
    students = st.read()
    chosen = masked_choice(students, k, seed).withColumn("_masked", F.lit(True))
    digits = F.lpad(F.pmod(F.xxhash64(F.lit(seed), F.lit("phone"), F.col("student_id")),
                           F.lit(100000000)).cast("string"), 8, "0")
    new = update_where(students.join(chosen, "student_id", "left"), F.col("_masked"),
                       {"phone": F.concat(F.lit("+79"), digits)})
    return _write(st, new.select(*STUDENT_COLUMNS))


def copy_excellent_marks(spark: SparkSession, root: str, out: str | None = None, k: int = 5) -> DataFrame:
    """Copy the first k marks with grade 5, by key, into the excellent-marks table."""
    s = MartStore(spark, root, out, "copy_excellent_marks")
    marks = s.mark.read() if s.mark.versions() else s.raw.mark
    rows = (first_different(marks.filter(F.col("grade") == 5), "mark_id", [F.col("mark_id")], k).orderBy("mark_id").limit(k)
            .select("mark_id", "student_id", "group_id", "teacher_id", "subject_id", "grade", "on_date"))
    return _write(s.table("mark_excellent", None), rows)


COPY_EXCELLENT_MARKS_SQL = """
SELECT DISTINCT mark_id, student_id, group_id, teacher_id, subject_id, grade, on_date FROM mark
WHERE grade = 5 ORDER BY mark_id LIMIT 5
"""


def apply_changes(marks: DataFrame, changes: DataFrame, applied: DataFrame | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """Merge a change feed into marks: per mark the change with the highest change_id
    decides ('D' removes, 'I'/'U' set the after image).

    ``applied`` holds (mark_id, change_id) of changes already merged; older or equal
    changes are skipped, so applying a feed twice changes nothing.  Returns the new
    marks and the new applied table.  Repeated change rows are copies, so they cannot
    change a maximum and need no de-duplication.
    """
    if applied is not None:
        changes = (changes.join(applied.withColumnRenamed("change_id", "_done"), "mark_id", "left")
                          .filter(F.col("_done").isNull() | (F.col("change_id") > F.col("_done"))))
    latest = latest_change(changes, "mark_id", "change_id", ["op", "after"])
    j = marks.join(latest, "mark_id", "full")
    take_after = F.col("change_id").isNotNull()
    new = (j.filter(~take_after | (F.col("op") != "D"))
            .select("mark_id", *[F.when(take_after, F.col(f"after.{f}")).otherwise(F.col(f)).alias(f)
                                 for f in MARK_FIELDS]))
    done = latest.select("mark_id", "change_id")
    if applied is not None:
        done = applied.join(done, "mark_id", "left_anti").unionByName(done)
    return new, done


def apply_mark_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the mark change feed into the mark table in change_id order; returns the
    new mark table.  Re-running skips changes already applied."""
    s = MartStore(spark, root, out, "apply_mark_changes")
    mt, at = s.mark, s.table("mark_applied", None)
    new, done = apply_changes(mt.read(), s.raw.changes, at.read())
    # Both tables carry the same version number.  If a run stops between the two
    # writes, the rerun applies the same latest changes to the new marks again, which
    # sets the same images and removes the same marks: the result does not change.
    version = (mt.versions()[-1] + 1) if mt.versions() else 1
    path = mt.write(new, version)
    at.write(done, version)
    return spark.read.parquet(path)


APPLY_MARK_CHANGES_SQL = """
WITH am AS (SELECT DISTINCT mark_id, on_date, student_id, group_id, teacher_id, subject_id, grade FROM mark),
c AS (SELECT DISTINCT ON (mark_id) mark_id, change_id, op, after FROM (SELECT DISTINCT * FROM mark_change)
      ORDER BY mark_id, change_id DESC)
SELECT am.* FROM am WHERE mark_id NOT IN (SELECT mark_id FROM c)
UNION ALL
SELECT mark_id, after.on_date, after.student_id, after.group_id, after.teacher_id, after.subject_id, after.grade
FROM c WHERE op <> 'D'
"""


def change_report(spark: SparkSession, root: str) -> DataFrame:
    """Marks that differ between the mark table and the result of applying the change
    feed, classified as inserted, updated (with the changed fields) or deleted.

    Only marks named by the feed can differ, so only those are compared.
    """
    m = Mart(spark, root)
    touched = m.changes.select("mark_id").distinct()
    before = m.all_marks(*MARK_FIELDS, semi=(touched, "mark_id"))
    after, _ = apply_changes(before, m.changes)
    return diff_report(before, after, "mark_id", MARK_FIELDS)

"""Student edits decided one after the other, but worked out for all at once.

Whether an edit is accepted depends on those before it: an earlier update may have freed its
email, an earlier insert may have created its student.  All edits are first taken as accepted,
then judged together against the students that these decisions leave at each edit's time, and
judged again with the new decisions until none changes.  An edit depends on earlier ones only,
so the decisions that agree with each other are those of one edit after the other.  The number
of rounds is the length of the longest chain of edits that decide each other, not that of the
batch.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.changes import blank, patch
from ..session import work_dir
from ..sources.schemas import MARK_COLUMNS
from .maintenance import EDIT_FIELDS, MartStore
from .rankings import STUDENT_COLUMNS
from .stats import student_stats

#: Accepted inserts are counted in runs of this many edit_ids.
RUN = 1 << 16


def _with_new_ids(edits: DataFrame, highest: int) -> DataFrame:
    """Add ``who``: the student that an edit is about.

    Accepted inserts get the ids after ``highest`` in edit_id order; the others name nobody.
    """
    run = F.floor(F.col("edit_id") / RUN)
    inserts = edits.filter("accepted AND action = 'insert'").select("edit_id", run.alias("_run"))
    sizes = inserts.groupBy("_run").agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select("_run", (F.sum("_size").over(Window.orderBy("_run")) - F.col("_size")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_run").orderBy("edit_id"))
    new = inserts.withColumn("_place", place).join(before, "_run").select(
        "edit_id", (F.lit(highest) + F.col("_before") + F.col("_place")).cast("bigint").alias("_new"))
    return edits.join(new, "edit_id", "left").withColumn(
        "who", F.when(F.col("action") == "insert", F.col("_new")).otherwise(F.col("student_id"))).drop("_new")


def _judge(students: DataFrame, edits: DataFrame, highest: int) -> DataFrame:
    """Judge every edit against the students that the decisions so far leave at its time."""
    edits = _with_new_ids(edits.drop("who", "reason"), highest)
    inserted = edits.filter("accepted AND action = 'insert'").select("who", F.col("edit_id").alias("born"))
    known = students.select(F.col("student_id").alias("who"), F.lit(None).cast("bigint").alias("born")).unionByName(inserted)
    named = edits.filter("action IN ('update', 'delete')").select("edit_id", "who", "action").join(known, "who").filter(
        F.col("born").isNull() | (F.col("born") < F.col("edit_id")))
    gone = named.filter("action = 'delete'").groupBy("who").agg(F.min("edit_id").alias("gone"))
    alive = named.select("edit_id", "who").join(gone, "who", "left").filter(
        F.col("gone").isNull() | (F.col("gone") >= F.col("edit_id"))).select("edit_id", F.lit(True).alias("_alive"))
    edits = edits.join(alive, "edit_id", "left")

    # From when to when each student holds each email.
    asks = (((F.col("action") == "insert") & F.col("email").isNotNull())
            | ((F.col("action") == "update") & ~blank(F.col("email")) & F.col("_alive")))
    start = F.lit(None).cast("bigint").alias("since")
    held = students.select(F.col("student_id").alias("who"), "email", start).unionByName(
        edits.filter(asks & F.col("accepted")).select("who", "email", F.col("edit_id").alias("since")))
    order = Window.partitionBy("who").orderBy(F.col("since").asc_nulls_first())
    spans = held.withColumn("until", F.lead("since").over(order)).join(gone, "who", "left").select(
        "who", "email", "since", F.coalesce("until", "gone").alias("until")).filter("email IS NOT NULL")

    # Along each email: one holder more, one less, or an edit that asks whether anyone holds it.
    questions = edits.filter(asks).select("email", "who", F.col("edit_id").alias("at"), F.lit(0).alias("step"))
    named_emails = questions.select("email").distinct()
    steps = spans.join(named_emails, "email", "left_semi").select("email", "who", F.inline(F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("step")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("step"))))).filter(
        (F.col("step") > 0) | F.col("at").isNotNull())
    past = [F.col("at").asc_nulls_first(), F.abs("step")]
    everyone, own = (Window.partitionBy(*keys).orderBy(*past).rowsBetween(Window.unboundedPreceding, Window.currentRow)
                     for keys in (["email"], ["email", "who"]))
    # An insert, or an edit whose student is not known, is nobody's own.
    mine = F.when(F.col("who").isNull(), 0).otherwise(F.sum("step").over(own))
    taken = questions.unionByName(steps).withColumn("others", F.sum("step").over(everyone) - mine).filter(
        (F.col("step") == 0) & (F.col("others") > 0)).select(F.col("at").alias("edit_id"), F.lit(True).alias("_taken"))
    reason = (F.when(F.col("action").isin("update", "delete") & F.col("_alive").isNull(), "unknown_student")
              .when(~F.coalesce(F.col("action").isin("insert", "update", "delete"), F.lit(False)), "unknown_action")
              .when(F.col("_taken"), "email_taken"))
    return edits.join(taken, "edit_id", "left").withColumn("reason", reason).drop("_alive", "_taken")


def decide_edits(students: DataFrame, edits: DataFrame) -> DataFrame:
    """The edits, each once, with ``who`` and ``reason``.

    ``who`` is the student that the edit is about: the new id of an accepted insert, null for a
    rejected one, else as given.  ``reason`` is null for accepted edits, else email_taken (another
    student holds the email then), unknown_student or unknown_action.
    """
    spark = students.sparkSession
    folder = work_dir(spark, "student-edits", uuid.uuid4().hex)
    highest = students.agg(F.coalesce(F.max("student_id"), F.lit(0))).first()[0]
    decided, turn, changed = edits.dropDuplicates(["edit_id"]).withColumn("accepted", F.lit(True)), 0, True
    while changed:
        path = os.path.join(folder, f"round-{turn:04d}")
        judged = _judge(students, decided, highest)
        judged.withColumn("_changed", F.col("accepted") != F.col("reason").isNull()).withColumn(
            "accepted", F.col("reason").isNull()).write.parquet(path)
        decided, turn = spark.read.parquet(path), turn + 1
        changed = bool(decided.filter("_changed").head(1))
        decided = decided.drop("_changed")
    return decided.drop("accepted")


def edited_students(students: DataFrame, decided: DataFrame) -> DataFrame:
    """The student table that the accepted edits leave."""
    accepted = decided.filter("reason IS NULL")
    new = accepted.filter("action = 'insert'").select(F.col("who").alias("student_id"), *EDIT_FIELDS, F.lit(None).cast("date").alias("enrolled_on"))
    updates = accepted.filter("action = 'update'").select("edit_id", "student_id", *EDIT_FIELDS)
    return patch(students.select(*STUDENT_COLUMNS).unionByName(new), updates, "student_id", EDIT_FIELDS, "edit_id").join(
        deleted_students(decided), "student_id", "left_anti").select(*STUDENT_COLUMNS)


def deleted_students(decided: DataFrame) -> DataFrame:
    return decided.filter("action = 'delete' AND reason IS NULL").select("student_id").distinct()


def apply_edits(spark: SparkSession, s: MartStore) -> tuple[DataFrame, DataFrame]:
    """Apply the edits that ``s.out`` has not seen yet; returns the students and the log.

    Decisions are logged before the tables change, under the version number that students,
    marks and statistics then get.  Edits in the log are never judged again, and a run that
    finds a table without the log's last version carries those decisions out first.
    """
    log, tables = s.table("student_edit_log", None), [s.student, s.mark, s.table("student_stats", None)]
    edits = s.raw.edits.dropDuplicates(["edit_id"])
    last = (log.versions() or [0])[-1]
    if last and not all(last in t.versions() for t in tables):
        _carry_out(s, log.read(), edits, last)
    seen = log.read()
    new = edits if seen is None else edits.join(seen, "edit_id", "left_anti")
    if seen is None or new.head(1):
        version = max(v for t in [log, *tables] for v in [0, *t.versions()]) + 1
        rows = decide_edits(s.student.read(), new).select("edit_id", "action", "who", "reason", F.lit(version).alias("version"))
        log.write(rows if seen is None else seen.unionByName(rows), version)
        _carry_out(s, log.read(), edits, version)
    return s.student.read(), log.read().select("edit_id", "action", F.col("who").alias("student_id"), "reason")


def _carry_out(s: MartStore, log: DataFrame, edits: DataFrame, version: int) -> None:
    """Write the tables that the decisions logged under ``version`` leave."""
    decided = edits.join(log.filter(F.col("version") == version).select("edit_id", "who", "reason"), "edit_id")
    left = s.spark.read.parquet(s.student.write(edited_students(s.student.read(before=version), decided), version))
    marks = s.mark.read(before=version).join(deleted_students(decided), "student_id", "left_anti")
    marks = s.spark.read.parquet(s.mark.write(marks.select(*MARK_COLUMNS), version))
    s.table("student_stats", None).write(student_stats(marks, left), version)


def apply_student_edits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The student table after the whole edit batch, in submission order.

    Deletes take the student's marks and statistics along.  No edit makes two students share an
    email, and repeating the job in one folder applies nothing twice.
    """
    return apply_edits(spark, MartStore(spark, root, out, "apply_student_edits"))[0]


def student_edit_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What became of every student edit: applied, or the reason why not."""
    return apply_edits(spark, MartStore(spark, root, out, "student_edit_log"))[1]

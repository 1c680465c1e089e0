"""Lazy access to the mart's tables in one folder, and the cleaned fact.

``Mart(spark, root)`` reads ``{root}/{table}.parquet`` with the declared schema.
Nothing is read until an action runs, so Catalyst prunes columns and pushes
filters into every scan.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS
from .store import exists, is_dir, stored_bytes, write_marker


def table_path(root: str, name: str) -> str:
    """Location of one raw table: a Parquet file or folder named ``{name}.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one mart table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


#: Bytes of a stored mark table (some 400,000 marks) for each task that drops repeated marks.
TASK_BYTES = 8 << 20
#: Tables of fewer such tasks are divided as Spark sees fit.
FEW_TASKS = 8


def unique_marks(mark: DataFrame, columns: list[str] | None = None, size: int = 0) -> DataFrame:
    """One row per mark_id.

    Rows that share a mark_id are exact copies, so any one of them may stand for the
    mark.  Projecting first keeps the shuffle as narrow as the job needs.  mark_id
    is nearly unique, so a map-side partial aggregate would hash every row to remove
    about one in a hundred; instead rows are hash-partitioned on mark_id and the
    copies are dropped after the shuffle, in parallel and without skew.

    ``size`` is the size of the stored table in bytes.  A task keeps all its marks in memory,
    and Spark would merge small partitions into about one for each core, so a large table is
    divided into a number of parts that grows with it.  There are at least as many as Spark
    makes for a join, which then needs no other shuffle.
    """
    if columns is not None:
        cols = ["mark_id"] + [c for c in columns if c != "mark_id"]
        mark = mark.select(*cols)
    tasks = size // TASK_BYTES
    if tasks < FEW_TASKS:
        return mark.repartition("mark_id").dropDuplicates(["mark_id"])
    tasks = max(tasks, int(mark.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return mark.repartition(tasks, "mark_id").dropDuplicates(["mark_id"])


def divided(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Rows made from marks, with those of one key together, in as many parts as
    ``unique_marks`` makes of the marks: ``size`` is the size of their stored tables in bytes."""
    tasks = size // TASK_BYTES
    if tasks < FEW_TASKS:
        return rows.repartition(key)
    return rows.repartition(max(tasks, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))), key)


def graded(mark: DataFrame) -> DataFrame:
    """Marks inside the grade domain 2..5 (the domain every average is taken over)."""
    return mark.filter(F.col("grade").between(2, 5))


class CountedRoot(str):
    """A mart's folder whose graded marks have been counted beforehand.

    ``counts`` lists (columns, rows, path) of tables that hold, for each combination of the
    columns and a grade, how many marks have it: column ``times``.
    """
    counts: list[tuple[tuple[str, ...], int, str]] = []


def declare_unique(spark: SparkSession, root: str) -> None:
    """Note beside the files of a just written mark table that it holds each mark once.

    Writing the table anew removes the note; jobs never append to a table that has it.
    """
    write_marker(spark, f"{table_path(root, 'mark')}/{UNIQUE}")


#: File in the folder of a mark table without repeated rows; Spark doesn't read it as data.
UNIQUE = "_UNIQUE_MARKS"


class Mart:
    """The mart's tables under one root folder, each read once per job plan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def mark(self) -> DataFrame:
        return self.table("mark")

    @cached_property
    def student(self) -> DataFrame:
        return self.table("student")

    @cached_property
    def group(self) -> DataFrame:
        return self.table("study_group")

    @cached_property
    def teacher(self) -> DataFrame:
        return self.table("teacher")

    @cached_property
    def subject(self) -> DataFrame:
        return self.table("subject")

    @cached_property
    def season(self) -> DataFrame:
        return self.table("season")

    @cached_property
    def archive(self) -> DataFrame:
        return self.table("mark_archive")

    @cached_property
    def changes(self) -> DataFrame:
        return self.table("mark_change")

    @cached_property
    def edits(self) -> DataFrame:
        return self.table("student_edit")

    @cached_property
    def is_unique(self) -> bool:
        """Whether the mark table is known to hold each mark once."""
        path = table_path(self.root, "mark")
        return is_dir(self.spark, path) and exists(self.spark, f"{path}/{UNIQUE}")

    @cached_property
    def mark_bytes(self) -> int:
        """Size of the stored mark table."""
        return stored_bytes(self.spark, table_path(self.root, "mark"))

    def _once(self, mark: DataFrame, columns: list[str] | None) -> DataFrame:
        if not self.is_unique:
            return unique_marks(mark, columns, self.mark_bytes)
        return mark if columns is None else mark.select(*dict.fromkeys(["mark_id", *columns]))

    def grades(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Graded marks for aggregates only: ``marks``, or rows that stand for ``times`` marks
        each, from the smallest table of a ``CountedRoot`` that has all columns."""
        fitting = [(rows, path) for some, rows, path in getattr(self.root, "counts", []) if set(columns) <= set(some)]
        if not fitting:
            return self.marks(*columns, where=where)
        counted = self.spark.read.parquet(min(fitting)[1])
        return (counted if where is None else counted.filter(where)).select(*columns, "grade", "times")

    def marks(self, *columns: str, where: Column | None = None,
              semi: tuple[DataFrame, str] | None = None) -> DataFrame:
        """Graded marks (grade 2..5), one row per mark_id, with the given columns.

        ``where`` (a row condition) and ``semi`` (keep rows whose ``key`` is in a
        DataFrame) apply before de-duplication: copies of a mark are identical, so the
        result is the same, and the filter reaches the scan instead of waiting for the
        shuffle.
        """
        cols = list(columns) if columns else None
        if cols is not None and "grade" not in cols:
            cols.append("grade")
        return self._once(_narrow(graded(self.mark), where, semi), cols)

    def all_marks(self, *columns: str, where: Column | None = None,
                  semi: tuple[DataFrame, str] | None = None) -> DataFrame:
        """Every mark, one row per mark_id, grade domain not enforced."""
        return self._once(_narrow(self.mark, where, semi), list(columns) if columns else None)


def _narrow(mark: DataFrame, where: Column | None, semi: tuple[DataFrame, str] | None) -> DataFrame:
    if where is not None:
        mark = mark.filter(where)
    if semi is not None:
        keys, key = semi
        mark = mark.join(keys.select(key), key, "left_semi")
    return mark

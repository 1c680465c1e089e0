"""Teacher ratings net of which students and subjects each teacher grades."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import mean_round
from ..operators.aggregate import grade_stats, regroup
from ..session import work_dir
from ..sources.mart import Mart

#: The solver stops once the error is this small against the first one.
PRECISION = 1e-5
#: Most steps of the solver; a few suffice for a mart in which students meet several teachers.
STEPS = 100


def _net_sums(cells: DataFrame, value: Column) -> dict[tuple, tuple[float, int]]:
    """Sum of ``value`` less each student's own part of it, and count of marks: per
    (teacher, None), per (None, subject), and in all under (None, None)."""
    student = Window.partitionBy("student_id")
    own = F.sum(value).over(student) / (F.sum("n").over(student) + 1)
    keys = [F.col("teacher_id"), F.col("subject_id")]
    sums = (cells.select(*keys, "n", (value - F.col("n") * own).alias("net"))
                 .groupingSets([keys[:1], keys[1:], []], *keys).agg(F.sum("net").alias("net"), F.sum("n").alias("n")))
    return {(r.teacher_id, r.subject_id): (float(r.net), r.n) for r in sums.collect()}


def conjugate_gradients(apply: Callable, guide: Callable, right: np.ndarray, precision: float, steps: int) -> np.ndarray:
    """Solve ``apply(x) = right`` for a symmetric positive ``apply``, led by ``guide``, which solves
    about the same.  Element-wise numpy only: its threaded matrix routines can block for ever in
    a process that has started a JVM."""
    found, error = np.zeros(len(right)), right.copy()
    step = guide(error)
    size = first = (error * step).sum()
    for _ in range(steps):
        if not size > precision ** 2 * first:
            break
        change = apply(step)
        length = size / (step * change).sum()
        found += length * step
        error -= length * change
        ahead = guide(error)
        size, last = (error * ahead).sum(), size
        step = ahead + size / last * step
    return found


def fit_levels(cells: DataFrame) -> dict[tuple, float]:
    """Level of every teacher and subject, and the common one, that fit the grades best.

    Each grade is estimated as common level + student + teacher + subject, with squared
    errors and squared levels (but the common one) as small as possible.  Given the other
    levels a student's best one is a plain mean, so Spark works the students out and only
    one number per teacher and subject is left to solve for.  Conjugate gradients do that;
    each step is one aggregate over ``cells`` (student_id, teacher_id, subject_id, total, n).
    The solution without students guides the steps.  It needs the number of marks per teacher
    and subject, which these two tables of fixed size bound.
    """
    spark = cells.sparkSession
    start = _net_sums(cells, F.col("total").cast("double"))
    keys = list(start)
    if not keys:
        return {}
    free = np.array([key != (None, None) for key in keys], float)
    place = {key: i for i, key in enumerate(keys)}
    pairs = regroup(cells, ["teacher_id", "subject_id"]).collect()
    rows = [np.array(x) for x in zip(*[(place[None, None], place[r.teacher_id, None], place[None, r.subject_id]) for r in pairs])]
    marks = np.array([r.n for r in pairs], float)
    diagonal = free + sum(np.bincount(x, marks, len(keys)) for x in rows)

    def without_students(levels: np.ndarray) -> np.ndarray:
        estimate = marks * sum(levels[x] for x in rows)
        return free * levels + sum(np.bincount(x, estimate, len(keys)) for x in rows)

    def guide(error: np.ndarray) -> np.ndarray:
        return conjugate_gradients(without_students, lambda rest: rest / diagonal, error, 1e-9, 2000)

    def apply(levels: np.ndarray) -> np.ndarray:
        level = dict(zip(keys, levels.tolist()))
        joined = cells
        for part, name in enumerate(("teacher_id", "subject_id")):
            some = {key[part]: x for key, x in level.items() if key[part] is not None}
            table = pa.table({name: pa.array(list(some), pa.int64()), f"_{name}": pa.array(list(some.values()), pa.float64())})
            joined = joined.join(spark.createDataFrame(table), name)
        estimate = F.col("n") * (F.col("_teacher_id") + F.col("_subject_id") + F.lit(level[None, None]))
        sums = _net_sums(joined, estimate)
        return np.array([sums[key][0] for key in keys]) + free * levels

    levels = conjugate_gradients(apply, guide, np.array([start[key][0] for key in keys]), PRECISION, STEPS)
    return dict(zip(keys, levels.tolist()))


def adjusted_teacher_rating(spark: SparkSession, root: str) -> DataFrame:
    """Per teacher: plain average, number of marks, and the average to expect from the same
    teacher with typical students and subjects."""
    m = Mart(spark, root)
    keys = ["student_id", "teacher_id", "subject_id"]
    cells = grade_stats(m.marks(*keys), keys)
    for dim, key in [(m.student, "student_id"), (m.teacher, "teacher_id"), (m.subject, "subject_id")]:
        cells = cells.join(dim.select(key), key, "left_semi")
    # Every step groups by student: keep the rows laid out and sorted that way.
    cells = cells.repartition("student_id").sortWithinPartitions("student_id").persist()
    levels = fit_levels(cells)
    teachers = [(key[0], levels[None, None] + x) for key, x in levels.items() if key[0] is not None]
    table = pa.table({"teacher_id": pa.array([t for t, _ in teachers], pa.int64()),
                      "adjusted": pa.array([x for _, x in teachers], pa.float64())})
    # At most one row per teacher; written down, it needs the persisted marks no longer.
    path = work_dir(spark, "adjusted", uuid.uuid4().hex)
    regroup(cells, ["teacher_id"]).write.parquet(path)
    cells.unpersist()
    return spark.read.parquet(path).join(spark.createDataFrame(table), "teacher_id").select(
        "teacher_id", mean_round("total", "n").alias("avg_grade"), "adjusted", "n")

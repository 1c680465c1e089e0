"""The adjusted rating against a dense least-squares solution."""

from __future__ import annotations

import os

import numpy as np
import pytest

from markstar.plans.adjusted import adjusted_teacher_rating, fit_levels

from .helpers import duck


def eliminate(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a dense positive system row by row, without numpy's threaded routines."""
    full = np.column_stack([matrix, right])
    for i in range(len(full)):
        full[i] /= full[i, i]
        others = np.flatnonzero(full[:, i])
        others = others[others != i]
        full[others, i:] -= np.multiply.outer(full[others, i], full[i, i:])
    return full[:, -1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_adjusted_rating_equals_dense_solution(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    marks = duck(root).execute("""
        SELECT student_id, teacher_id, subject_id, grade FROM (SELECT DISTINCT * FROM mark)
        WHERE grade BETWEEN 2 AND 5 AND student_id IN (SELECT student_id FROM student)
          AND teacher_id IN (SELECT teacher_id FROM teacher) AND subject_id IN (SELECT subject_id FROM subject)""").fetchnumpy()
    columns, width = [np.zeros(len(marks["grade"]), int)], 1
    for key in ("student_id", "teacher_id", "subject_id"):
        values, place = np.unique(np.asarray(marks[key]), return_inverse=True)
        if key == "teacher_id":
            teachers, first = values, width
        columns.append(place + width)
        width += len(values)
    matrix = np.diag(np.r_[0.0, np.ones(width - 1)])
    right = np.zeros(width)
    for a in columns:
        np.add.at(right, a, np.asarray(marks["grade"], float))
        for b in columns:
            np.add.at(matrix, (a, b), 1)
    best = eliminate(matrix, right)
    want = dict(zip(teachers.tolist(), best[0] + best[first: first + len(teachers)]))
    got = {r.teacher_id: r.adjusted for r in adjusted_teacher_rating(spark, root).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[t] - want[t]) for t in want) < 1e-4


def test_no_marks_give_no_levels(spark):
    assert fit_levels(spark.createDataFrame(
        [], "student_id bigint, teacher_id bigint, subject_id bigint, total bigint, n bigint")) == {}

"""Student edits decided together against a plain version that takes them one by one.

Students, addresses and edits are made up for these tests.
"""

from __future__ import annotations

import os
import random

import pytest

from markstar.plans.maintenance import MartStore
from markstar.plans.student_edits import apply_edits, decide_edits, edited_students, student_edit_log
from markstar.sources.mart import Mart
from markstar.sources.schemas import SCHEMAS

from .helpers import rows_of

FIELDS = ["last_name", "first_name", "middle_name", "phone", "email"]


def one_by_one(students, edits) -> tuple[dict, dict]:
    """The log and the students after taking each edit in turn."""
    now = {s["student_id"]: {f: s[f] for f in FIELDS} for s in students}
    next_id, log = max(now, default=0) + 1, {}
    for edit in sorted({e["edit_id"]: e for e in edits}.values(), key=lambda e: e["edit_id"]):
        action, who, email, reason = edit["action"], edit["student_id"], edit["email"], None
        if action == "insert":
            who = None
            if email is not None and any(s["email"] == email for s in now.values()):
                reason = "email_taken"
            else:
                who, next_id = next_id, next_id + 1
                now[who] = {f: edit[f] for f in FIELDS}
        elif action not in ("update", "delete"):
            reason = "unknown_action"
        elif who not in now:
            reason = "unknown_student"
        elif action == "delete":
            del now[who]
        elif email and any(s["email"] == email for i, s in now.items() if i != who):
            reason = "email_taken"
        else:
            now[who] |= {f: edit[f] for f in FIELDS if edit[f]}
        log[edit["edit_id"]] = (action, who, reason)
    return log, now


def _check(spark, students, edits):
    decided = decide_edits(students, edits)
    log, left = one_by_one([r.asDict() for r in students.collect()], [r.asDict() for r in edits.collect()])
    assert {r.edit_id: (r.action, r.who, r.reason) for r in decided.collect()} == log
    assert {r.student_id: {f: r[f] for f in FIELDS} for r in edited_students(students, decided).collect()} == left
    return log


@pytest.mark.parametrize("seed", [1, 2])
def test_random_batch_equals_one_by_one(spark, seed):
    dice = random.Random(seed)
    emails = [None, "", "a@x", "b@x", "c@x", "d@x", "e@x"]
    students = [(i, f"L{i}", "F", None, None, dice.choice(emails), None) for i in range(1, 9)]
    edits = []
    for i in range(1, 90):
        action = dice.choice(["insert", "update", "update", "update", "delete", "merge"])
        who = None if action == "insert" else dice.choice([*range(1, 30), None])
        edits.append((i, who, action, dice.choice([None, "", f"N{i}"]), f"M{i}", None, None, dice.choice(emails), None))
    edits += edits[:5]
    log = _check(spark, spark.createDataFrame(students, SCHEMAS["student"]), spark.createDataFrame(edits, SCHEMAS["student_edit"]))
    assert {reason for _, _, reason in log.values()} == {None, "email_taken", "unknown_student", "unknown_action"}


def test_a_chain_of_edits_that_decide_each_other(spark):
    # Each update takes the address that the one before gives up, if that one is accepted.
    students = spark.createDataFrame([(i, "L", "F", None, None, f"{i}@x", None) for i in range(7)], SCHEMAS["student"])
    edits = spark.createDataFrame([(i + 1, i, "update", None, None, None, None, f"{i - 1}@x" if i else "6@x", None) for i in range(7)],
                                  SCHEMAS["student_edit"])
    assert all(reason == "email_taken" for _, _, reason in _check(spark, students, edits).values())


def test_no_edit_is_applied_twice(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    m = Mart(spark, root)
    first = rows_of(student_edit_log(spark, root, scratch_dir))
    store = MartStore(spark, root, scratch_dir, "again")
    log, left = one_by_one([r.asDict() for r in m.student.collect()], [r.asDict() for r in m.edits.collect()])
    assert len(first) == len(log) and {r.student_id for r in store.student.read().collect()} == left.keys()
    gone = [who for action, who, reason in log.values() if action == "delete" and reason is None]
    assert gone and store.mark.read().filter(f"student_id IN ({','.join(map(str, gone))})").count() == 0
    versions = store.student.versions()
    assert rows_of(apply_edits(spark, store)[1]) == first and store.student.versions() == versions

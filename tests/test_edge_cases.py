"""Edge cases on a small mart built by the test, with answers worked out by hand.

All names, phones and emails below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from markstar.plans import (archive, breakdowns, comparisons, grids, history, quality, rankings, stats,
                            views)
from markstar.sources.mart import declare_unique
from markstar.sources.schemas import SCHEMAS
from markstar.sources.store import AppendTable
from markstar.streaming import jobs

D = dt.date
TS = dt.datetime(2025, 1, 10, 12, 0)

STUDENTS = [
    (1, "Ivanova", "Anna", None, "+70000000001", "a@x.test", D(2024, 9, 1)),
    (2, "Ivanova", "Anna", None, "+70000000", "b@x.test", D(2024, 9, 1)),
    (3, "Petrov", "Oleg", None, None, "a@x.test", None),
    (4, "Sidorov", "Ivan", None, "+70000000004", None, D(2023, 9, 1)),
    (5, "Koval", "Maria", None, "+70000000005", "m@x.test", D(2022, 9, 1)),
    (6, "Empty", "Nobody", None, "+70000000006", "e@x.test", D(2022, 9, 1)),
]
GROUPS = [(1, "PH-9", 1, "Physics"), (2, "PH-10", 2, "Physics"),
          (3, "EN-1", 1, "Engineering"), (4, "EN-2", 3, "Engineering")]
TEACHERS = [(1, "Smirnov", "Pavel", None, None, None), (2, "Orlova", "Vera", None, None, None)]
SUBJECTS = [(1, "Physical Training", 72, 2), (2, "Algebra", 108, 1), (3, "History", 36, 3)]
SEASON = [(m, s, o) for m, s, o in [
    (1, "winter", 1), (2, "winter", 1), (3, "spring", 2), (4, "spring", 2), (5, "spring", 2),
    (6, "summer", 3), (7, "summer", 3), (8, "summer", 3), (9, "autumn", 4), (10, "autumn", 4),
    (11, "autumn", 4), (12, "winter", 1)]]


def _marks():
    rows = []
    # Student 1 in group 1: seven 3s and one 4 -> 25 / 8 = 3.125, rounds to 3.13.
    for i, g in enumerate([3, 3, 3, 3, 3, 3, 3, 4]):
        rows.append((1 + i, D(2024, 12, 25), 1, 1, 1, 1, g, TS))
    rows[-1] = (8, D(2024, 12, 29), 1, 1, 1, 2, 4, TS)          # a Sunday
    rows += [(9, D(2025, 3, 3), 1, 3, 2, 2, 5, TS), (10, D(2025, 3, 4), 1, 3, 2, 2, 5, TS)]
    rows += [(11, D(2025, 3, 5), 2, 1, 1, 1, 5, TS), (12, D(2025, 3, 6), 2, 1, 1, 1, 4, TS)]
    rows += [(13, D(2025, 4, 1), 3, 2, None, 2, 2, TS), (14, D(2025, 4, 2), 3, 2, 1, 2, 4, TS)]
    rows += [(15, None, 4, 2, 2, 1, 5, TS)]
    rows += [(16, D(2025, 4, 3), 99, 1, 1, 1, 4, TS)]               # unknown student
    rows += [(17, D(1999, 12, 31), 5, 2, 2, 2, 6, TS)]              # grade and date out of range
    rows += [(18, D(2031, 1, 1), 5, 2, 2, 2, 5, TS)]                # future date
    rows += [(19, D(2024, 7, 1), 5, 2, 2, 1, 4, TS), (20, D(2024, 6, 30), 5, 2, 2, 1, 3, TS)]
    rows.append(rows[0])                                            # an exact repeat
    return rows


def _image(d, s, g, t, j, grade):
    return {"on_date": d, "student_id": s, "group_id": g, "teacher_id": t, "subject_id": j, "grade": grade}


CHANGES = [
    (1, 100, "I", TS, None, _image(D(2025, 5, 5), 6, 4, 1, 3, 5)),
    (2, 15, "U", TS, _image(None, 4, 2, 2, 1, 5), _image(None, 5, 2, 2, 1, 5)),
    (3, 13, "D", TS, _image(D(2025, 4, 1), 3, 2, None, 2, 2), None),
    (4, 14, "D", TS, _image(D(2025, 4, 2), 3, 2, 1, 2, 4), None),
    (4, 14, "D", TS, _image(D(2025, 4, 2), 3, 2, 1, 2, 4), None),
]


def _write(spark, root, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("mart"))
    for name, rows in [("student", STUDENTS), ("study_group", GROUPS), ("teacher", TEACHERS),
                       ("subject", SUBJECTS), ("season", SEASON), ("mark", _marks()),
                       ("mark_archive", []), ("mark_change", CHANGES), ("student_edit", [])]:
        _write(spark, root, name, rows)
    return root


@pytest.fixture(scope="module")
def empty_mart(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, rows in [("student", STUDENTS), ("study_group", GROUPS), ("teacher", TEACHERS),
                       ("subject", SUBJECTS), ("season", SEASON), ("mark", []),
                       ("mark_archive", []), ("mark_change", []), ("student_edit", [])]:
        _write(spark, root, name, rows)
    return root


def test_exact_tie_rounds_away_from_zero(spark, mart):
    rows = {(r.student_id, r.group_id): r for r in rankings.top_student_groups(spark, mart, n=10).collect()}
    assert rows[(1, 1)].avg_grade == Decimal("3.13") and rows[(1, 1)].n == 8


def test_namesakes_and_two_faculties_stay_separate(spark, mart):
    top = sorted(rankings.top_student_groups(spark, mart, n=10).collect(), key=lambda r: r.place)
    assert {(r.student_id, r.last_name) for r in top} >= {(1, "Ivanova"), (2, "Ivanova")}
    # Order: exact mean desc, count desc, ids: (1,3) 5.0 n2; (4,2) 5.0 n1 ... (1,1) 3.125 last.
    assert [(r.student_id, r.group_id) for r in top][:2] == [(1, 3), (4, 2)]
    per_fac = {(r.faculty, r.student_id): r for r in rankings.top3_per_faculty(spark, mart).collect()}
    assert per_fac[("Engineering", 1)].avg_grade == Decimal("5.00")
    assert ("Physics", 1) in per_fac or len([k for k in per_fac if k[0] == "Physics"]) == 3
    fac = {r.faculty: r for r in breakdowns.faculty_stats(spark, mart).collect()}
    # Physics: students 1, 2, 3, 4, 5 and the unknown id 99 (a distinct non-NULL id).
    assert fac["Engineering"].students == 1 and fac["Physics"].students == 6 and fac["Physics"].n == 17


def test_coverage_counts_zero_and_skips_unknown(spark, mart):
    cov = {r.student_id: r for r in breakdowns.student_coverage(spark, mart).collect()}
    assert set(cov) == {1, 2, 3, 4, 5, 6}
    assert (cov[1].n, cov[1].avg_grade) == (10, Decimal("3.50"))      # 35 / 10
    assert (cov[6].n, cov[6].avg_grade) == (0, None)
    assert (cov[5].n, cov[5].avg_grade) == (3, Decimal("4.00"))       # 5, 4, 3; the 6 is out of domain


def test_undated_marks_and_sunday(spark, mart):
    seasons = {r.season: r.n for r in breakdowns.avg_by_season(spark, mart).collect()}
    assert sum(seasons.values()) == 19 - 1   # 19 graded marks (the 6 is out of domain), one undated
    sunday = breakdowns.avg_by_subject_for_weekday(spark, mart, weekday=7).collect()
    # 2024-12-29 (subject 2, grade 4) and 2024-06-30 (subject 1, grade 3) are Sundays.
    assert sorted((r.subject_id, r.n, r.avg_grade) for r in sunday) == [(1, 1, Decimal("3.00")),
                                                                         (2, 1, Decimal("4.00"))]
    recent = sorted(rankings.recent_marks(spark, mart, n=20).collect(), key=lambda r: r.pos)
    assert recent[-1].mark_id == 15 and recent[0].mark_id == 18


def test_star_view_keeps_missing_teacher_and_filter_drops_it(spark, mart):
    star = {r.mark_id: r for r in views.marks_star_view(spark, mart).collect()}
    assert star[13].teacher is None and 16 not in star
    user = {r.mark_id: r for r in views.marks_user_view(spark, mart).collect()}
    assert user[16].student is None and user[13].teacher is None
    from markstar.operators.filters import Condition
    hits = views.filter_marks(spark, mart, [Condition("teacher", "contains", "O")]).collect()
    assert 13 not in {r.mark_id for r in hits} and 14 in {r.mark_id for r in hits}


def test_data_quality_rules(spark, mart):
    marks = {(r.mark_id, r.rule) for r in quality.validate_marks(spark, mart).collect()}
    assert marks == {(17, "grade_domain"), (17, "date_range"), (18, "date_range"),
                     (15, "date_missing"), (16, "fk_student")}
    students = {(r.student_id, r.rule) for r in quality.validate_students(spark, mart).collect()}
    assert students == {(2, "phone_len"), (1, "email_unique"), (3, "email_unique")}
    counts = {(r.table_name, r.rule): r.n for r in quality.dq_rule_counts(spark, mart).collect()}
    assert counts[("mark", "date_range")] == 2 and counts[("mark", "fk_group")] == 0


def test_archive_boundary(spark, mart, scratch_dir):
    run = archive.archive_move(spark, mart, scratch_dir)
    moved = {r.mark_id for r in run.appended.collect()}
    assert 20 in moved and 19 not in moved and 15 not in moved and 17 in moved
    kept = {r.mark_id for r in spark.read.parquet(run.mark_path).collect()}
    assert 19 in kept and 15 in kept and 20 not in kept
    assert archive.archive_move(spark, mart, scratch_dir).appended.count() == 0


def test_stats_after_moves_and_last_mark_deletes(spark, mart, scratch_dir):
    after = {r.student_id: r for r in stats.refresh_stats_for_changes(spark, mart, scratch_dir).collect()}
    assert 3 not in after and 4 not in after            # last marks deleted / moved away
    assert after[6].n == 1 and after[6].avg_grade == Decimal("5.00")
    assert after[5].n == 4                              # 5, 4, 3 and the moved 5


def test_stats_after_changes_move_only_students_and_grades(spark, mart, scratch_dir, monkeypatch):
    summed, whole = [], stats.student_stats
    monkeypatch.setattr(stats, "student_stats", lambda marks, students: summed.append(marks.columns) or whole(marks, students))
    stats.refresh_stats_for_changes(spark, mart, scratch_dir)
    assert len(summed) == 2 and summed[1] == ["student_id", "grade"]


def test_comparisons_on_hand_values(spark, mart):
    best = {r.student_id for r in comparisons.best_by_all(spark, mart).collect()}
    assert best == {4}                                   # the only student whose mean is 5.0
    low = {r.student_id for r in comparisons.students_no_low_marks(spark, mart).collect()}
    assert low == {2, 4}


def test_zero_facts(spark, empty_mart):
    assert breakdowns.avg_by_season(spark, empty_mart).count() == 0
    assert rankings.top_student_groups(spark, empty_mart).count() == 0
    cov = breakdowns.student_coverage(spark, empty_mart).collect()
    assert len(cov) == 6 and all(r.n == 0 and r.avg_grade is None for r in cov)
    grid = grids.dense_group_subject_grid(spark, empty_mart).collect()
    assert len(grid) == 12 and all(r.n == 0 and r.avg_grade == Decimal("0.00") for r in grid)
    totals = grids.report_subtotals(spark, empty_mart).filter("level = 'total'").collect()
    assert totals[0].n == 0 and totals[0].avg_grade is None
    assert comparisons.deviation_from_each_group(spark, empty_mart).count() == 0


def test_options_unknown_season_and_threshold(spark, mart):
    seasons = {r.season: (r.season_order, r.n) for r in breakdowns.avg_by_season(spark, mart, keep_unknown=True).collect()}
    assert seasons["unknown"] == (5, 1)
    # Student 2: 5 and 4 -> 4.50; student 1: 35 / 10 = 3.50; threshold 3.5 on rounded '>' drops 1.
    ge = {r.student_id for r in comparisons.students_above_threshold(spark, mart, t="3.5").collect()}
    gt = {r.student_id for r in comparisons.students_above_threshold(spark, mart, t="3.5", op=">").collect()}
    assert 1 in ge and 1 not in gt and 2 in gt
    with pytest.raises(ValueError):
        rankings.top_teachers(spark, mart, n=0)


def test_weighted_subtotals_and_fuzzy_filter(spark, mart):
    rows = grids.report_subtotals(spark, mart, subtotal="weighted").filter("level <> 'cell'").collect()
    total = [r for r in rows if r.level == "total"][0]
    # Weighted over every graded mark of known groups and subjects: 19 marks, one of them
    # by an unknown student (still counted: the report is by group and subject).
    assert total.n == 19 and total.avg_grade == Decimal("3.74")      # 71 / 19 = 3.736...
    from markstar.operators.filters import Condition
    hits = views.filter_marks(spark, mart, [Condition("grade", ">=", 4)], fuzzy=("Physcal Trainng", 0.3))
    # Physical Training marks with grade >= 4 in the star (mark 16's student is unknown).
    assert {r.mark_id for r in hits.collect()} == {11, 12, 15, 19}


def test_ingest_checks_marks_once_for_both_tables(spark, mart, scratch_dir, monkeypatch):
    plans, append = {}, AppendTable.append

    def noted(table, rows, batch):
        plans[os.path.basename(table.path)] = rows._jdf.queryExecution().withCachedData().toString()
        return append(table, rows, batch)

    monkeypatch.setattr(AppendTable, "append", noted)
    ids = [r.mark_id for r in jobs.stream_mark_ingest(spark, mart, scratch_dir).collect()]
    assert sorted(ids) == [*range(1, 15), 19, 20]
    bad = {r.mark_id: r.rules for r in spark.read.parquet(f"{scratch_dir}/mark_quarantine").collect()}
    assert bad == {15: ["date_missing"], 16: ["fk_student"], 17: ["grade_domain", "date_range"], 18: ["date_range"]}
    assert set(plans) == {"mark_curated", "mark_quarantine"}
    assert all("InMemoryRelation" in plan for plan in plans.values())
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_ingest_that_stopped_halfway_checks_its_marks_again(spark, scratch_dir, monkeypatch):
    root, out = f"{scratch_dir}/mart", f"{scratch_dir}/out"
    for name, rows in [("student", STUDENTS), ("study_group", GROUPS), ("teacher", TEACHERS), ("subject", SUBJECTS),
                       ("mark", [m for m in _marks() if m[0] in (1, 16)])]:
        _write(spark, root, name, rows)

    def stop(table, rows, batch):
        raise OSError("no space left (made up for the test)")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "append", stop)
        jobs.stream_mark_ingest(spark, root, out)
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    late = spark.createDataFrame([(99, "Late", "Lena", None, None, None, None)], SCHEMAS["student"])
    late.write.mode("append").parquet(f"{root}/student.parquet")
    assert sorted(r.mark_id for r in jobs.stream_mark_ingest(spark, root, out).collect()) == [1, 16]
    assert spark.read.parquet(f"{out}/mark_quarantine").isEmpty()


def test_ingest_of_no_marks(spark, empty_mart, scratch_dir):
    assert jobs.stream_mark_ingest(spark, empty_mart, scratch_dir).isEmpty()


def test_broken_rules_are_listed_from_quarantined_marks_only(spark, mart, empty_mart, scratch_dir):
    broken = quality.validate_marks(spark, mart, f"{scratch_dir}/some")
    assert {os.path.basename(os.path.dirname(f)) for f in broken.inputFiles()} == {"mark_quarantine"}
    counts = {r.rule: r.n for r in spark.read.parquet(f"{scratch_dir}/some/mark_rule_counts").collect()}
    assert counts == dict.fromkeys(quality.MARK_RULES, 0) | {"grade_domain": 1, "date_missing": 1, "date_range": 2, "fk_student": 1}
    valid = spark.read.parquet(f"{scratch_dir}/some/mark_valid")
    assert sorted(r.mark_id for r in valid.collect()) == [*range(1, 15), 19, 20]
    assert quality.validate_marks(spark, empty_mart, f"{scratch_dir}/none").isEmpty()
    assert {r.n for r in spark.read.parquet(f"{scratch_dir}/none/mark_rule_counts").collect()} == {0}


def test_transcript_lists_are_built_after_the_move_to_the_student(spark, mart):
    transcripts = history.student_transcripts(spark, mart)
    plan = transcripts._jdf.queryExecution().executedPlan().toString().splitlines()
    final, partial = [k for k, line in enumerate(plan) if "Aggregate(" in line and "collect_list(" in line]
    assert not any("Exchange" in line for line in plan[final:partial])
    rows = {r.student_id: r for r in transcripts.collect()}
    assert [tuple(e) for e in rows[1].subjects] == [(1, "Physical Training", 3, D(2024, 12, 25), 7), (2, "Algebra", 5, D(2025, 3, 4), 3)]
    assert (rows[1].avg_grade, rows[1].debts) == (Decimal("4.00"), 0)
    # Student 4 has only an undated mark, student 6 none.
    assert all((rows[k].subjects, rows[k].avg_grade, rows[k].debts) == ([], None, 0) for k in (4, 6))
    assert set(rows) == {1, 2, 3, 4, 5, 6}


def test_transcripts_read_marks_once_and_prefer_live_ones(spark, scratch_dir):
    live = [(1, D(2025, 1, 10), 1, 1, 1, 1, 4, TS), (2, None, 1, 1, 1, 2, 5, TS), (None, D(2025, 1, 11), 2, 1, 1, 1, 5, TS)]
    old = [(1, D(2025, 2, 1), 1, 1, 1, 1, 2, TS), (2, D(2025, 2, 1), 1, 1, 1, 2, 2, TS),     # both still live
           (3, D(2024, 1, 10), 1, 1, 1, 1, 3, TS), (3, D(2024, 1, 10), 1, 1, 1, 1, 3, TS),   # archived twice
           (None, D(2024, 1, 11), 2, 1, 1, 1, 2, TS)]
    for name, rows in [("student", STUDENTS), ("subject", SUBJECTS), ("mark", live), ("mark_archive", old)]:
        _write(spark, scratch_dir, name, rows)
    expected = {1: [(1, "Physical Training", 4, D(2025, 1, 10), 2)], 2: [(1, "Physical Training", 5, D(2025, 1, 11), 2)]}
    transcripts = history.student_transcripts(spark, scratch_dir)
    assert transcripts._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 4
    assert {r.student_id: [tuple(e) for e in r.subjects] for r in transcripts.collect() if r.subjects} == expected
    declare_unique(spark, scratch_dir)
    again = history.student_transcripts(spark, scratch_dir).collect()
    assert {r.student_id: [tuple(e) for e in r.subjects] for r in again if r.subjects} == expected

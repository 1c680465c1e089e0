"""Jobs without one fixed answer, checked by brute force or by their laws."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import regex
from pyspark.sql import functions as F

from markstar.plans import (breakdowns, grids, loading, maintenance, pipelines, student_edits, views)
from markstar.sources.export import read_csv
from markstar.sources.mart import Mart
from markstar.sources.schemas import SCHEMAS

from .helpers import duck, rows_of


def _r2(t, n):
    return (Decimal(t) / Decimal(n)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _trigrams(s):
    if s is None:
        return None
    out = set()
    for w in regex.split(r"[^\p{L}\p{N}]+", s.lower()):
        if w:
            p = "  " + w + " "
            out |= {p[i:i + 3] for i in range(len(p) - 2)}
    return out


def test_fuzzy_search_equals_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = duck(root).execute("""
        WITH am AS (SELECT DISTINCT mark_id, student_id, group_id, teacher_id, subject_id FROM mark)
        SELECT am.mark_id, s.last_name, s.first_name, t.last_name, t.first_name, j.name, g.name
        FROM am JOIN student s USING (student_id) JOIN study_group g USING (group_id)
        JOIN subject j USING (subject_id) LEFT JOIN teacher t USING (teacher_id)""").fetchall()
    q = _trigrams("Physcal Trainng")
    want = {}
    for r in rows:
        sims = []
        for name in r[1:]:
            t = _trigrams(name)
            if t is not None:
                u = q | t
                sims.append(0.0 if not u else len(q & t) / len(u))
        if sims and max(sims) >= 0.3:
            want[r[0]] = round(max(sims), 9)
    got = {r.mark_id: round(r.score, 9) for r in views.fuzzy_search_marks(spark, root).collect()}
    assert got == want and len(got) > 0


def test_pivot_margins_equals_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    con = duck(root)
    cells = con.execute("""
        WITH m AS (SELECT DISTINCT mark_id, group_id, subject_id, grade FROM mark WHERE grade BETWEEN 2 AND 5)
        SELECT subject_id, group_id, sum(grade), count(*) FROM m JOIN study_group USING (group_id)
        JOIN subject USING (subject_id) GROUP BY 1, 2""").fetchall()
    sname = dict(con.execute("SELECT subject_id, name FROM subject").fetchall())
    gname = dict(con.execute("SELECT group_id, name FROM study_group").fetchall())
    rs, cs, gt = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0]), [0, 0]
    want = set()
    for s, g, t, n in cells:
        rs[s][0] += t; rs[s][1] += n; cs[g][0] += t; cs[g][1] += n; gt[0] += t; gt[1] += n
    rorder = sorted(rs, key=lambda s: (-Fraction(*rs[s]), sname[s], s))

    def natural(v):
        return [int(p) if p.isdigit() else p for p in re.split(r"(\d+)", v)]
    corder = sorted(cs, key=lambda g: (natural(gname[g]), g))
    rp = {s: i + 1 for i, s in enumerate(rorder)}
    cp = {g: i + 1 for i, g in enumerate(corder)}
    for s, g, t, n in cells:
        want.add((s, g, _r2(t, n), n, rp[s], cp[g]))
    for s, (t, n) in rs.items():
        want.add((s, None, _r2(t, n), n, rp[s], None))
    for g, (t, n) in cs.items():
        want.add((None, g, _r2(t, n), n, None, cp[g]))
    want.add((None, None, _r2(*gt), gt[1], None, None))
    got = {tuple(r) for r in grids.pivot_margins(spark, root).collect()}
    assert got == want


def test_pivot_json_has_every_listed_subject(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    wide = {r.group_id: r for r in grids.pivot_wide(spark, root).collect()}
    rows = grids.pivot_json(spark, root).collect()
    assert len(rows) == len(wide)
    for r in rows:
        obj = json.loads(r.cells)
        assert set(obj) == {str(k) for k in range(1, 9)}
        for k in range(1, 9):
            v = getattr(wide[r.group_id], f"s{k}")
            assert Decimal(str(obj[str(k)])) == (v if v is not None else 0)


def test_change_report_equals_table_diff(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    m = Mart(spark, root)
    fields = ["on_date", "student_id", "group_id", "teacher_id", "subject_id", "grade"]
    before = {r.mark_id: tuple(r[f] for f in fields) for r in m.all_marks(*fields).collect()}
    after = {r.mark_id: tuple(r[f] for f in fields)
             for r in maintenance.apply_mark_changes(spark, root, scratch_dir).collect()}
    want = set()
    for k in before.keys() | after.keys():
        if k not in after:
            want.add((k, "deleted", ()))
        elif k not in before:
            want.add((k, "inserted", ()))
        elif before[k] != after[k]:
            want.add((k, "updated", tuple(f for f, a, b in zip(fields, before[k], after[k]) if a != b)))
    got = {(r.mark_id, r.status, tuple(r.changed_fields)) for r in maintenance.change_report(spark, root).collect()}
    assert got == want and len(got) > 0


def test_generate_marks_laws(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    m = Mart(spark, root)
    n = 20000
    df = loading.generate_marks(spark, root, n=n, seed=1)
    rows = df.collect()
    assert len(rows) == n and len({r.mark_id for r in rows}) == n
    top = m.mark.agg(F.max("mark_id")).first()[0]
    assert min(r.mark_id for r in rows) > top
    for key, dim in [("student_id", m.student), ("group_id", m.group), ("teacher_id", m.teacher),
                     ("subject_id", m.subject)]:
        ids = {r[0] for r in dim.select(key).collect()}
        assert {r[key] for r in rows} <= ids
    grades = defaultdict(int)
    for r in rows:
        grades[r.grade] += 1
        assert dt.date(2025, 7, 1) <= r.on_date <= dt.date(2026, 6, 30)
    assert set(grades) == {2, 3, 4, 5} and all(abs(c - n / 4) < n / 4 * 0.1 for c in grades.values())
    again = loading.generate_marks(spark, root, n=n, seed=1)
    assert rows_of(again) == rows_of(df)
    other = loading.generate_marks(spark, root, n=n, seed=2)
    assert rows_of(other) != rows_of(df)


def test_mask_phones_laws(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.01")
    students = Mart(spark, root).student
    before = {r.student_id: r for r in students.collect()}
    after = {r.student_id: r for r in maintenance.mask_phones(spark, root, scratch_dir, k=100, seed=7).collect()}
    chosen = {r.student_id for r in maintenance.masked_choice(students, 100, 7).collect()}
    assert after.keys() == before.keys() and len(chosen) == 100
    for key in after:
        a, b = after[key].asDict(), before[key].asDict()
        phone_a, phone_b = a.pop("phone"), b.pop("phone")
        assert a == b
        if key in chosen:
            assert re.fullmatch(r"\+79\d{8}", phone_a)
        else:
            assert phone_a == phone_b
    again = maintenance.mask_phones(spark, root, os.path.join(scratch_dir, "again"), k=100, seed=7)
    assert rows_of(again) == rows_of(spark.createDataFrame(list(after.values())))


def test_export_csv_round_trip(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    counts = {r.table_name: r.rows_written for r in loading.export_tables_csv(spark, root, scratch_dir).collect()}
    m = Mart(spark, root)
    for name in loading.EXPORT_TABLES:
        table = m.table(name)
        back = read_csv(spark, os.path.join(scratch_dir, name), SCHEMAS[name])
        assert counts[name] == table.count()
        blank = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                 for c, t in table.dtypes]
        assert table.select(*blank).exceptAll(back.select(*blank)).count() == 0
        assert back.select(*blank).exceptAll(table.select(*blank)).count() == 0


def test_approx_faculty_stats_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = {r.faculty: r for r in breakdowns.faculty_stats(spark, root).collect()}
    approx = {r.faculty: r for r in breakdowns.approx_faculty_stats(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for f, e in exact.items():
        a = approx[f]
        assert abs(a.students_est - e.students) <= 0.05 * e.students
        assert abs(a.subjects_est - e.subjects) <= 0.05 * e.subjects
        assert (a.avg_grade, a.n) == (e.avg_grade, e.n)


def test_preview_rows_are_real_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = views.preview_rows(spark, root, k=5).collect()
    marks = {(r.mark_id, r.grade) for r in Mart(spark, root).mark.select("mark_id", "grade").collect()}
    assert sum(r.source == "view" for r in rows) == 5 and sum(r.source == "raw" for r in rows) == 5
    assert all((r.mark_id, r.grade) in marks for r in rows)


def test_report_set_and_nightly_refresh(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    reports = {r.report: r.rows for r in pipelines.run_report_set(
        spark, root, os.path.join(scratch_dir, "reports"),
        reports={"avg_by_season": breakdowns.avg_by_season, "pivot_wide": grids.pivot_wide}).collect()}
    assert reports == {"avg_by_season": breakdowns.avg_by_season(spark, root).count(),
                       "pivot_wide": grids.pivot_wide(spark, root).count()}
    counts = {r.table_name: r.rows for r in pipelines.nightly_mart_refresh(
        spark, root, os.path.join(scratch_dir, "nightly")).collect()}
    mart = os.path.join(scratch_dir, "nightly", "mart")
    marks = spark.read.parquet(os.path.join(mart, "mark.parquet"))
    assert counts["mark"] == marks.count() == marks.select("mark_id").distinct().count()
    assert marks.filter(~F.col("grade").between(2, 5) | F.col("on_date").isNull()).count() == 0
    assert marks.filter(F.col("on_date") < F.lit(dt.date(2024, 7, 1))).count() == 0
    deleted = [r.student_id for r in Mart(spark, root).edits.filter("action = 'delete'").collect()]
    assert marks.filter(F.col("student_id").isin(deleted)).count() == 0
    assert os.path.isdir(os.path.join(scratch_dir, "nightly", "reports", "report_subtotals"))
    # Applied edits and changes are not left for the next night; every decision is listed.
    assert Mart(spark, mart).edits.count() == Mart(spark, mart).changes.count() == 0
    assert maintenance.insert_students(spark, mart, os.path.join(scratch_dir, "next")).count() == 0
    log = spark.read.parquet(os.path.join(scratch_dir, "nightly", "student_edit_log"))
    want = student_edits.student_edit_log(spark, root, os.path.join(scratch_dir, "log"))
    assert rows_of(log.select("edit_id", "action", "who", "reason")) == rows_of(want)


def test_sql_table_functions_match_jobs(spark, data_dir):
    from markstar.functions.sql_functions import register_mart
    from markstar.plans import comparisons
    root = os.path.join(data_dir, "odd")
    register_mart(spark, root)
    assert rows_of(spark.sql("SELECT * FROM students_above_grade(4.0)")) == \
        rows_of(comparisons.students_above_threshold(spark, root))
    assert rows_of(spark.sql("SELECT * FROM faculty_season_avg()")) == \
        rows_of(breakdowns.avg_by_faculty_season(spark, root))

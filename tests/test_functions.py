"""Column expressions: exact rounding, trigram sets, natural order, ISO weekday."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import regex
from pyspark.sql import functions as F

from markstar.functions import (diff_round, exact_mean, iso_weekday, mean_gt, mean_round,
                                natural_key, trigram_similarity, trigrams)


def _round2(fr: Fraction) -> Decimal:
    sign = -1 if fr < 0 else 1
    q = (abs(Decimal(fr.numerator)) / Decimal(fr.denominator)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return sign * q


def test_mean_round_ties_go_away_from_zero(spark):
    # 25/8 = 3.125 and 201/200 = 1.005 sit exactly on a half; a double would round 1.005 down.
    pairs = [(25, 8), (201, 200), (7, 2), (10, 3), (0, 5), (1, 1), (11, 3)]
    df = spark.createDataFrame(pairs, "t long, n long")
    got = [r[0] for r in df.select(mean_round("t", "n")).collect()]
    assert got == [_round2(Fraction(t, n)) for t, n in pairs]
    assert got[0] == Decimal("3.13") and got[1] == Decimal("1.01")


def test_mean_round_is_null_without_marks(spark):
    df = spark.createDataFrame([(None, 0)], "t long, n long")
    assert df.select(mean_round("t", "n")).first()[0] is None


def test_diff_round_signed_ties(spark):
    cases = [(1, 2, 101, 200), (101, 200, 1, 2), (25, 8, 3, 1), (3, 1, 25, 8), (4, 3, 4, 3)]
    df = spark.createDataFrame(cases, "a long, b long, c long, d long")
    got = [r[0] for r in df.select(diff_round("a", "b", "c", "d")).collect()]
    assert got == [_round2(Fraction(a, b) - Fraction(c, d)) for a, b, c, d in cases]
    assert got[0] == Decimal("-0.01") and got[1] == Decimal("0.01")


def test_mean_comparisons_are_exact(spark):
    df = spark.createDataFrame([(1, 3, 333333, 1000000), (2, 6, 1, 3)], "a long, b long, c long, d long")
    got = [r[0] for r in df.select(mean_gt("a", "b", "c", "d")).collect()]
    assert got == [True, False]
    means = [r[0] for r in df.select(exact_mean("a", "b")).collect()]
    assert means[0] == means[1]


def _py_trigrams(s):
    if s is None:
        return None
    out = set()
    for w in regex.split(r"[^\p{L}\p{N}]+", s.lower()):
        if w:
            p = "  " + w + " "
            out |= {p[i:i + 3] for i in range(len(p) - 2)}
    return out


def test_trigrams_match_definition(spark):
    # Made-up strings: Latin, Cyrillic, punctuation, digits, blanks, empty and NULL.
    texts = ["Physical Training", "Physcal  Trainng", "Иностранный язык", "a-b", "",
             None, "  ", "X1 x1", "Ёжик", "ab"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(trigrams("s")).collect()]
    for t, g in zip(texts, got):
        want = _py_trigrams(t)
        assert (g is None) == (want is None)
        if g is not None:
            assert set(g) == want and len(g) == len(want)


def test_trigram_similarity_values(spark):
    pairs = [("Physcal Trainng", "Physical Training"), ("", ""), ("abc", ""), ("word", "word")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(trigram_similarity(trigrams("a"), trigrams("b"))).collect()]
    for (a, b), g in zip(pairs, got):
        A, B = _py_trigrams(a), _py_trigrams(b)
        want = 0.0 if not (A | B) else len(A & B) / len(A | B)
        assert abs(g - want) < 1e-12


def test_natural_key_orders_digit_runs_as_numbers(spark):
    names = ["G-10", "G-9", "G-100", "A1B", "A1", "B2", "10", "9x"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.orderBy(natural_key("name")).collect()]

    def key(v):
        return [int(p) if p.isdigit() else p for p in regex.split(r"(\d+)", v)]
    assert got == sorted(names, key=key)


def test_iso_weekday(spark):
    days = [dt.date(2024, 12, 29), dt.date(2024, 12, 30), dt.date(2024, 12, 28)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(iso_weekday("d")).collect()] == [7, 1, 6]


def test_exact_mean_orders_close_fractions(spark):
    df = spark.createDataFrame([(2, 3), (666667, 1000000)], "t long, n long")
    got = [tuple(r) for r in df.orderBy(exact_mean("t", "n").desc()).select("t", "n").collect()]
    assert got == [(666667, 1000000), (2, 3)]
    assert F is not None


def test_number_rows_is_consecutive_across_ranges(spark):
    from markstar.operators.ranking import number_rows
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"),
                                     (F.col("id") % 3).alias("g"))
    rows = number_rows(df, [F.col("g").desc(), F.col("k").asc()], "pos", partitions=7).collect()
    got = sorted((r.pos, r.g, r.k) for r in rows)
    want = sorted(((r.g, r.k) for r in rows), key=lambda t: (-t[0], t[1]))
    assert [p for p, _, _ in got] == list(range(1, 5001))
    assert [(g, k) for _, g, k in got] == want

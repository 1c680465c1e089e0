"""Exact averages of integer grades.

Spark's ``avg`` of an integer is a double and ``round`` of a double can land on the
wrong side of a half (``round(1.005, 2)`` is 1.0).  Every average here is carried as
an exact pair (sum, count) and rounded half away from zero with integer arithmetic:

    round2(p / q) = sign(p) * floor((200 * |p| + q) / (2 * q)) / 100

The floor division is done exactly as ``(a - pmod(a, b)) / b``.  Comparisons between
means cross-multiply, so no rounding enters a ranking or a threshold test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC = "decimal(18,2)"
_WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for integral a >= 0 and b > 0."""
    return (a - F.pmod(a, b)) / b


def ratio_round(p, q) -> Column:
    """p / q rounded half away from zero to 2 decimals, as decimal(18,2).

    p and q are integral columns, q > 0; NULL when q is NULL or 0.
    """
    p, q = _col(p).cast(_WIDE), _col(q).cast(_WIDE)
    k = _floor_div(F.abs(p) * 200 + q, q * 2).cast(_WIDE)
    signed = F.when(p < 0, -k).otherwise(k)
    return F.when(q > 0, (signed / 100).cast(DEC))


def mean_round(total, count) -> Column:
    """Mean of integer grades from (sum, count), rounded half away from zero to 2 places."""
    return ratio_round(total, count)


def diff_round(total1, count1, total2, count2) -> Column:
    """(total1/count1 - total2/count2) rounded half away from zero, computed exactly."""
    t1, c1 = _col(total1).cast(_WIDE), _col(count1).cast(_WIDE)
    t2, c2 = _col(total2).cast(_WIDE), _col(count2).cast(_WIDE)
    return ratio_round(t1 * c2 - t2 * c1, c1 * c2)


def exact_mean(total, count) -> Column:
    """Unrounded mean as decimal(38,18), for ordering by the exact value."""
    return _col(total).cast("decimal(20,0)") / _col(count).cast("decimal(20,0)")


def mean_gt(total1, count1, total2, count2) -> Column:
    """total1/count1 > total2/count2, compared exactly by cross-multiplication."""
    return (_col(total1).cast(_WIDE) * _col(count2).cast(_WIDE)
            > _col(total2).cast(_WIDE) * _col(count1).cast(_WIDE))

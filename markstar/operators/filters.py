"""Typed filter conditions over the mark star, combined with AND.

A condition names a field of the star, an operator and a value.  Text fields match
as literal substrings ignoring case; grade is compared as a number (a decimal
comma is accepted) and dates as strict ``YYYY-MM-DD``.  Conditions become Column
expressions, so Catalyst pushes each one below the joins into the scan it concerns.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import contains_any_case

TEXT_FIELDS = {
    "group": ["group_name"],
    "faculty": ["faculty"],
    "last_name": ["last_name"],
    "first_name": ["first_name"],
    "subject": ["subject"],
    "teacher": ["t_last_name", "t_first_name"],
}
_COMPARE = {"=": lambda c, v: c == v, ">=": lambda c, v: c >= v, "<=": lambda c, v: c <= v}


@dataclass(frozen=True)
class Condition:
    field: str
    op: str
    value: object

    def column(self) -> Column:
        if self.field in TEXT_FIELDS:
            if self.op != "contains":
                raise ValueError(f"text field {self.field!r} supports only 'contains'")
            parts = [F.coalesce(contains_any_case(c, str(self.value)), F.lit(False))
                     for c in TEXT_FIELDS[self.field]]
            out = parts[0]
            for p in parts[1:]:
                out = out | p
            return out
        if self.op not in _COMPARE:
            raise ValueError(f"unknown operator {self.op!r}")
        if self.field == "course":
            return _COMPARE[self.op](F.col("course"), int(self.value))
        if self.field == "grade":
            value = float(str(self.value).replace(",", "."))
            if self.op == "=" and value != int(value):
                return F.lit(False)
            # Grades are whole, so a bound of 4.5 means 5 or 4; the scan can test whole numbers.
            return _COMPARE[self.op](F.col("grade"), math.ceil(value) if self.op == ">=" else math.floor(value))
        if self.field == "date":
            if not isinstance(self.value, dt.date) and not re.fullmatch(r"\d{4}-\d{2}-\d{2}", str(self.value)):
                raise ValueError(f"date {self.value!r} is not YYYY-MM-DD")
            day = self.value if isinstance(self.value, dt.date) else dt.date.fromisoformat(self.value)
            return _COMPARE[self.op](F.col("on_date"), F.lit(day))
        raise ValueError(f"unknown field {self.field!r}")


MARK_FIELDS = {"grade", "date"}


def mark_condition(conditions: list[Condition]) -> Column | None:
    """The conditions that test only the mark's own columns, ANDed (None if there are none).

    They can be applied to the fact before it is de-duplicated and joined.
    """
    out = None
    for c in conditions:
        if c.field in MARK_FIELDS:
            out = c.column() if out is None else out & c.column()
    return out


def apply_conditions(star: DataFrame, conditions: list[Condition]) -> DataFrame:
    """Rows of the star meeting every condition; an unknown (NULL) test fails."""
    out = star
    for c in conditions:
        out = out.filter(c.column())
    return out

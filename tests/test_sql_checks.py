"""Every job with a check SQL constant beside it equals that SQL run in DuckDB.

The jobs run on the smallest tables and on the tables with nulls, repeated rows and
repeated keys.  Columns are compared as the SQL names them (a run-time column such
as archived_at is left out of the SQL).
"""

from __future__ import annotations

import importlib
import inspect
import os

import pytest

from .helpers import duck, rows_of, sql_rows

MODULES = ["markstar.plans.breakdowns", "markstar.plans.rankings", "markstar.plans.comparisons",
           "markstar.plans.grids", "markstar.plans.views", "markstar.plans.maintenance",
           "markstar.plans.archive", "markstar.plans.quality", "markstar.plans.stats",
           "markstar.plans.loading", "markstar.plans.dimensions", "markstar.plans.history", "markstar.plans.duplicates",
           "markstar.plans.panel", "markstar.plans.constraints", "markstar.streaming.jobs",
           "markstar.streaming.running_totals"]


def _checked_jobs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr, value in inspect.getmembers(mod):
            if attr.endswith("_SQL") and isinstance(value, str):
                fn = getattr(mod, attr[:-4].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, value, id=attr[:-4].lower()))
    return out


JOBS = _checked_jobs()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", JOBS)
def test_job_equals_check_sql(spark, data_dir, folder, fn, sql):
    root = os.path.join(data_dir, folder)
    cols, want = sql_rows(duck(root), sql)
    got = rows_of(fn(spark, root), cols)
    assert got == want


def test_every_check_sql_found():
    assert len(JOBS) >= 88

"""Merging the parts of a long-running stream: few parts, the same rows, safe readers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from markstar.operators.aggregate import regroup
from markstar.sources import store
from markstar.sources.store import AppendTable, batch_part


def _add(spark, table: AppendTable, batch: int) -> None:
    """What a stream's sink does for one batch: key ``batch % 5`` gets one more."""
    table.merge_before(batch, lambda parts: regroup(parts, ["k"]))
    rows = spark.range(1).select(F.lit(batch % 5).alias("k"), F.lit(batch).cast("long").alias("total"), F.lit(1).cast("long").alias("n"))
    table.append(rows, batch_part(batch))


def _sums(table: AppendTable) -> dict[int, tuple[int, int]]:
    return {r.k: (r.total, r.n) for r in regroup(table.read(), ["k"]).collect()}


def test_parts_stay_few_and_sums_unchanged(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(store, "FAN_IN", 3)
    table = AppendTable(spark, os.path.join(scratch_dir, "totals"))
    early = None
    for batch in range(30):
        _add(spark, table, batch)
        if batch == 4:
            early = table.read()  # planned before the parts it reads are replaced
        if batch in (9, 27):
            _add(spark, table, batch)  # a batch that ran again after a stop
    assert table.parts() == ["b000000000-000000026", "b000000027", "b000000028", "b000000029"]
    assert _sums(table) == {k: (sum(range(k, 30, 5)), 6) for k in range(5)}
    assert early.agg(F.sum("n")).first()[0] == 5


def test_a_merge_that_stopped_is_not_read(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(store, "FAN_IN", 3)
    table = AppendTable(spark, os.path.join(scratch_dir, "totals"))
    for batch in range(3):
        _add(spark, table, batch)
    want = _sums(table)
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(table.part_path(batch_part(0, 2)))
    assert _sums(table) == want
    _add(spark, table, 3)
    assert table.parts() == ["b000000000-000000002", "b000000003"]

"""Tables the jobs write, kept as folders on shared storage.

Without a table format that supports row-level changes, a changed table is written
as a complete new version and never modified in place:

* ``VersionedTable``: ``{path}/v=000001/``, ``v=000002/`` ... ; a version counts once
  its ``_SUCCESS`` marker exists, and readers take the highest one.  Until the first
  write it reads as its seed (for example the raw input table).
* ``AppendTable``: the seed plus parts ``{path}/batch=<id>/``.  A part is written
  once per batch id; re-running a batch rewrites only that part, so appends are
  idempotent.  Numbered parts can be merged: a part named after a range of numbers takes
  the place of all parts in that range as soon as it is complete.

Paths go through Hadoop's FileSystem API, so the same code works on local disks,
HDFS or object stores.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import warehouse_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern of files or folders, in one listing."""
    fs, p = _fs(spark, pattern)
    return [found.getPath().toString() for found in fs.globStatus(p) or []]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file, such as a marker."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the warehouse, never reused."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(warehouse_dir(spark), "markstar_runs", f"{job}-{stamp}-{uuid.uuid4().hex[:8]}")


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None):
        self.spark, self.path, self.seed = spark, path, seed

    def versions(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.path):
            m = re.fullmatch(r"v=(\d+)", name)
            if m and exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def version_path(self, v: int) -> str:
        return f"{self.path}/v={v:06d}"

    def read(self, before: int | None = None) -> DataFrame | None:
        """The latest committed version (or the latest below ``before``), else the seed."""
        vs = [v for v in self.versions() if before is None or v < before]
        if vs:
            return self.spark.read.parquet(self.version_path(vs[-1]))
        return self.seed

    def write(self, df: DataFrame, version: int | None = None) -> str:
        """Write ``df`` as a new version (or as the given version, replacing a failed try)."""
        if version is None:
            vs = self.versions()
            version = (vs[-1] + 1) if vs else 1
        path = self.version_path(version)
        df.write.mode("overwrite").parquet(path)
        return path


#: Parts that are merged into one at a time.
FAN_IN = 16


def batch_part(first: int, last: int | None = None) -> str:
    """Name of the part of one numbered batch, or of the merged part of a range of them."""
    return f"b{first:09d}" + ("" if last is None else f"-{last:09d}")


class AppendTable:
    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None):
        self.spark, self.path, self.seed = spark, path, seed

    def part_path(self, batch: str) -> str:
        return f"{self.path}/batch={batch}"

    def parts(self) -> list[str]:
        """Complete parts that hold the table now: none that a merged part replaces."""
        done = [n.split("=", 1)[1] for n in list_dirs(self.spark, self.path)
                if n.startswith("batch=") and exists(self.spark, f"{self.path}/{n}/_SUCCESS")]
        current, ranges = [], []
        for part in done:
            numbers = re.fullmatch(r"b(\d{9})(?:-(\d{9}))?", part)
            if numbers:
                first, last = int(numbers[1]), int(numbers[2] or numbers[1])
                ranges.append((first, -last, part))
            else:
                current.append(part)
        reach = -1
        for first, last, part in sorted(ranges):
            if -last > reach:
                current.append(part)
                reach = -last
        return sorted(current)

    def has_part(self, batch: str) -> bool:
        return exists(self.spark, f"{self.part_path(batch)}/_SUCCESS")

    def _rows(self, parts: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[self.part_path(part) for part in parts])

    def read(self, exclude: str | None = None) -> DataFrame | None:
        """Seed plus every current part (optionally without one part)."""
        parts = [part for part in self.parts() if part != exclude]
        if not parts:
            return self.seed
        if self.seed is None:
            return self._rows(parts)
        return self.seed.unionByName(self._rows(parts).select(*self.seed.columns))

    def merge_before(self, batch: int, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Merge full runs of parts that end right before the numbered ``batch``.

        16 parts become one, 16 such parts one again and so on, so a table of n batches has
        about 16 parts for each digit of n in base 16, and a row is rewritten once per digit.
        ``combine`` turns the rows of several parts into those of one.  Only batches before
        ``batch`` are merged: a stream finishes them before it starts ``batch``, and never
        writes them again.  A stop during a merge leaves an incomplete part that nobody reads
        and the rerun replaces.  Replaced parts stay, because a reader that started earlier
        may still need them; they can be removed once no such reader is left.
        """
        span = FAN_IN
        while batch > 0 and batch % span == 0:
            name, low = batch_part(batch - span, batch - 1), batch_part(batch - span)
            if not self.has_part(name):
                inside = [part for part in self.parts() if low <= part < batch_part(batch)]
                if inside:
                    combine(self._rows(inside)).coalesce(1 if span == FAN_IN else FAN_IN).write.mode("overwrite").parquet(self.part_path(name))
            span *= FAN_IN

    def append(self, df: DataFrame, batch: str) -> str:
        """Write one part; ``batch`` must start with a letter (it is read back as text)."""
        if not batch[:1].isalpha():
            raise ValueError("batch ids start with a letter")
        path = self.part_path(batch)
        df.write.mode("overwrite").parquet(path)
        return path


def write_report(spark: SparkSession, out: str, job: str, counts: dict[str, DataFrame]) -> DataFrame:
    """Write the job's counts to ``{out}/_report`` as (job, metric, value) rows and return
    them; each metric is the row count of a DataFrame, computed in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("value"))
               .select(F.lit(job).alias("job"), F.lit(metric).alias("metric"), "value")
             for metric, df in counts.items()]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    path = f"{out}/_report"
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

"""A table of dated rows, divided by month, that grows by parts and is rewritten month by month.

Parts lie in ``{path}/part=a000001/month_start=2024-09-01/`` and so on, numbered in the order
they were written.  A part ``a...`` adds rows.  A part ``r...`` replaces what earlier parts
hold for some months; ``{path}/_months/r...`` lists these months, because none of their rows
may be left.  A part counts once its ``_SUCCESS`` marker exists, so a job that stops leaves
the table as it was, and its rerun takes the same number.

One job writes at a time; readers may come at any moment.  Replaced files stay for readers
that started earlier and can be removed once no such reader is left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from .store import list_matching, read_text, write_marker

MONTH = "month_start"
#: How Spark names the folder of rows without a value.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


class MonthlyTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType, date: str = "on_date"):
        self.spark, self.path, self.schema, self.date = spark, path, schema, date

    def _parts(self) -> dict[str, list[str]]:
        """Complete parts, oldest first, with the months that they hold."""
        held: dict[str, list[str]] = {}
        for path in list_matching(self.spark, f"{self.path}/part=*/{{{MONTH}=*,_SUCCESS}}"):
            folder, name = path.rsplit("/", 2)[1:]
            held.setdefault(folder.split("=", 1)[1], []).append(name)
        done = [part for part in held if "_SUCCESS" in held[part]]
        return {part: [name.split("=", 1)[1] for name in held[part] if name != "_SUCCESS"]
                for part in sorted(done, key=lambda part: int(part[1:]))}

    def _current(self, parts: dict[str, list[str]]) -> dict[str, list[str]]:
        """For each of ``parts`` its months that no later part replaces."""
        replaced, current = set(), {}
        for part in reversed(parts):
            current[part] = [month for month in parts[part] if month not in replaced]
            if part.startswith("r"):
                replaced |= set(read_text(self.spark, f"{self.path}/_months/{part}").split())
        return current

    def months(self) -> list[dt.date | None]:
        """Months that have rows; None stands for rows without a date."""
        found = {month for months in self._current(self._parts()).values() for month in months}
        return [None if month == NO_DATE else dt.date.fromisoformat(month) for month in sorted(found)]

    def read(self) -> DataFrame:
        """All rows, with their ``month_start``; a condition on it skips the files of other months."""
        parts, folders = self._parts(), []
        for part, months in self._current(parts).items():
            whole = f"{self.path}/part={part}"
            folders += [whole] if months and months == parts[part] else [f"{whole}/{MONTH}={month}" for month in months]
        schema = StructType([*self.schema.fields, StructField(MONTH, DateType())])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).drop("part")

    def _write(self, rows: DataFrame, kind: str, months: list[dt.date | None]) -> None:
        number = max([int(part[1:]) for part in self._parts()], default=0) + 1
        name = f"{kind}{number:06d}"
        if kind == "r":
            write_marker(self.spark, f"{self.path}/_months/{name}",
                         "\n".join(NO_DATE if month is None else month.isoformat() for month in months))
        rows.select(*self.schema.names, F.trunc(self.date, "month").alias(MONTH)).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").partitionBy(MONTH).parquet(f"{self.path}/part={name}")

    def append(self, rows: DataFrame) -> None:
        """Add rows of any months."""
        self._write(rows, "a", [])

    def replace(self, months: list[dt.date | None], rows: DataFrame) -> None:
        """Put ``rows`` in the place of all rows of ``months``; other months aren't touched."""
        self._write(rows, "r", months)

    def layout(self) -> DataFrame:
        """Per month: rows, data files and their bytes.  Reads no column, only file footers."""
        files = self.read().select(MONTH, "_metadata.file_path", "_metadata.file_size").groupBy(MONTH, "file_path").agg(
            F.count(F.lit(1)).alias("n"), F.max("file_size").alias("bytes"))
        return files.groupBy(MONTH).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))


def in_months(months: list[dt.date | None]) -> Column:
    """Condition on ``month_start``: one of ``months``, where None stands for no date."""
    dated = F.col(MONTH).isin([month for month in months if month is not None])
    return F.coalesce(dated, F.lit(None in months))

"""CSV export of tables: header first, UTF-8, a chosen separator, RFC 4180 quoting.

NULL is written as an empty field and an empty string as ``""``; quotes inside values
are doubled; timestamps keep their microseconds, so reading a folder back with the
table's schema gives the table's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # Names may start or end with blanks; keep them as stored.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


#: Most rows in one file.  Values may hold line breaks, so a file can't be divided among readers.
FILE_ROWS = 500_000


def write_csv(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write one folder of CSV parts, replacing what the folder held."""
    df.write.mode("overwrite").options(sep=sep, maxRecordsPerFile=FILE_ROWS, **CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ";") -> DataFrame:
    """Read a folder written by ``write_csv`` with the given schema."""
    return spark.read.schema(schema).options(sep=sep, multiLine="true", **CSV_OPTIONS).csv(path)

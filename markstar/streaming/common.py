"""Streaming sources and idempotent sinks.

Sources are file streams over a table's Parquet files, read in arrival (file) order.
Sinks are ``foreachBatch`` functions that write each micro-batch's result as a part named
by the batch id: re-running a batch after a failure rewrites the same part, so the target
table never doubles a row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..sources.mart import table_path
from ..sources.schemas import SCHEMAS
from ..session import work_dir
from ..sources.store import is_dir


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a raw table's files with its declared schema, oldest files first."""
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    # A table stored as one file: stream its folder, filtered to that file name.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def stream_checkpoint(spark: SparkSession, out: str) -> str:
    """Checkpoint folder of the stream writing to ``out``: under the session's
    ``spark.checkpoint.dir``, named after ``out`` so a restart resumes from it."""
    return work_dir(spark, "streams", out)


def run_until_caught_up(query_builder, checkpoint: str) -> StreamingQuery:
    """Start with an available-now trigger (process everything present, then stop)."""
    q = (query_builder.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q

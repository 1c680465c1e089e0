"""Corpus cleaning as a chain of stages, from raw documents to packed training sequences.

Each stage is a function of (spark, docs, root).  All but the last return the columns of
``documents``; its result is written as Parquet and read again as the input of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markstar.llm.contamination import keep_uncontaminated
from markstar.llm.line_templates import keep_own_lines
from markstar.llm.near_copies import keep_one_of_each_group
from markstar.llm.packing import pack_documents
from markstar.llm.quality import keep_good_documents
from markstar.llm.tables import read, stage


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents packed into sequences of 1024 tokens, with their ids."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", keep_own_lines),
    ("near copies", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = read(spark, root, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, root), name.replace(" ", "-"))
    return docs

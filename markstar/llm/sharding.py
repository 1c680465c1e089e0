"""Spread documents over shards so that bytes, words and rows are balanced together.

Documents with equal texts form a group.  Groups above a fixed share of the corpus are
placed one by one; all smaller ones fall into a fixed number of bundles by a hash of the
text.  Only these sums reach the driver, at most a few thousand whatever the corpus size.
Each is placed, largest first, on the shard where the dot product of its size vector
with the shard's free capacity is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import number_within, read, stage, words_of

#: Bundles of small groups, and the share of one shard above which a group is placed alone.
BUNDLES = 4096
ALONE = 1 / 64
SIZES = ["n_bytes", "n_words", "n_rows"]


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every unit.  ``sizes`` has one row a unit and one column a dimension."""
    total = np.maximum(sizes.sum(axis=0), 1)
    need = sizes * shards / total  # 1 fills a shard in that dimension
    free = np.ones((shards, sizes.shape[1]))
    chosen = np.zeros(len(sizes), int)
    for unit in np.argsort(-need.max(axis=1), kind="stable"):
        chosen[unit] = np.argmax(free @ need[unit])
        free[chosen[unit]] -= need[unit]
    return chosen


def shard_documents(docs: DataFrame, shards: int = 16, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, size, text_crc32, shard, slot.

    ``size`` is the UTF-8 length plus one end byte; a null text counts as empty.  Slots
    number the rows of a shard from 0 without a gap.  Equal texts share a shard, unless
    their group alone is larger than a shard: then it is split by a hash of the key.
    Repeated rows keep their own slots.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stage(docs.select(
        F.col(key), (F.octet_length(body) + 1).cast("long").alias("size"), F.size(words_of(body)).alias("_words"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("_hash")), "shard-sizes")
    sums = [F.sum("size").alias("n_bytes"), F.sum("_words").alias("n_words"), F.count(F.lit(1)).alias("n_rows")]
    total = rows.agg(*sums).first()
    groups = rows.groupBy("_hash", "text_crc32").agg(*sums)
    # Share of one shard that a group fills, in its largest dimension.
    fill = F.greatest(*[F.col(c) * F.lit(shards / max(total[c] or 0, 1)) for c in SIZES])
    alone = groups.withColumn("_fill", fill).filter(F.col("_fill") > ALONE).select(
        F.col("_hash").alias("_h"), F.col("text_crc32").alias("_c"),
        F.when(F.col("_fill") > 1, F.ceil(F.col("_fill") * 8)).otherwise(1).alias("_pieces"))
    # At most shards / ALONE groups in each of the three dimensions.
    joined = rows.join(F.broadcast(alone), (F.col("_hash") == F.col("_h")) & (F.col("text_crc32") == F.col("_c")), "left")
    piece = F.pmod(F.xxhash64(key, F.lit("piece")), F.col("_pieces"))
    units = joined.withColumn("_unit", F.when(F.col("_pieces").isNull(), F.pmod("_hash", F.lit(BUNDLES)).cast("string"))
                              .otherwise(F.concat_ws("/", "_hash", "text_crc32", piece)))
    found = units.groupBy("_unit").agg(*sums).orderBy("_unit").collect()
    chosen = place(np.array([[row[c] for c in SIZES] for row in found], float).reshape(-1, 3), shards)
    next_slot, placed = [0] * shards, []
    for row, shard in zip(found, chosen.tolist()):
        placed.append((row["_unit"], shard, next_slot[shard]))
        next_slot[shard] += row["n_rows"]
    where = spark.createDataFrame(placed, "_of string, shard int, _from long")
    numbered = number_within(units.select(key, "size", "text_crc32", "_unit"), "_unit", [key, "size", "text_crc32"], "_at", 8)
    return numbered.join(F.broadcast(where), F.col("_unit") == F.col("_of")).select(
        key, "size", "text_crc32", "shard", (F.col("_from") + F.col("_at")).alias("slot"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards of ``documents`` with near equal bytes, words and rows."""
    sharded = shard_documents(read(spark, root, "documents").select("doc_id", "text"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))

"""Token ids in binary files: frequency ranks in byte-aligned codes of variable length.

A file holds one block, in which frequent ids get short codes:

* magic ``IDS2``; then as unsigned 32-bit numbers: documents n, ids m, distinct ids k,
  data bytes b, documents without a key z (they come first, and their keys are stored as 0);
* n document keys (signed 64 bits), n id counts (unsigned 32 bits);
* k ids, most frequent first: the rank of an id is its place here;
* m / 4 control bytes: two bits for each rank, its length in bytes minus one;
* b data bytes: the ranks, little-endian, without their leading zero bytes.

Control bytes stand apart from the data, so a reader looks all lengths up in one table
and gathers all ranks at once.  Spark's own writer puts the files in place, which makes
them whole after lost executors and works on any storage; it ends each with a line feed.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import warehouse_dir
from .tables import broadcast_if_small, read, stage
from .token_ids import encoder, vocabulary
from .words import slices

#: Id that ends a document.
END = 2
#: Bytes of text that go into one file, on average.
FILE_BYTES = 24 << 20


#: Length of each of the four ranks that a control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1


def encode_block(keys: np.ndarray, counts: np.ndarray, ids: np.ndarray, keyless: int = 0) -> bytes:
    """One block of documents: their keys, id counts, and all ids in a row; the first ``keyless`` have no key."""
    times = np.bincount(ids)
    used = np.flatnonzero(times)
    used = used[np.argsort(-times[used], kind="stable")]
    rank_of = np.zeros(len(times), np.uint32)
    rank_of[used] = np.arange(len(used), dtype=np.uint32)
    ranks = rank_of[ids]
    lengths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[: len(ids)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    head = np.array([len(keys), len(ids), len(used), len(data), keyless], "<u4")
    return b"".join([b"IDS2", head.tobytes(), keys.astype("<i8").tobytes(), counts.astype("<u4").tobytes(),
                     used.astype("<u4").tobytes(), control.tobytes(), data.tobytes()])


def decode_block(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Keys, id counts and ids of a block, and how many documents at its start have no key."""
    if block[:4] != b"IDS2":
        raise ValueError("not a token file")
    documents, total, distinct, size, keyless = np.frombuffer(block, "<u4", 5, 4).tolist()
    keys = np.frombuffer(block, "<i8", documents, 24)
    counts = np.frombuffer(block, "<u4", documents, at := 24 + 8 * documents)
    used = np.frombuffer(block, "<u4", distinct, at := at + 4 * documents)
    control = np.frombuffer(block, np.uint8, -(-total // 4), at := at + 4 * distinct)
    data = np.frombuffer(block, np.uint8, size, at + len(control))
    lengths = LENGTHS[control].reshape(-1)[:total]
    begin = np.cumsum(lengths) - lengths
    padded = np.append(data, np.zeros(4, np.uint8)).astype(np.uint32)
    ranks = padded[begin]
    for k in (1, 2, 3):
        more = np.flatnonzero(lengths > k)
        ranks[more] |= padded[begin[more] + k] << np.uint32(8 * k)
    return keys, counts, used[ranks], keyless


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write the ids of (doc_id, text) to files under ``path``, in ascending doc_id order.

    A null text counts as empty; each document ends with the end id.  Documents without a
    key come first and read back without one.  Repeated rows are written as often as they
    occur.  Rows of one key may fill several files, so that no file or task holds them all.
    """
    spark = docs.sparkSession
    vocabulary_text = spark.sparkContext.broadcast(tokenizer or vocabulary())
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, keys, parts = None, [], []
        for batch in slices(batches):
            encode = encode or encoder(vocabulary_text.value)
            keys += batch.column("doc_id").to_pylist()
            parts += [encode(text or "") + END.to_bytes(4, "little") for text in batch.column("text").to_pylist()]
        if keys:
            counts = np.array([len(x) // 4 for x in parts], np.int64)
            known = np.array([key or 0 for key in keys], np.int64)
            block = encode_block(known, counts, np.frombuffer(b"".join(parts), "<u4"), keys.count(None))
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

    ordered = docs.repartitionByRange(max(1, -(-size // FILE_BYTES)), "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    blocks = ordered.mapInArrow(run, "block binary")
    blocks.select(F.col("block").cast("string")).write.option("compression", "none").text(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document of the files: doc_id, start, n_tokens, ids_crc32 and its ids.

    ``start`` counts the ids of all documents before it.
    """
    fields = "_file string, _first long, doc_id long, _start long, n_tokens long, ids_crc32 long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                if not content.as_py():
                    continue
                keys, counts, ids, keyless = decode_block(content.as_py())
                missing = np.arange(len(keys)) < keyless
                ends = np.cumsum(counts, dtype=np.int64)
                starts, raw = ends - counts, ids.astype("<u4").tobytes()
                for low in range(0, len(keys), 2000):
                    rows = slice(low, low + 2000)
                    bounds = list(zip(starts[rows].tolist(), ends[rows].tolist()))
                    arrays = [pa.array([name.as_py()] * len(bounds)), pa.array([None if keyless else int(keys[0])] * len(bounds), pa.int64()),
                              pa.array(keys[rows], mask=missing[rows]), pa.array(starts[rows]), pa.array(counts[rows].astype(np.int64)),
                              pa.array([zlib.crc32(raw[4 * a: 4 * b]) for a, b in bounds], pa.int64())]
                    if with_ids:
                        arrays.append(pa.array([ids[a:b].astype(np.int32) for a, b in bounds], pa.list_(pa.int32())))
                    names = ["_file", "_first", "doc_id", "_start", "n_tokens", "ids_crc32", "ids"]
                    yield pa.RecordBatch.from_arrays(arrays, names[: len(arrays)])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    rows = files.mapInArrow(run, fields + ", ids array<int>" * with_ids)
    totals = stage(files_before(rows.groupBy("_file", "_first").agg(F.sum("n_tokens").alias("_ids"))), "file-starts")
    return rows.join(broadcast_if_small(totals), "_file").select(
        "doc_id", (F.col("_before") + F.col("_start")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)


def files_before(files: DataFrame) -> DataFrame:
    """Ids in all files before each one, in the order of their first keys."""
    before = Window.orderBy("_first", "_file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("_file", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_before"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of ``documents`` to files and return what the files hold per document."""
    path = os.path.join(warehouse_dir(spark), "markstar_runs", f"token_files-{uuid.uuid4().hex}")
    write_tokens(read(spark, root, "documents"), path)
    return read_tokens(spark, path, with_ids=False)

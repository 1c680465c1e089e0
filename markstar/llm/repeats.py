"""Remove passages that an earlier document already has.

A passage repeats if a run of 13 words, a window, also occurs in a document with a
smaller key.  Windows are grouped by hash, so that no machine holds them all:

* Each window has one anchor, the least hash among the five-word runs in it, so equal
  windows have equal anchors wherever they lie.  Windows in a row with the same anchor
  travel as one record.
* If an anchor is very frequent, its windows are split further, by all their 13 words.
* Each group is read in order of its anchor and then of the document.  Of equal windows the
  first one met is thus the earliest, and only the distinct windows of one anchor are
  ever held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import broadcast_if_small, read, stage
from .words import Words, between_spaces, mix, slices

WINDOW = 13
ANCHOR = 5
#: An anchor with more than this share of all windows is split by whole windows.
FREQUENT = 1e-4
#: Bytes of a window's hash that travel; they only tell windows with the same anchor apart.
BYTES = 6


def _windows(column: pa.Array, window: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of some texts; hash, anchor and first word of each of their windows."""
    words = Words(column, between_spaces())
    value, at = words.runs(window)
    if not len(at):
        return words, value, value, at
    length = min(ANCHOR, window)
    hashes = mix(words.hash)
    least = np.zeros(len(hashes) - length + 1, np.uint64)
    for k in range(length):
        least = least * np.uint64(0xD6E8FEB86659FD93) + hashes[k: k + len(least)]
    least = mix(least)
    left, width = window - length + 1, 1
    while width < left:  # least of the runs that begin in a stretch, doubling the stretch
        step = min(width, left - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return words, value, least[at], at


def _frequent(docs: DataFrame, window: int) -> np.ndarray:
    """Frequent anchors, sorted: all with over twice the share FREQUENT of all windows, and some below.

    Slices and tasks each leave out what is rare in them.  That costs an anchor less than its
    share, so a frequent one is always listed, and no list has more than 2 / FREQUENT anchors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, counts, total = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        for batch in slices(batches):
            new = _windows(batch.column("text"), window)[2]
            total += len(new)
            value, count = np.unique(new, return_counts=True)
            often = count > FREQUENT * len(new)
            anchors, place = np.unique(np.concatenate([anchors, value[often]]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, count[often]]), len(anchors))
        often = counts > 0.5 * FREQUENT * total
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors[often].view(np.int64)), pa.array(counts[often].astype(np.int64)),
             pa.array(np.full(int(often.sum()), 0))], ["anchor", "n", "windows"])
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([0]), pa.array([total])],
                                         ["anchor", "n", "windows"])

    found = stage(docs.select("text").mapInArrow(run, "anchor long, n long, windows long"), "anchors")
    total = found.agg(F.sum("windows")).first()[0] or 0
    often = found.groupBy("anchor").agg(F.sum("n").alias("n")).filter(
        F.col("anchor").isNotNull() & (F.col("n") > 0.5 * FREQUENT * total) & (F.col("n") > 1000))
    return np.sort(np.array([row["anchor"] for row in often.collect()], np.int64).view(np.uint64))


def _records(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows with the same anchor: (prefix, doc_id, first, windows)."""
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(docs, window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, value, prefix, at = _windows(batch.column("text"), window)
            if not len(at):
                continue
            split = np.isin(prefix, frequent.value)
            prefix = np.where(split, mix(value), prefix)
            row = words.row[at]
            new = np.ones(len(at), bool)
            new[1:] = (prefix[1:] != prefix[:-1]) | (row[1:] != row[:-1])
            begin = np.flatnonzero(new)
            body = np.ascontiguousarray(value.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :BYTES])
            ends = np.append(begin, len(at)).astype(np.int32) * BYTES
            packed = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(ends), pa.py_buffer(body)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefix[begin].view(np.int64)), batch.column("doc_id").take(pa.array(row[begin])),
                 pa.array((at[begin] - words.first[row[begin]]).astype(np.int32)), packed],
                ["prefix", "doc_id", "first", "windows"])

    return docs.mapInArrow(run, "prefix long, doc_id long, first int, windows binary")


class _Part:
    """Finds repeated windows in records sorted by prefix and document."""

    def __init__(self) -> None:
        self.prefix = None  # of the last record so far, with its distinct windows and their first documents
        self.seen, self.first = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __call__(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        prefix = batch.column("prefix").to_numpy()
        doc = batch.column("doc_id").to_numpy()
        first = batch.column("first").to_numpy().astype(np.int64)
        column = batch.column("windows")
        ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset: column.offset + len(column) + 1]
        number = np.diff(ends) // BYTES
        raw = np.frombuffer(column.buffers()[2], np.uint8)[ends[0]: ends[-1]].reshape(-1, BYTES)
        begin = np.cumsum(number) - number
        # A record alone with its prefix repeats nothing; the last one may go on in the next batch.
        same = prefix[1:] == prefix[:-1]
        together = np.zeros(len(prefix), bool)
        together[1:] |= same
        together[:-1] |= same
        together |= (prefix == prefix[-1]) | (prefix == (self.prefix if self.prefix is not None else prefix[-1]))
        pick = np.flatnonzero(together)
        record = np.repeat(pick, number[pick])
        place = np.arange(len(record)) - np.repeat(np.cumsum(number[pick]) - number[pick], number[pick])
        body = np.zeros((len(record), 8), np.uint8)
        body[:, :BYTES] = raw[begin[record] + place]
        value = mix(mix(prefix[record].view(np.uint64)) + body.view("<u8").reshape(-1))
        carried = self.seen if self.prefix == prefix[0] else self.seen[:0]
        every = np.concatenate([carried, value])
        docs = np.concatenate([self.first[: len(carried)], doc[record]])
        distinct, earliest, which = np.unique(every, return_index=True, return_inverse=True)
        later = docs[len(carried):] > docs[earliest][which[len(carried):]]
        last = np.concatenate([np.full(len(carried), prefix[0]), prefix[record]])[earliest] == prefix[-1]
        self.prefix, self.seen, self.first = prefix[-1], distinct[last], docs[earliest][last]
        # Neighbouring windows of a record make one span.
        record, at = record[later], first[record[later]] + place[later]
        new = np.ones(len(at), bool)
        new[1:] = (record[1:] != record[:-1]) | (at[1:] != at[:-1] + 1)
        opens = np.flatnonzero(new)
        closes = np.append(opens[1:], len(at))[: len(opens)] - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[record[opens]]), pa.array(at[opens].astype(np.int32)), pa.array(at[closes].astype(np.int32))],
            ["doc_id", "from", "last"])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = _Part()
    for batch in batches:
        if batch.num_rows:
            yield part(batch)


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document with repeats: doc_id and spans of its repeated words, as an array of (from, to)."""
    records = _records(docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL"), window)
    sorted_parts = records.repartition("prefix").sortWithinPartitions("prefix", "doc_id")
    found = sorted_parts.mapInArrow(_find, "doc_id long, from int, last int")
    span = F.struct("from", (F.col("last") + window).alias("to"))
    # At most one span for each word of a document.
    spans = found.groupBy("doc_id").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    return spans.withColumn("spans", F.aggregate("spans", F.array().cast("array<struct<from:int,to:int>>"), _join_spans))


def _join_spans(done: Column, span: Column) -> Column:
    """Append a span to sorted ones, or extend the last of them if they touch."""
    last = F.try_element_at(done, F.lit(-1))
    longer = F.struct(last["from"].alias("from"), F.greatest(last["to"], span["to"]).alias("to"))
    return F.when(span["from"] <= last["to"],
                  F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text) with repeated passages removed, plus n_words and n_removed.

    Words are separated by ASCII white space and joined by single spaces in the result.
    Every word goes that lies in a window which also starts in a document with a smaller
    doc_id; repeats inside one document stay.  A null text becomes an empty one.  Rows
    without a doc_id lose nothing and take nothing from others; rows that share a doc_id
    count as one document.
    """
    spans = stage(repeated_spans(docs, window).withColumnRenamed("doc_id", "_id"), "repeats")
    joined = docs.select("doc_id", "text").join(
        broadcast_if_small(spans), F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, words, removed = [], [], []
            for text, cuts in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                found = (text or "").encode().split()
                kept, at = [], 0
                for cut in cuts or ():
                    kept += found[at: cut["from"]]
                    at = cut["to"]
                kept += found[at:]
                texts.append(b" ".join(kept).decode())
                words.append(len(found))
                removed.append(len(found) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"])

    return joined.mapInArrow(run, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents``: words, removed words, and a hash of the words kept."""
    return remove_repeats(read(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))

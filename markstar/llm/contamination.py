"""Find benchmark items in documents: exact containment of word windows.

Every run of ten consecutive words of an item is a window.  A document can hold a window
only if it holds the window's rarest word, so that word is the necessary prefix of a set
join ordered by rarity.  Each occurrence of such a word fixes where the window would
start; starts outside the document are cut, the rest is verified word by word.

The benchmark is handled in blocks of bounded size, each broadcast on its own; documents
are read in place and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, stage
from .words import Words, letters_and_digits, slices

WINDOW = 10
#: Bytes of item text in one block, on average.
BLOCK_BYTES = 16 << 20


def _hashes(column: pa.Array) -> Words:
    return Words(column, letters_and_digits(), lower=True)


class Windows:
    """The windows of some items, found by their rarest words."""

    def __init__(self, items: list[str], texts: pa.Array):
        words = _hashes(texts)
        self.items = items
        found = [(WINDOW, *words.runs(WINDOW))]
        for length in range(1, WINDOW):  # an item with fewer words is one window
            value, at = words.runs(length)
            whole = words.count[words.row[at]] == length
            found.append((length, value[whole], at[whole]))
        self.length = np.concatenate([np.full(len(at), length) for length, _, at in found]).astype(np.int64)
        self.value = np.concatenate([value for _, value, _ in found])
        at = np.concatenate([at for _, _, at in found]).astype(np.int64)
        self.item = words.row[at]
        steps = np.minimum(np.arange(WINDOW), self.length[:, None] - 1)
        self.words = words.hash[at[:, None] + steps] if len(at) else np.zeros((0, WINDOW), np.uint64)
        self.vocabulary = np.unique(self.words)

    def order(self, counts: np.ndarray) -> Windows:
        """Choose each window's rarest word by its count in the corpus, and sort by that word."""
        rarity = counts[np.searchsorted(self.vocabulary, self.words)] if len(self.words) else np.zeros((0, WINDOW))
        self.offset = np.argmin(rarity, axis=1)
        prefix = self.words[np.arange(len(self.words)), self.offset]
        order = np.argsort(prefix, kind="stable")
        for name in ("length", "value", "item", "offset", "words"):
            setattr(self, name, getattr(self, name)[order])
        self.prefix, self.first, self.number = np.unique(prefix[order], return_index=True, return_counts=True)
        return self

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(index of the first word, window) of every occurrence in a batch of texts."""
        known, at = _lookup(self.prefix, words.hash)
        window = _ranges(self.first[known], self.number[known])
        at = np.repeat(at, self.number[known])
        start, end = at - self.offset[window], at - self.offset[window] + self.length[window]
        row = words.row[at]
        fits = (start >= words.first[row]) & (end <= words.first[row] + words.count[row])
        start, window = start[fits], window[fits]
        for k in range(WINDOW):
            step = np.minimum(k, self.length[window] - 1)
            same = words.hash[start + step] == self.words[window, k]
            start, window = start[same], window[same]
        return start, window


def _lookup(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted ``keys`` of those ``values`` that it has, and their indices."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    likely = np.zeros(1 << 18, bool)
    likely[keys & np.uint64(len(likely) - 1)] = True
    at = np.flatnonzero(likely[values & np.uint64(len(likely) - 1)])
    place = np.minimum(np.searchsorted(keys, values[at]), len(keys) - 1)
    same = keys[place] == values[at]
    return place[same], at[same]


def _ranges(first: np.ndarray, number: np.ndarray) -> np.ndarray:
    """The integers first, first + 1, ... of each range, in a row."""
    ends = np.cumsum(number)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - number - first, number)


def _counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of ``vocabulary`` occurs in all documents."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.value), np.int64)
        for batch in slices(batches):
            total += np.bincount(_lookup(known.value, _hashes(batch.column("text")).hash)[0], minlength=len(total))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "n"])

    total = np.zeros(len(vocabulary), np.int64)
    for row in docs.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        total[row["place"]] = row["n"]
    return total


def _search(docs: DataFrame, windows: Windows) -> DataFrame:
    """Per document: n_words, its hit spans of words and the items they come from."""
    held = docs.sparkSession.sparkContext.broadcast(windows)
    span = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = held.value
        for batch in slices(batches):
            words = _hashes(batch.column("text"))
            start, window = wanted.occurrences(words)
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            items: list[set[str]] = [set() for _ in range(batch.num_rows)]
            for i in np.argsort(start, kind="stable").tolist():
                row = words.row[start[i]]
                low = int(start[i] - words.first[row])
                high = low + int(wanted.length[window[i]])
                items[row].add(wanted.items[wanted.item[window[i]]])
                if spans[row] and low <= spans[row][-1]["to"]:
                    spans[row][-1]["to"] = max(high, spans[row][-1]["to"])
                else:
                    spans[row].append({"from": low, "to": high})
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), pa.array(words.count.astype(np.int64)), pa.array(spans, span),
                 pa.array([sorted(x) for x in items], pa.list_(pa.string()))], ["_row", "n_words", "spans", "items"])

    row = docs.select("_row").schema["_row"].dataType.simpleString()
    return docs.select("_row", "text").mapInArrow(
        run, f"_row {row}, n_words long, spans array<struct<from:long,to:long>>, items array<string>")


def find_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``key``, n_words, n_hit, spans of hit words, and items.

    Null texts and texts without words have no hits.  Items without words or id are
    skipped; repeated items count once.  An empty benchmark leaves every document clean.
    """
    docs = docs.select(F.col(key).alias("_row"), "text")
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    blocks = -(-(benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // block_bytes)
    if blocks > 1:  # a key may be null or repeated: rows get numbers, by which the blocks' results are merged
        numbered = stage(docs.withColumn("_number", F.monotonically_increasing_id()), "numbered-documents")
        docs = numbered.select(F.col("_number").alias("_row"), "text")
    found = []
    for block in range(blocks):
        part = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().toArrow()
        part = part.combine_chunks()
        texts = part["text"].chunk(0) if part.num_rows else pa.array([], pa.string())
        windows = Windows(part["item_id"].to_pylist(), texts)
        found.append(_search(docs, windows.order(_counts(docs, windows.vocabulary))))
    merged = found[0]
    if blocks > 1:
        for more in found[1:]:
            merged = merged.unionByName(more)
        merged = merged.groupBy("_row").agg(
            F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        merged = merged.withColumnRenamed("_row", "_number").join(numbered.select("_number", "_row"), "_number")
    start = F.struct(F.lit(0).cast("long").alias("to"), F.lit(0).cast("long").alias("n"))
    n_hit = F.aggregate("spans", start, lambda done, x: F.struct(
        F.greatest(done["to"], x["to"]).alias("to"),
        (done["n"] + F.greatest(x["to"] - F.greatest(x["from"], done["to"]), F.lit(0))).alias("n")), lambda done: done["n"])
    return merged.select(F.col("_row").alias(key), "n_words", n_hit.alias("n_hit"), "spans", "items")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which of the ``documents`` hold windows of the ``benchmark`` items."""
    found = find_items(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any window of the ``benchmark`` items, with their columns unchanged."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return find_items(rows, read(spark, root, "benchmark"), key="row").filter("n_hit = 0").select("row.*")

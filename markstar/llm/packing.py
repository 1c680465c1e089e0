"""Pack tokenised documents into training sequences of a fixed length.

Each document is cut into full sequences and one remainder.  Only the histogram of
piece lengths, at most one count per length, reaches the driver.  There, lengths are
placed longest first, each into the shortest pack that still has room; a pattern of
lengths is kept once, with the number of packs that follow it.  The patterns are then
joined back to the pieces by length and rank, so nothing but counts was ever gathered.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import number_within, read, stage
from .token_ids import encoder, vocabulary
from .words import slices

SEQUENCE = 1024
#: Id that ends a document.
END = 0
#: Most pieces of one length that are ranked together, and one in how many of all pieces.
RANKED = 20_000
RANKED_SHARE = 1000


def patterns(histogram: dict[int, int], sequence: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (lengths in a pack) and how many packs follow each."""
    open_packs: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)  # by tokens in the pack
    for length in sorted(histogram, reverse=True):
        left, put = histogram[length], defaultdict(int)
        # Shortest packs first; a pack takes one piece of this length before any takes a second.
        while left:
            used = min((u for u in open_packs if u + length <= sequence), default=None)
            if used is None:
                fits = sequence // length
                if left >= fits:
                    put[(length,) * fits] += left // fits
                    left %= fits
                if left:
                    put[(length,) * left] += 1
                break
            pattern, count = open_packs[used].popitem()
            taken = min(count, left)
            put[(*pattern, length)] += taken
            left -= taken
            if taken < count:
                open_packs[used][pattern] = count - taken
            if not open_packs[used]:
                del open_packs[used]
        for pattern, count in put.items():
            same = open_packs[sum(pattern)]
            same[pattern] = same.get(pattern, 0) + count
    return [(pattern, count) for used in sorted(open_packs) for pattern, count in open_packs[used].items()]


def slots(histogram: dict[int, int], sequence: int) -> list[tuple[int, int, int, int, int]]:
    """Where each length goes: (length, first rank, rank after the last, first sequence, offset)."""
    out, ranks, first = [], defaultdict(int), 0
    for pattern, count in patterns(histogram, sequence):
        offset = 0
        for length in pattern:
            out.append((length, ranks[length], ranks[length] + count, first, offset))
            ranks[length] += count
            offset += length
        first += count
    return out


def cut(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """Pieces of at most ``sequence`` ids of each document of (doc_id, text)."""
    fields = "doc_id long, start long, length int, ids_crc32 long, doc_tokens long"
    vocabulary_text = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary_text.value)
        for batch in slices(batches):
            out: list[tuple] = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                raw = encode(text or "") + END.to_bytes(4, "little")
                for at in range(0, len(raw), 4 * sequence):
                    piece = raw[at: at + 4 * sequence]
                    out.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(raw) // 4, piece))
            columns = list(zip(*out))
            arrays = [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()))]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                arrays.append(pa.array([np.frombuffer(x, "<i4") for x in columns[5]], pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, fields + ", ids array<int>" * with_ids)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, sequence: int = SEQUENCE,
                   with_ids: bool = True) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset
    and, unless ``with_ids`` is off, its token ids.

    ``tokenizer`` is the text of a tokenizer file.  Every document ends with an end id, so
    a null or empty text is one piece of that id alone.  Repeated rows are packed as often
    as they occur.  An empty table gives an empty result.
    """
    pieces = stage(cut(docs, tokenizer or vocabulary(), sequence, with_ids), "pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = docs.sparkSession.createDataFrame(
        slots(histogram, sequence), "_length int, _low long, _high long, _first long, offset long")
    together = max(1, min(RANKED, sum(histogram.values()) // RANKED_SHARE))
    parts = F.get(F.lit([histogram.get(length, 0) // together + 1 for length in range(sequence + 1)]), F.col("length"))
    ranked = number_within(pieces, "length", ["doc_id", "start", "ids_crc32"], "_rank", parts)
    # A few thousand slots at most: their number follows from the lengths, not from the documents.
    return ranked.join(F.broadcast(places), (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_low"))
                       & (F.col("_rank") < F.col("_high"))).select(
        "doc_id", "start", F.col("length").cast("long"), "ids_crc32", "doc_tokens",
        (F.col("_first") + F.col("_rank") - F.col("_low")).alias("sequence_id"), "offset", *["ids"] * with_ids)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` packed into sequences of 1024 tokens, as places without the ids."""
    return pack_documents(read(spark, root, "documents"), with_ids=False)

"""Near copies: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The join rests on parity sketches.  The shingles of a set are dealt to blocks by their
hash and each block keeps the exclusive or of its shingles.  A shingle that only one of
two sets has changes one block, so the number of blocks that differ is at most the size of
the symmetric difference.  Similar sets differ in few shingles for their size: with more
blocks than that, one block at least is equal in both.  Sets are banded by size, each band
with its own number of blocks, and joined on equal blocks.

1. Equal sets collapse to their least document; only that one is joined.
2. Every document that shares a block is compared with the least document of that block.
   This ties most of a group together with as many comparisons as it has members.
3. Documents that share a block but lie in different components are compared by sketches of
   one parity bit a cell, with two cells or more a shingle.  What these can't rule out is
   verified on the shingles themselves.  No similar pair is left out: its documents share a
   block, so they are in one component or have been verified.

A block that many documents share is cut into chunks of bounded size, and each pair of chunks
is a piece of work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import components
from .tables import broadcast_if_small, read, stage
from .words import Words, between_spaces, mix, slices

SHINGLE = 5
#: Least similarity of two linked documents, in hundredths.
SIMILAR = 80
#: Least sizes of the bands of sets: each is the root of two times the one before.
BANDS = np.ceil(2 ** (np.arange(100) / 2)).astype(np.int64)
#: Least bits in a sketch; larger sets get more.
BITS = 1024
#: Bytes of sketches in one chunk of a block.
CHUNK = 1 << 20


class Sets:
    """Distinct shingles of each text of a column: sorted ``values`` of row i in first[i]:first[i] + size[i]."""

    def __init__(self, column: pa.Array):
        words = Words(column, between_spaces(), lower=True)
        value, at = words.runs(SHINGLE)
        row = words.row[at]
        for length in range(1, SHINGLE):  # a text with fewer words is one shingle
            whole, at = words.runs(length)
            only = words.count[words.row[at]] == length
            value, row = np.concatenate([value, whole[only]]), np.concatenate([row, words.row[at[only]]])
        if len(value) and (np.diff(row) < 0).any():
            order = np.argsort(row, kind="stable")
            value, row = value[order], row[order]
        ends = np.searchsorted(row, np.arange(len(column) + 1))
        for low, high in zip(ends[:-1].tolist(), ends[1:].tolist()):
            value[low:high].sort()
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
        self.values, self.row = value[new], row[new]
        self.size = np.bincount(self.row, minlength=len(column)).astype(np.int64)
        self.first = np.cumsum(self.size) - self.size


def most_different(size: np.ndarray | int) -> np.ndarray | int:
    """Largest symmetric difference of a set with a similar set that isn't smaller."""
    return size * (100 - SIMILAR) // SIMILAR


def _summaries(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, a, b): the size of each set and two hashes of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = Sets(batch.column("text"))
            hashes = []
            for salt in (1, 2):
                sums = np.zeros(batch.num_rows, np.uint64)
                full = np.flatnonzero(sets.size)
                if len(full):
                    sums[full] = np.add.reduceat(mix(sets.values + np.uint64(salt)), sets.first[full])
                hashes.append(pa.array(sums.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets.size), *hashes],
                                             ["doc_id", "n_shingles", "a", "b"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, a long, b long")


def block_keys(sets: Sets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, key, need) of every block of every set that a similar set may share.

    A set also joins the band below its own if a similar set can lie there.  Blocks without
    a shingle have no key.  If a set has so few filled blocks that all may differ, its
    shingles are keys too.  Keys have 48 bits: a chance match costs a comparison, no more.

    ``need`` tells the band (lowest bit: the one below) and, above that bit, how many
    keys a set shares at least with any similar set.
    """
    rows, keys, needs = [], [], []
    band = np.searchsorted(BANDS, sets.size, side="right") - 1
    for down in (0, 1):
        level = np.maximum(band - down, 0)
        largest = BANDS[level + 1] - 1
        differ = most_different(np.minimum(sets.size, largest))
        joins = (differ > 0) & (sets.size * SIMILAR <= 100 * largest)
        width = most_different(largest) * 7 // 5 + 2
        pick = joins[sets.row]
        row, value = sets.row[pick], sets.values[pick]
        if not len(row):
            continue
        start = np.cumsum(np.where(joins, width, 0)) - np.where(joins, width, 0)
        cell = start[row] + ((value >> np.uint64(33)).astype(np.int64) % width[row])
        order = np.argsort(cell, kind="stable")
        cell, row, value = cell[order], row[order], value[order]
        begin = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        owner = row[begin]
        place = (cell[begin] - start[owner]).astype(np.uint64) + (level[owner].astype(np.uint64) << np.uint64(40))
        same = np.bincount(owner, minlength=len(sets.size)) - differ
        short = row[(same <= 0)[row]]
        rows += [owner, short]
        keys += [mix(np.bitwise_xor.reduceat(value, begin) ^ mix(place)), mix(value[(same <= 0)[row]] + np.uint64(7))]
        needs += [2 * np.maximum(same[owner], 1) + down, np.full(len(short), 2 + down)]
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(rows), np.concatenate(keys) & np.uint64((1 << 48) - 1), np.concatenate(needs)


def _keys(docs: DataFrame) -> DataFrame:
    """(key, doc_id, need) of all blocks of all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, key, need = block_keys(Sets(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), batch.column("doc_id").take(pa.array(row)), pa.array(need.astype(np.int32))],
                ["key", "doc_id", "need"])

    return docs.select("doc_id", "text").mapInArrow(run, "key long, doc_id long, need int")


def _shared(keys: DataFrame) -> DataFrame:
    """Those (key, doc_id, need) whose key two rows or more have, and the least doc_id with that key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far: its key may go on in the next batch
        least_of = (None, None)  # that key and its least document, if two rows had it already
        for batch in with_end(batches):
            table = pa.Table.from_batches([x for x in (held, batch) if x is not None])
            if not table.num_rows:
                continue
            key, doc = table["key"].to_numpy(), table["doc_id"].to_numpy()
            new = np.append(True, key[1:] != key[:-1])
            begin = np.flatnonzero(new)
            least = doc[begin]
            many = ~new | np.append(~new[1:], False)
            if key[0] == least_of[0]:
                least[0] = least_of[1]
                many |= key == key[0]
            least = np.repeat(least, np.diff(np.append(begin, len(key))))
            upto = len(key) - (batch is not None)
            pick = np.flatnonzero(many[:upto])
            yield from table.take(pa.array(pick)).append_column("least", pa.array(least[pick])).combine_chunks().to_batches()
            held = table.slice(upto).combine_chunks().to_batches()[0] if upto < len(key) else None
            least_of = (key[-1], least[-1]) if many[-1] else (None, None)

    return keys.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(
        run, "key long, doc_id long, need int, least long")


def _rarest(blocks: DataFrame) -> DataFrame:
    """Enough shared blocks of each document for every similar pair to keep one in common.

    Similar sets share at least ``need`` of their blocks.  With all blocks in one order, rare
    ones first, both can leave out their last ``need`` - 1: the first block that they share is
    still there.  A document with fewer shared blocks than it needs has no similar one.
    """
    sizes = blocks.groupBy(F.col("key").alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    own = Window.partitionBy("doc_id", "need")
    ranked = blocks.join(sizes, F.col("key") == F.col("_key")).withColumns({
        "_place": F.row_number().over(own.orderBy("_n", "key")), "_all": F.count(F.lit(1)).over(own)})
    return _shared(ranked.filter(F.col("_place") <= F.col("_all") - F.shiftright("need", 1) + 1).select("key", "doc_id", "need"))


def with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches that have rows, then None."""
    yield from (batch for batch in batches if batch.num_rows)
    yield None


def sketches(sets: Sets) -> list[bytes]:
    """The parity of the shingles at each bit, for each set; the bits are a power of two, at least two a shingle."""
    width = np.maximum(BITS, 2 ** np.ceil(np.log2(np.maximum(2 * sets.size, 1))).astype(np.int64))
    start = np.cumsum(width) - width
    cell = start[sets.row] + (mix(sets.values) & (width[sets.row] - 1).astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(cell, minlength=int(width.sum())) % 2).astype(bool)
    packed = np.packbits(odd, bitorder="little").tobytes()
    return [packed[low: high] for low, high in zip((start // 8).tolist(), ((start + width) // 8).tolist())]


def _shingles(docs: DataFrame) -> DataFrame:
    """(node, size, shingles, sketch): whole sets and their sketches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = Sets(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets.size),
                 pa.array([sets.values[a: a + n].tobytes() for a, n in zip(sets.first, sets.size)], pa.binary()),
                 pa.array(sketches(sets), pa.binary())], ["node", "size", "shingles", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(run, "node long, size long, shingles binary, sketch binary")


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets have the least similarity."""
    both = len(a) + len(b)
    common = both - len(np.union1d(a, b))
    return 100 * common >= SIMILAR * (both - common)


def _may_match(sizes: np.ndarray, sketches: np.ndarray, size: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Whether the sketches leave room for similarity: their distance is at most the symmetric difference.

    At similarity s, that is at most (1 - s) / (1 + s) of both sizes together.
    """
    differ = np.bitwise_count(sketches ^ sketch).sum(axis=-1, dtype=np.int64)
    return differ * (100 + SIMILAR) <= (100 - SIMILAR) * (sizes + size)


def folded(column: list[bytes], width: int) -> np.ndarray:
    """Sketches as rows of ``width`` bytes: a wider one is the same as a narrow one once its halves are combined."""
    lengths = np.array([len(x) for x in column])
    out = np.empty((len(column), width // 8), np.uint64)
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        rows = np.frombuffer(b"".join([column[i] for i in at.tolist()]), np.uint64).reshape(len(at), -1)
        while rows.shape[1] > width // 8:
            half = rows.shape[1] // 2
            rows = rows[:, :half] ^ rows[:, half:]
        out[at] = rows
    return out


def _verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs (u, v) whose sets are similar: first by their sketches, then by their shingles."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            u, v = batch.column("sketch_u"), batch.column("sketch_v")
            widths = np.minimum(*[pc.binary_length(x).to_numpy() for x in (u, v)])
            fits = np.zeros(batch.num_rows, bool)
            for width in np.unique(widths).tolist():
                at = np.flatnonzero(widths == width)
                fits[at] = _may_match(batch.column("size_u").to_numpy()[at], folded(u.take(pa.array(at)).to_pylist(), width),
                                      batch.column("size_v").to_numpy()[at], folded(v.take(pa.array(at)).to_pylist(), width))
            yield batch.select(["u", "v"]).filter(pa.array(fits))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [similar(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64))
                      for a, b in zip(batch.column("shingles_u"), batch.column("shingles_v"))]
            yield batch.select(["u", "v"]).filter(pa.array(linked, pa.bool_()))

    def with_columns(pairs: DataFrame, *names: str) -> DataFrame:
        for end in ("u", "v"):
            pairs = pairs.join(sets.select(F.col("node").alias(end), *[F.col(x).alias(f"{x}_{end}") for x in names]), end)
        return pairs

    likely = with_columns(pairs, "size", "sketch").mapInArrow(sketched, "u long, v long")
    return with_columns(likely, "shingles").mapInArrow(exact, "u long, v long")


def _candidates(rows: pa.Table) -> pa.RecordBatch:
    """Pairs (u, v) of two chunks of a block, or within one, that have different labels and may be similar.

    ``rows`` are sorted by label.  Rows of one label, such as the members of a large
    group, aren't compared with each other.
    """
    node, own, label, size = (rows[x].to_numpy() for x in ("doc_id", "own", "label", "size"))
    column = rows["sketch"].to_pylist()
    sketch = folded(column, min(map(len, column)))
    one, two = rows["one"][0].as_py(), rows["two"][0].as_py()
    left, right = np.flatnonzero(own == one), np.flatnonzero(own == two)
    step = max(1, (1 << 18) // max(1, len(left) * sketch.shape[1]))
    u, v = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for low in range(0, len(right), step):
        these, others = right[low: low + step], left
        if one == two:
            others = others[: low + len(these)]
        if label[these[0]] == label[these[-1]]:
            others = others[label[others] != label[these[0]]]
        if not len(others):
            continue
        fits = _may_match(size[None, others], sketch[None, others], size[these, None], sketch[these, None])
        fits &= label[None, others] != label[these, None]
        if one == two:
            fits &= others[None, :] < these[:, None]
        at, before = np.nonzero(fits)
        u.append(node[others[before]])
        v.append(node[these[at]])
    u, v = np.concatenate(u), np.concatenate(v)
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(u, v)), pa.array(np.maximum(u, v))], ["u", "v"])


def _apart(blocks: DataFrame, sets: DataFrame, found: DataFrame | None = None) -> DataFrame:
    """Pairs (u, v) that share a block and may be similar; with ``found``, only those in different components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.RecordBatch] = []  # rows of the two chunks at hand
        last = None
        for batch in with_end(batches):
            if batch is None:
                break
            place = np.stack([batch.column(x).to_numpy() for x in ("key", "one", "two")])
            cuts = [0, *(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for low, high in zip(cuts[:-1], cuts[1:]):
                now = tuple(place[:, low].tolist())
                if parts and now != last:
                    yield _candidates(pa.Table.from_batches(parts))
                    parts = []
                parts.append(batch.slice(low, high - low))
                last = now
        if parts:
            yield _candidates(pa.Table.from_batches(parts))

    rows = blocks.select("key", "doc_id").distinct().join(
        sets.select("node", "size", F.length("sketch").alias("_bytes")), F.col("doc_id") == F.col("node")).drop("node")
    if found is None:
        rows = rows.withColumn("label", F.col("doc_id"))
    else:
        rows = rows.join(found, F.col("doc_id") == F.col("node"), "left").withColumn("label", F.coalesce("component", "doc_id"))
    mixed = rows.groupBy(F.col("key").alias("_key")).agg(
        F.min("label").alias("_a"), F.max("label").alias("_b"), F.ceil(F.sum("_bytes") / CHUNK).alias("_chunks")
    ).filter("_a <> _b").select("_key", "_chunks")
    own = F.pmod(F.xxhash64("doc_id"), F.col("_chunks"))
    placed = rows.join(mixed, F.col("key") == F.col("_key")).select("key", "doc_id", "label", "size", "_chunks", own.alias("own"))
    paired = placed.join(sets.select("node", "sketch"), F.col("doc_id") == F.col("node")).withColumn(
        "_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_chunks") - 1)))
    return paired.select(
        "key", F.least("own", "_other").alias("one"), F.greatest("own", "_other").alias("two"), "own", "doc_id", "label", "size", "sketch"
    ).repartition("key", "one", "two").sortWithinPartitions("key", "one", "two", "label", "doc_id").mapInArrow(
        run, "u long, v long").distinct()


def _joined(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, DataFrame]:
    """What the join works on: summaries, copies, further links, shared blocks, and sets.

    Copies (doc_id, least) have the set of an earlier document, which stands for them.  If rows share
    a doc_id, one may be a copy and another not: such documents stay, with a link (u, v) to the earlier one.
    """
    summaries = stage(_summaries(docs), "shingle-sets")
    same = stage(summaries.filter("n_shingles > 0").groupBy("a", "b").agg(
        F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "equal-sets")
    repeated = stage(summaries.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("doc_id"), "repeated-ids")
    later = stage(summaries.join(same, ["a", "b"]).filter("least <> doc_id").select("doc_id", "least"), "copies")
    copies = later.join(repeated, "doc_id", "left_anti")
    further = later.join(repeated, "doc_id", "left_semi").select(F.col("least").alias("u"), F.col("doc_id").alias("v")).distinct()
    copies, further = stage(copies, "copies"), stage(further, "links")
    unique = docs.filter("doc_id IS NOT NULL").join(broadcast_if_small(copies.select("doc_id")), "doc_id", "left_anti")

    shared = stage(_shared(_keys(unique)), "shared-blocks")
    blocks = stage(_rarest(shared), "rare-blocks")
    near = stage(blocks.select("doc_id").distinct(), "near")
    sets = stage(_shingles(unique.join(broadcast_if_small(near), "doc_id", "left_semi")), "shingles")
    return summaries, copies, further, blocks, sets


def link_near_copies(docs: DataFrame) -> DataFrame:
    """One row per row of (doc_id, text): doc_id, n_shingles and component_id.

    Words are lower-cased in A-Z and separated by ASCII white space.  ``component_id`` is the least
    doc_id that links reach, the document's own if it has none.  A text without words has an
    empty set and no link; one with fewer than five words is a single shingle.  Rows without a
    doc_id take no part in links.  Rows that share a doc_id count as one document with the links of all its texts.
    """
    summaries, copies, further, blocks, sets = _joined(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    first = blocks.filter("doc_id <> least").select(F.col("least").alias("u"), F.col("doc_id").alias("v")).distinct()
    links = stage(_verify(first, sets).union(further), "links")
    found = stage(components(links), "components")
    more = stage(_verify(_apart(blocks, sets, found), sets), "links")
    stars = found.select(F.col("node").alias("u"), F.col("component").alias("v"))
    found = stage(components(stars.union(more)), "components")

    tied = summaries.join(broadcast_if_small(copies.withColumnRenamed("doc_id", "_copy")),
                          F.col("doc_id") == F.col("_copy"), "left").withColumn("_own", F.coalesce("least", "doc_id"))
    return tied.join(found, F.col("_own") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "_own").alias("component_id"))


def similar_pairs(docs: DataFrame) -> DataFrame:
    """All links of (doc_id, text), as rows of doc_id, other_id and equal.

    A document whose set an earlier one has too is tied to the earliest such document, with ``equal``
    true, and has no other row.  All other rows are pairs of similar but different sets, the
    smaller doc_id first.  The number of those grows with the square of a group of near copies.
    """
    _, copies, further, blocks, sets = _joined(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    equal = copies.union(further.select("v", "u")).select("doc_id", F.col("least").alias("other_id"), F.lit(True).alias("equal"))
    pairs = _verify(_apart(blocks, sets), sets).distinct().join(
        further.select(F.col("u").alias("_u"), F.col("v").alias("_v")), (F.col("u") == F.col("_u")) & (F.col("v") == F.col("_v")), "left_anti")
    return equal.union(pairs.select("u", "v", F.lit(False)))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all ``documents``."""
    return link_near_copies(read(spark, root, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the near copies of an earlier one, with their columns unchanged.

    Rows that share a doc_id stay or go together, and rows without one stay.
    """
    groups = stage(link_near_copies(docs).filter("component_id <> doc_id").select("doc_id").distinct(), "near-copies")
    return docs.join(broadcast_if_small(groups), "doc_id", "left_anti").select(docs.columns)

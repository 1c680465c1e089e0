"""A trie of conversations: which beginnings they share, how often, and what sharing saves.

Conversations are searched in shards of neighbouring ids.  A shard indexes each turn at each
position to a bitmap of its conversations.  Going down from a node, the bitmap of its
conversations is intersected with those of the next turns; every result is a child, with a
count and the list of conversations that end there.  Nodes of different shards are one node
if all turns up to them are equal, which a 128-bit sum of hashes tells.

A conversation may be of any length and a beginning may be shared by most conversations: no
step needs all rows of one conversation or of one node in one task.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stage

#: Most turns and conversations of one shard.
TURNS, CONVERSATIONS = 50_000, 1024
#: A node's place and the hashes of all turns up to it; the same of its parent.
NODE, PARENT = ["depth", "path_a", "path_b"], ["depth", "before_a", "before_b"]


def running_sums(rows: DataFrame, order: list[str], sums: dict[str, str], before: dict[str, str] | None = None) -> DataFrame:
    """Running sums along each conversation, in the order of columns ``order``.

    ``sums`` names the result for each summed column and ``before`` one that leaves the row
    itself out.  Sums are 64-bit numbers that wrap around.  Rows are sorted over all tasks; a
    conversation that goes on in the next task is continued from one small row per task.
    """
    before = before or {}
    names = list(sums)
    ordered = rows.repartitionByRange("conv_id", *order).sortWithinPartitions("conv_id", *order)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, row, last, carry = TaskContext.get().partitionId(), 0, None, np.zeros(len(names), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("conv_id").to_numpy(zero_copy_only=False)
            first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            size = np.diff(np.append(first, len(ids)))
            columns = []
            for i, name in enumerate(names):
                values = batch.column(name).to_numpy(zero_copy_only=False)
                total = np.cumsum(values, dtype=np.int64)
                total -= np.repeat(total[first] - values[first], size)
                if ids[0] == last:
                    total[: size[0]] += carry[i]
                columns.append(total)
            last, carry = ids[-1], np.array([total[-1] for total in columns])
            places = np.arange(row, row := row + len(ids))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *map(pa.array, columns), pa.array(np.full(len(ids), task)), pa.array(places)],
                [*batch.schema.names, *sums.values(), "_task", "_row"])

    def fields(df: DataFrame, *more: str) -> str:
        return ", ".join([*(f"`{x.name}` {x.dataType.simpleString()}" for x in df.schema), *(f"`{x}` long" for x in more)])

    local = stage(ordered.mapInArrow(add_up, fields(rows, *sums.values(), "_task", "_row")), "running-sums")
    # One row per task: where the conversation at its end stands.
    tasks = local.groupBy("_task").agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last"),
                                       F.max_by(F.array(*sums.values()), "_row").alias("total")).orderBy("_task").collect()
    ahead, last, carry = {}, None, np.zeros(len(names), np.int64)
    for task in tasks:
        total = np.array(task["total"], np.int64)
        if task["first"] == last:
            ahead[task["_task"]] = (last, carry)
            total = total + carry if task["last"] == last else total
        last, carry = task["last"], total

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, task = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("conv_id", "_task"))
            columns = {name: batch.column(name) for name in batch.schema.names[:-2]}
            totals = {name: columns[sums[name]].to_numpy(zero_copy_only=False).copy() for name in names}
            for one in np.unique(task):
                if one in ahead:
                    conversation, carry = ahead[one]
                    for i, name in enumerate(names):
                        totals[name][(task == one) & (ids == conversation)] += carry[i]
            for name in names:
                columns[sums[name]] = pa.array(totals[name])
            for name, result in before.items():
                columns[result] = pa.array(totals[name] - columns[name].to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_pydict(columns)

    return local.mapInArrow(go_on, fields(local.drop("_task", "_row"), *before.values()))


def _search(rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """All nodes of one shard; its rows are sorted by conversation and depth."""
    ids, depth, turn = rows["conv_id"], rows["depth"], rows["turn"]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    stop = np.append(first[1:], len(ids)).tolist()
    piece = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(ids)))).tolist()
    turns, depths, begin, low = turn.tolist(), depth.tolist(), first.tolist(), depth[first].tolist()
    having, present, ending = defaultdict(int), defaultdict(int), defaultdict(int)
    for row, (at, what, member) in enumerate(zip(depths, turns, piece)):
        having[at, what] |= 1 << member
        present[at] |= 1 << member
    for row in np.flatnonzero(rows["last"]).tolist():
        ending[depths[row]] |= 1 << piece[row]

    def split(members: int, at: int) -> Iterator[tuple[int, int]]:
        """Children at depth ``at`` of the node that ``members`` share, each with its depth."""
        while members:
            member = (members & -members).bit_length() - 1
            child = members & having[at, turns[begin[member] + at - low[member]]]
            members ^= child
            yield child, at

    # Conversations that go on from an earlier shard start at the node reached there.
    roots = defaultdict(int)
    for member, row in enumerate(begin):
        roots[low[member], int(rows["before_a"][row]), int(rows["before_b"][row])] |= 1 << member
    stack = [child for (at, _, _), members in roots.items() for child in split(members, at)]
    shared, counts, ends, alone = [], [], [], []
    while stack:
        members, at = stack.pop()
        member = (members & -members).bit_length() - 1
        row = begin[member] + at - low[member]
        if members == 1 << member:
            alone.append(np.arange(row, stop[member]))
            continue
        shared.append(row)
        counts.append(members.bit_count())
        over = members & ending[at]
        bits = np.unpackbits(np.frombuffer(over.to_bytes(CONVERSATIONS // 8, "little"), np.uint8), bitorder="little")
        ends.append(ids[first[np.flatnonzero(bits)]].tobytes() if over else None)
        stack += split(members & present[at + 1], at + 1)
    single = np.concatenate(alone) if alone else np.zeros(0, np.int64)
    ends += [one.tobytes() if last else None for one, last in zip(ids[single], rows["last"][single])]
    found = np.append(np.array(shared, np.int64), single)
    columns = {name: pa.array(rows[name][found]) for name in ("depth", "path_a", "path_b", "before_a", "before_b", "conv_id", "chars")}
    yield pa.RecordBatch.from_pydict(columns | {
        "n_convs": pa.array(np.append(np.array(counts, np.int64), np.ones(len(single), np.int64))), "ends": pa.array(ends, pa.binary())})


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a task's sorted rows into shards and search each."""
    for batch in batches:
        rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        start = 0
        while start < batch.num_rows:
            some = rows["conv_id"][start: start + TURNS]
            new = np.flatnonzero(some[1:] != some[:-1]) + 1
            size = int(new[CONVERSATIONS - 1]) if len(new) >= CONVERSATIONS else len(some)
            yield from _search({name: values[start: start + size] for name, values in rows.items()})
            start += size


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per node of the ids in its lists, which come in order."""
    node, digest, done = None, None, []

    def flush() -> pa.RecordBatch:
        columns = [pa.array(column, kind) for column, kind in zip(zip(*done), [pa.int64()] * 3 + [pa.string()])]
        done.clear()
        return pa.RecordBatch.from_arrays(columns, [*NODE, "ends_sha256"])

    for batch in batches:
        for *key, ends in zip(*[batch.column(name).to_pylist() for name in [*NODE, "ends"]]):
            text = ",".join(map(str, np.frombuffer(ends, np.int64).tolist())).encode()
            if key == node:
                digest.update(b"," + text)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(text)
        if done:
            yield flush()
    if node:
        done.append((*node, digest.hexdigest()))
        yield flush()


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id.  Parents with over 1/10,000 of all nodes as children are fewer than
    10,000, so they are broadcast; the others have few enough children for a plain join."""
    most = nodes.count() // 10_000
    parents = nodes.filter("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("path_a").alias("before_a"), F.col("path_b").alias("before_b"),
        F.col("conv_id").alias("parent_conv_id"), (F.col("n_children") > most).alias("_large"))
    large = F.broadcast(parents.filter("_large").drop("_large"))
    top = nodes.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    below = nodes.filter("depth > 0")
    return top.unionByName(below.join(large, PARENT)).unionByName(
        below.join(large, PARENT, "left_anti").join(parents.filter("NOT _large").drop("_large"), PARENT))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of (conv_id, turn, role, text).

    A node stands for the first ``depth`` turns of all conversations that start with them; the
    root has depth 0.  Turns come in the order of ``turn``, null first, equal numbers in an
    order of their hashes; repeated rows are repeated turns.  A null role or text is an empty
    one.  Rows without a conv_id belong to no conversation.  ``conversations`` lists conv_ids,
    also of conversations without turns (default: those of ``turns``).  Other columns are ignored.

    Columns: conv_id (smallest conversation of the node), depth, parent_conv_id (that of its
    parent), n_convs, n_children, n_leaves (nodes without children from here down), saved_tokens
    (characters that don't repeat from here down when shared turns are kept once) and
    ends_sha256 (hash of the ids, in order and joined by commas, that end here).
    """
    turns = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                                                       F.coalesce("text", F.lit("")).alias("text"))
    ids = turns if conversations is None else conversations.filter("conv_id IS NOT NULL")
    zero = F.lit(0).cast("long")
    hashed = turns.select("conv_id", "turn", F.xxhash64("role", "text").alias("a"), F.xxhash64("text", F.lit(1), "role").alias("b"),
                          F.length("text").cast("long").alias("chars"), F.lit(1).cast("long").alias("one"))
    placed = running_sums(hashed, ["turn", "a", "b"], {"one": "depth"}).select("conv_id", "depth", "a", "b", "chars").unionByName(
        ids.select(F.col("conv_id").cast("long")).distinct().select("conv_id", *[zero.alias(x) for x in ("depth", "a", "b", "chars")]))
    placed = placed.withColumns({"a": F.xxhash64("depth", "a", "b"), "b": F.xxhash64("b", "a", "depth")})
    paths = stage(running_sums(placed, ["depth"], {"a": "path_a", "b": "path_b"}, {"a": "before_a", "b": "before_b"}), "paths")

    lengths = paths.groupBy("conv_id").agg(F.max("depth").alias("depth")).withColumn("last", F.lit(True))
    rows = paths.withColumnRenamed("a", "turn").join(lengths, ["conv_id", "depth"], "left").fillna(False, ["last"])
    found = stage(rows.repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth").mapInArrow(
        _shards, "depth long, path_a long, path_b long, before_a long, before_b long, conv_id long, chars long, n_convs long, ends binary"),
        "shard-nodes")
    nodes = found.groupBy(*NODE).agg(F.min("before_a").alias("before_a"), F.min("before_b").alias("before_b"), F.min("conv_id").alias("conv_id"),
                                     F.min("chars").alias("chars"), F.sum("n_convs").alias("n_convs"))
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("before_a").alias("path_a"), F.col("before_b").alias("path_b")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = stage(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "nodes")

    # What a node adds to all nodes above is laid on its smallest conversation: a node's total is
    # then the sum, over its conversations, of what they carry from its depth on.
    carried = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
                           (F.col("n_children") == 0).cast("long").alias("leaf"))
    carried = paths.select("conv_id", *NODE, (-F.col("depth")).alias("from_end")).join(carried, ["conv_id", "depth"], "left").fillna(0, ["saved", "leaf"])
    totals = running_sums(carried, ["from_end"], {"saved": "saved_here", "leaf": "leaves_here"}).groupBy(*NODE).agg(
        F.sum("saved_here").alias("saved_tokens"), F.sum("leaves_here").alias("n_leaves"))
    ends = found.filter("ends IS NOT NULL").select(*NODE, "conv_id", "ends").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(
        _hash_ends, "depth long, path_a long, path_b long, ends_sha256 string")
    full = _with_parents(nodes).join(totals, NODE).join(ends, NODE, "left")
    return full.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                       F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))

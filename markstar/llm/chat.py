"""Training dialogues from the point of view of every speaker.

A dialogue of several parties teaches each part once: for every speaker it is written out
with that speaker as the assistant and all others as named users.  The mask gives the
spans that a model is trained on, the speaker's own words.

Everything is a Spark expression.  Turns are grouped by short stretches of a conversation, so
that one conversation may hold most of the table.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import broadcast_if_small, read, stage

#: The role that sets the scene and doesn't speak.
NARRATOR = "system"
#: Turn numbers that one output row covers, so that a row stays small in an endless dialogue.
TURNS = 512


def _header(turn: Column, speaker: Column) -> Column:
    name = F.coalesce(turn["role"], F.lit("unknown"))
    return (F.when(turn["role"] == speaker, F.lit("<|assistant|>\n"))
            .when(turn["role"] == NARRATOR, F.lit("<|system|>\n"))
            .otherwise(F.concat(F.lit("<|user|>"), name, F.lit("\n"))))


def _same(left: DataFrame, right: DataFrame, *names: str) -> Column:
    """Join condition: equal in all ``names``, where null equals null."""
    return reduce(and_, [left[name].eqNullSafe(right[f"_{name}"]) for name in names])


def _pieces(turns: DataFrame) -> DataFrame:
    """``turns`` with ``piece``: its place among the different turns of its part, in steps of 512.

    Only parts with more rows than that are sorted, over all tasks: numbers within a task are
    shifted by the rows that the part has in the tasks before.
    """
    crowded = stage(turns.groupBy(F.col("conv_id").alias("_conv_id"), F.col("part").alias("_part")).agg(
        F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > TURNS).drop("_n"), "crowded-parts")
    few = broadcast_if_small(crowded)
    calm = turns.join(few, _same(turns, crowded, "conv_id", "part"), "left_anti").withColumn("piece", F.lit(0).cast("long"))
    order = ["conv_id", "part", "turn", "role", "text"]
    many = turns.join(few, _same(turns, crowded, "conv_id", "part"), "left_semi").select(order).distinct()
    many = stage(many.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "number", F.monotonically_increasing_id()), "crowded-turns").withColumn("task", F.shiftright("number", 33))
    starts = many.groupBy(*[F.col(x).alias(f"_{x}") for x in ("conv_id", "part", "task")]).agg(
        F.min("number").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_conv_id", "_part").orderBy("_task")) - F.col("_n")
    starts = stage(starts.withColumn("_before", before), "crowded-starts")
    placed = many.join(broadcast_if_small(starts), _same(many, starts, "conv_id", "part", "task")).withColumn(
        "piece", F.floor((F.col("_before") + F.col("number") - F.col("_first")) / TURNS))
    return calm.select(*order, "piece").unionByName(placed.select(*order, "piece"))


def perspectives(turns: DataFrame) -> DataFrame:
    """One row per conversation, speaker, part and piece: n_turns, n_own, text and mask.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are
    ordered by number, then role and text; exact repeats count once.  A null text is an
    empty message, a null role an unnamed user who gets no perspective, a null conv_id a
    conversation of its own.  ``part`` numbers stretches of 512 turn numbers, and ``piece`` stretches of 512
    turns in a part where turn numbers are missing or repeated.  ``mask`` holds
    (from, to) positions, in characters of ``text``, of the speaker's messages with their end marks.
    """
    part = F.coalesce(F.floor(F.col("turn") / TURNS), F.lit(0)).alias("part")
    turns = turns.select("conv_id", part, "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    speakers = stage(turns.filter(F.col("role") != NARRATOR).select(F.col("conv_id").alias("_conv_id"), "role").distinct().groupBy(
        "_conv_id").agg(F.array_sort(F.collect_list("role")).alias("speakers")), "speakers")
    grouped = _pieces(turns).groupBy("conv_id", "part", "piece").agg(
        F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    each = grouped.join(broadcast_if_small(speakers), _same(grouped, speakers, "conv_id")).select(
        "conv_id", "part", "piece", "turns", F.explode("speakers").alias("speaker"))
    speaker, end = F.col("speaker"), F.lit("<|end|>\n")
    pieces = F.transform("turns", lambda turn: F.concat(_header(turn, speaker), turn["text"], end))
    spans = "array<struct<from:int,to:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("mask"))

    def step(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.length(_header(turn, speaker))
        stop = begin + F.length(turn["text"]) + F.length(end)
        own = F.array(F.struct(begin.alias("from"), stop.alias("to"))).cast(spans)
        return F.struct(stop.alias("at"), F.when(turn["role"] == speaker, F.concat(done["mask"], own)).otherwise(
            done["mask"]).alias("mask"))

    return each.select(
        "conv_id", "speaker", "part", "piece", F.size("turns").alias("n_turns"),
        F.size(F.filter("turns", lambda turn: turn["role"] == speaker)).alias("n_own"),
        F.array_join(pieces, "").alias("text"), F.aggregate("turns", start, step, lambda done: done["mask"]).alias("mask"))


def conversation_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """All ``conversations``, written out for each of their speakers."""
    return perspectives(read(spark, root, "conversations"))


def speaker_views(turns: DataFrame) -> DataFrame:
    """One row per conv_id and speaker: the whole dialogue as an array, with ``own`` marking the speaker's turns.

    Every role is a speaker, ``system`` too.  Turns are ordered by number, role and text,
    nulls last; exact repeats count once.  A turn without a role belongs to nobody, and a
    dialogue of such turns has no row.
    """
    columns = ["turn", "role", "text"]
    order = F.struct(*[part for x in columns for part in (F.col(x).isNull().alias(f"no_{x}"), F.col(x))])
    dialogues = turns.select("conv_id", *columns).distinct().groupBy("conv_id").agg(F.sort_array(F.collect_list(order)).alias("turns"))
    speakers = F.array_distinct(F.array_compact(F.col("turns.role")))
    return dialogues.select("conv_id", "turns", F.explode(speakers).alias("speaker")).select(
        "conv_id", "speaker", F.transform("turns", lambda turn: F.struct(
            turn["turn"].cast("long").alias("turn"), turn["role"].alias("role"),
            F.coalesce(turn["role"] == F.col("speaker"), F.lit(False)).alias("own"), turn["text"].alias("text"))).alias("turns"))


def conversations_by_speaker(spark: SparkSession, root: str) -> DataFrame:
    """All ``conversations`` from the view of each of their speakers, as arrays of turns."""
    return speaker_views(read(spark, root, "conversations"))


CONVERSATIONS_BY_SPEAKER_SQL = """
WITH d AS (SELECT DISTINCT conv_id, turn, role, text FROM conversations),
s AS (SELECT DISTINCT conv_id, role AS speaker FROM conversations WHERE role IS NOT NULL)
SELECT conv_id, speaker, list(row(turn, role, coalesce(role = speaker, false), text)
         ORDER BY turn NULLS LAST, role NULLS LAST, text NULLS LAST) AS turns
FROM d JOIN s USING (conv_id) GROUP BY 1, 2
"""

"""Licences and ownership notices in texts, found by an ordered table of signatures.

Texts without a keyword are only counted.  In the others, each word that can open a signature
is looked up, and the signatures that start with it are tried there.  A detection that lies
within a better one is dropped: "GNU General Public License, version 3" is one licence, not
three.  Everything is one Spark projection over a row, without user functions or shuffles.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .license_rules import CERTAINTY, KEYWORDS, RULES, Rule
from .quality import let
from .tables import read

#: Most words that a signature can cover.
SPAN = 24

#: What stands between words of a text as it is, and what can't stand next to a whole word.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
EDGE = f"(?:^|$|(?<={GAP})|(?={GAP}))"
MARKS = "".join(x for x in map(chr, range(128)) if not x.isalnum())
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _has_keyword(text: Column, keywords: tuple[str, ...]) -> Column:
    """Plain searches first: a regular expression only tells whether a short word stands alone."""
    small, found = F.lower(text), F.lit(False)
    for word in keywords:
        alone = text.rlike(f"{EDGE}(?i:{word}){EDGE}") if len(word) < 3 else F.lit(True)
        found |= small.contains(word) & alone
    return found


def _table(rules: list[Rule]) -> Column:
    """Rules by the word that opens them, as a constant map."""
    entries = []
    for opening, some in groupby(sorted(rules, key=lambda rule: rule.opening), lambda rule: rule.opening):
        structs = [F.struct(F.lit(rule.label).alias("label"), F.lit(rule.rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                            F.lit(rule.pattern).alias("pattern")) for rule in some]
        entries += [F.lit(opening), F.array(*structs)]
    return F.create_map(*entries)


def _places(words: Column, rules: list[Rule]) -> Column:
    """For each word that opens a detection: its place and what was found there."""
    table = _table(rules)
    openings = sorted({rule.opening for rule in rules})
    places = F.array_compact(F.transform(words, lambda word, at: F.when(word.isin(openings), at)))

    def search(at: Column) -> Column:
        ahead = F.concat(F.array_join(F.slice(words, at + 1, SPAN), " "), F.lit(" "))

        def attempt(rule: Column, ahead: Column) -> Column:
            match = F.call_function("regexp_extract", ahead, rule["pattern"], F.lit(0))
            length = F.length(match) - F.length(F.replace(match, F.lit(" "))) + 1
            return F.when(match != "", F.struct(at.alias("start"), (at + length).alias("stop"), rule["label"].alias("label"),
                                                rule["rank"].alias("rank"), rule["kind"].alias("kind")))

        found = let(ahead, lambda text: F.array_compact(F.transform(
            F.element_at(table, F.get(words, at)), lambda rule: attempt(rule, text))))
        return F.struct(at.alias("at"), found.alias("found"))

    return F.filter(F.transform(places, search), lambda place: F.size(place["found"]) > 0)


def _better(one: Column, other: Column) -> Column:
    """``one`` covers ``other`` and takes precedence over it."""
    covers = (one["start"] <= other["start"]) & (one["stop"] >= other["stop"])
    longer = one["stop"] - one["start"] > other["stop"] - other["start"]
    return covers & ((one["rank"] < other["rank"]) | ((one["rank"] == other["rank"]) & longer))


def _judged(places: Column) -> Column:
    """All detections in order, each with ``kept``: no better one covers it.

    A detection covers at most SPAN words, so only the SPAN places before can hold a better one.
    """
    def judge(place: Column, number: Column) -> Column:
        first = F.greatest(number - SPAN, F.lit(0))
        near = F.flatten(F.transform(F.slice(places, first + 1, number - first + 1), lambda x: x["found"]))
        return let(near, lambda others: F.transform(place["found"], lambda x: F.struct(
            x["start"].alias("start"), x["stop"].alias("stop"), x["label"].alias("label"), x["kind"].alias("kind"),
            (~F.exists(others, lambda other: _better(other, x))).alias("kept"))))

    return F.flatten(F.transform(places, judge))


def scan_licenses(docs: DataFrame, rules: list[Rule] = RULES, keywords: tuple[str, ...] = KEYWORDS) -> DataFrame:
    """One row per row of (doc_id, text): n_words and ``found``, the detections in order.

    A detection has its first word ``start`` and the word after its last one ``stop`` (words
    count from 0), a label, the kind of signature, and ``kept``, false if a better detection
    covers it.  Null and empty texts have no words.  Other columns of ``docs`` are left out.
    """
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    marked = docs.select("doc_id", text).withColumn("searched", _has_keyword(F.col("text"), keywords))
    plain = F.when(F.col("searched"), F.translate("text", CAPITALS, SMALL)).otherwise(F.col("text"))
    words = marked.withColumn("words", F.split(F.btrim(plain, F.lit(MARKS)), f"{GAP}+"))
    found = F.when(F.col("searched"), let(_places(F.col("words"), rules), _judged))
    n_words = F.when(F.col("words")[0] == "", 0).otherwise(F.size("words")).cast("long")
    return words.select("doc_id", n_words.alias("n_words"), F.coalesce(found, F.array()).alias("found"))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Labels of all ``documents``, with the places of the phrases that are always reported."""
    found, base = F.col("found"), F.col("base")
    scanned = scan_licenses(read(spark, root, "documents")).withColumn("base", F.filter(found, lambda x: x["kind"] == "base"))
    starts = F.transform(base, lambda x: x["start"].cast("long"))
    kept = F.filter(found, lambda x: x["kept"] | (x["kind"] == "base"))

    def names(items: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(items, lambda x: x["label"]))), ",")

    certainty = F.create_map(*[F.lit(x) for pair in CERTAINTY.items() for x in pair])
    score = F.coalesce(F.array_max(F.transform(kept, lambda x: certainty[x["kind"]])), F.lit(0.0))
    return scanned.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                          F.array_max(starts).alias("last_word"), names(base).alias("base_labels"), names(kept).alias("labels"),
                          score.alias("score"))

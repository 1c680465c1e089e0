"""Text quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a Spark expression over the whole text and every rule a range that its
measure must lie in, so the rules run inside the scan's own stage without user functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, words_of

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on be by this are or from at "
    "de la le et les des en un une du que qui est pour dans par sur "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine "
    "el y los se del las con no su para es al lo como").split()


class Rule(NamedTuple):
    """A measure must lie between ``low`` and ``high``, both included."""
    measure: str
    low: float
    high: float


#: Ratios are per word, or per line that has a word.
RULES = (
    Rule("word_length", 2, 16),
    Rule("symbol_ratio", 0, 0.1),
    Rule("stop_word_ratio", 0.04, 1),
    Rule("repeated_line_ratio", 0, 0.5),
    Rule("words_per_line", 2, 5000),
)

#: Words in a window that counts as repeated.
WINDOW = 8
#: Low bits that hold a window's position while windows are sorted by hash: enough for any array.
PLACE_BITS = 31


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words that the text has twice or more.

    Windows are sorted by hash, which brings equal ones together; those with an equal
    neighbour are then compared word by word.  Time grows with n log n for n words.
    """
    last = F.size(words) - WINDOW
    places = F.when(last > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    low = F.lit((1 << PLACE_BITS) - 1).cast("long")
    keys = F.transform(places, lambda at: F.xxhash64(F.slice(words, at + 1, WINDOW)).bitwiseAND(
        F.lit(-1 << PLACE_BITS).cast("long")).bitwiseOR(at.cast("long")))

    def alike(items: Column, same: Callable[[Column, Column], Column]) -> Column:
        return F.filter(items, lambda x, i: F.coalesce(same(x, F.get(items, i - 1)), F.lit(False))
                        | F.coalesce(same(x, F.get(items, i + 1)), F.lit(False)))

    likely = let(F.sort_array(keys), lambda found: alike(
        found, lambda a, b: F.shiftright(a, PLACE_BITS) == F.shiftright(b, PLACE_BITS)))
    spelled = F.transform(likely, lambda key: F.struct(
        F.array_join(F.slice(words, key.bitwiseAND(low).cast("int") + 1, WINDOW), " ").alias("window"),
        key.bitwiseAND(low).alias("at")))
    equal = let(F.sort_array(spelled), lambda found: alike(found, lambda a, b: a["window"] == b["window"]))
    start = F.struct(F.lit(-WINDOW).cast("long").alias("last"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(F.sort_array(F.transform(equal, lambda x: x["at"])), start, lambda done, at: F.struct(
        at.alias("last"), (done["total"] + F.least(F.lit(WINDOW).cast("long"), at - done["last"])).alias("total")),
        lambda done: done["total"])


def measures(text: Column) -> Column:
    """Counts of one text as a struct; a null text has no words."""
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0)
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    of_words = let(words_of(body), lambda x: F.struct(
        F.size(x).cast("long").alias("n_words"),
        F.length(F.array_join(x, "")).cast("long").alias("word_chars"),
        F.size(F.filter(x, lambda word: word.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        repeated_words(x).alias("n_repeat_words")))
    return F.struct(of_words.alias("words"), of_lines.alias("lines"),
                    F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept`` to each document.

    ``base_failed``: under 20 words, or over 30 % of them in repeated windows; so null and
    blank texts fail.  ``kept``: neither that nor any rule of the table rejects the text.
    Columns of ``docs`` with the same names are replaced.
    """
    names = {"n_words": "words", "word_chars": "words", "n_stop_words": "words", "n_repeat_words": "words",
             "n_lines": "lines", "n_dup_lines": "lines"}
    counted = docs.withColumn("_counts", measures(F.col(text)))
    counted = counted.withColumns({name: F.col(f"_counts.{part}.{name}") for name, part in names.items()} | {
        "n_symbols": F.col("_counts.n_symbols")}).drop("_counts")
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    ratios = {
        "word_length": F.col("word_chars") / words,
        "symbol_ratio": F.col("n_symbols") / words,
        "stop_word_ratio": F.col("n_stop_words") / words,
        "repeated_line_ratio": F.col("n_dup_lines") / lines,
        "words_per_line": F.col("n_words") / lines,
    }
    passed = F.lit(True)
    for rule in rules:
        passed &= ratios[rule.measure].between(rule.low, rule.high)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.withColumns({"base_failed": failed, "kept": ~failed & passed})


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for all ``documents``."""
    return judge(read(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, with their columns unchanged."""
    judged = judge(docs.select(F.struct("*").alias("row"), F.col("text").alias("text")))
    return judged.filter("kept").select("row.*")

"""Text expressions: person labels, literal searches, trigram similarity, natural order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def person(last, first) -> Column:
    """``last || ' ' || first``; NULL when either part is NULL."""
    return F.concat(_col(last), F.lit(" "), _col(first))


def initial_label(last, first) -> Column:
    """``last || ' ' || first letter of first || '.'`` (e.g. 'Ivanov I.')."""
    return F.concat(_col(last), F.lit(" "), F.substring(_col(first), 1, 1), F.lit("."))


def contains_exact(c, text: str) -> Column:
    """Literal, case-sensitive substring test; '%' and '_' are ordinary characters."""
    return _col(c).contains(F.lit(text))


def contains_any_case(c, text: str) -> Column:
    """Literal substring test after Unicode lower-casing both sides."""
    return F.lower(_col(c)).contains(F.lower(F.lit(text)))


# Word split used by trigram similarity: maximal runs of Unicode letters or digits.
_NON_WORD = r"[^\p{L}\p{N}]+"


def trigrams(c) -> Column:
    """Set (distinct array) of trigrams of a string.

    Lower-case, split into words, pad each word as two blanks + word + one blank and
    take every 3-character substring.  NULL input gives NULL.
    """
    words = F.filter(F.split(F.lower(_col(c)), _NON_WORD), lambda w: F.length(w) > 0)

    def word_grams(w: Column) -> Column:
        padded = F.concat(F.lit("  "), w, F.lit(" "))
        return F.transform(F.sequence(F.lit(1), F.length(w) + 1),
                           lambda i: F.substring(padded, i, 3))

    return F.array_distinct(F.flatten(F.transform(words, word_grams)))


def trigram_similarity(a: Column, b: Column) -> Column:
    """|A ∩ B| / |A ∪ B| of two trigram sets; 0 when both are empty, NULL if either is NULL."""
    union = F.size(F.array_union(a, b))
    inter = F.size(F.array_intersect(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(inter / union)


def natural_key(c) -> Column:
    """Sort key that compares digit runs as numbers ('G-9' before 'G-10').

    The name is cut at digit runs into (text, number) pairs compared in order.
    """
    texts = F.split(_col(c), r"\d+", -1)
    numbers = F.regexp_extract_all(_col(c), F.lit(r"(\d+)"), 1)
    return F.zip_with(texts, numbers,
                      lambda t, d: F.struct(t.alias("t"), d.cast("decimal(38,0)").alias("n")))

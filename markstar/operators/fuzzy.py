"""Trigram fuzzy search over the names of the mark star.

Similarity is scored once per dimension row (students, teachers, groups, subjects),
never per mark: only dimension rows scoring at least the threshold keep a score, and
the marks pick up the scores through the star joins they need anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import trigram_similarity, trigrams


def scored(dim: DataFrame, key: str, query: str, threshold: float, *columns: str,
           name: str) -> DataFrame:
    """Dimension keys with their best score over the columns, NULL under the threshold.

    Each column's similarity is computed once in its own projection; the threshold
    test then reads the column instead of repeating the expression.
    """
    q = trigrams(F.lit(query))  # constant: computed once per query
    sims = dim.select(key, *[trigram_similarity(q, trigrams(F.col(c))).alias(f"_sim{i}")
                             for i, c in enumerate(columns)])
    best = F.greatest(*[F.col(f"_sim{i}") for i in range(len(columns))]) if len(columns) > 1 \
        else F.col("_sim0")
    return (sims.select(key, best.alias("_best"))
                .select(key, F.when(F.col("_best") >= threshold, F.col("_best")).alias(name)))

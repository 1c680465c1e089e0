"""Column expressions shared by the operators (all native Spark, no Python UDFs)."""

from .numeric import (exact_mean, mean_gt, mean_round, ratio_round, diff_round)
from .text import (contains_any_case, contains_exact, initial_label, natural_key,
                   person, trigram_similarity, trigrams)
from .dates import iso_weekday, month_start, years_before

__all__ = [
    "exact_mean", "mean_gt", "mean_round", "ratio_round", "diff_round",
    "contains_any_case", "contains_exact", "initial_label", "natural_key", "person",
    "trigram_similarity", "trigrams", "iso_weekday", "month_start", "years_before",
]

"""Generic DataFrame operators: transforms, keyed aggregates, ranks and distributions."""

from lendsight.operators.aggregates import (
    cadence, category_counts, category_shares, decayed_sums, first_last_event, period_pivot, period_stats,
    period_totals,
)
from lendsight.operators.distribution import histogram, kernel_density, normal_qq
from lendsight.operators.ranking import exact_quantiles, rank_ranges, sorted_values, thin_ranks, top_entities, value_counts
from lendsight.operators.transforms import (
    attach_features, distinct_values, fill_missing, lookup, one_hot, outliers, split_by_checks,
)

__all__ = [
    "attach_features", "cadence", "category_counts", "category_shares", "decayed_sums", "distinct_values",
    "exact_quantiles", "fill_missing", "first_last_event", "histogram", "kernel_density", "lookup", "normal_qq",
    "one_hot", "outliers", "period_pivot", "period_stats", "period_totals", "rank_ranges", "sorted_values",
    "split_by_checks", "thin_ranks", "top_entities", "value_counts",
]

"""Reusable grouped steps built from DataFrame operations."""

from tradewind.operators.dedupe import keep_first
from tradewind.operators.joins import join_spread
from tradewind.operators.quantiles import exact_medians, select_ranks
from tradewind.operators.ranking import most_frequent, top_n
from tradewind.operators.steps import (
    count_by,
    drop_header_rows,
    filter_exact,
    filter_ignore_case,
    keep_valid_int,
    keep_valid_long,
    labelled_count,
    labelled_min_max,
    mean_by,
    merge_sum_counts,
    metrics_to_rows,
    min_max_by,
    order_by_country_year,
    order_by_key,
    project_key_measure,
    require_fields,
    require_float,
    sum_count_by,
    trim_columns,
)

__all__ = [
    "count_by",
    "drop_header_rows",
    "exact_medians",
    "filter_exact",
    "filter_ignore_case",
    "join_spread",
    "keep_first",
    "keep_valid_int",
    "keep_valid_long",
    "labelled_count",
    "labelled_min_max",
    "mean_by",
    "merge_sum_counts",
    "metrics_to_rows",
    "min_max_by",
    "most_frequent",
    "order_by_country_year",
    "order_by_key",
    "project_key_measure",
    "require_fields",
    "require_float",
    "select_ranks",
    "sum_count_by",
    "top_n",
    "trim_columns",
]

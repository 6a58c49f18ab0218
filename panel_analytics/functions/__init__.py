"""Column expressions shared by the operators."""

from panel_analytics.functions.expressions import (
    derived_ratio,
    derived_total,
    exact_mean,
    exact_sum,
    growth_pct,
    in_period_range,
    is_positive,
    is_valid_row,
    mean,
    round2,
    sorted_join,
    to_decimal,
    weighted_mean,
)

__all__ = ["derived_ratio", "derived_total", "exact_mean", "exact_sum", "growth_pct", "in_period_range",
           "is_positive", "is_valid_row", "mean", "round2", "sorted_join", "to_decimal", "weighted_mean"]

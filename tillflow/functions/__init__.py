"""Column expressions shared by the operators."""

from tillflow.functions.columns import (
    MONEY_SCALE,
    PRICE_SCALE,
    cents,
    exact_mean,
    exact_sum,
    from_units,
    iso_date,
    money_units,
    month_start,
    net_amount,
    utc_date,
    whole_half_even,
)

__all__ = [
    "MONEY_SCALE",
    "PRICE_SCALE",
    "cents",
    "exact_mean",
    "exact_sum",
    "from_units",
    "iso_date",
    "money_units",
    "month_start",
    "net_amount",
    "utc_date",
    "whole_half_even",
]

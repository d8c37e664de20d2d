"""Column-level functions: business metrics and value cleaning, all built-in expressions."""

from bourse.functions.cleaning import (
    finite_or_null,
    iso_date,
    run_time,
    utc_date,
    whole_volume,
)
from bourse.functions.metrics import (
    TIERS,
    daily_return_pct,
    market_cap_millions,
    market_cap_tier,
    round_price,
)

__all__ = [
    "TIERS",
    "daily_return_pct",
    "finite_or_null",
    "iso_date",
    "market_cap_millions",
    "market_cap_tier",
    "round_price",
    "run_time",
    "utc_date",
    "whole_volume",
]

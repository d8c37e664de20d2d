"""Business metrics of the staging models, as Column expressions.

``round`` here is Spark's ``round``: half away from zero, applied to the
shortest decimal form of the double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size tiers by market capitalisation in millions, first match wins; anything
# below the last bound, NULL and NaN included, is the fallback tier.
TIER_BOUNDS = (
    (200000, "Mega Cap"),
    (10000, "Large Cap"),
    (2000, "Mid Cap"),
    (300, "Small Cap"),
)
FALLBACK_TIER = "Micro Cap"
TIERS = tuple(t for _, t in TIER_BOUNDS) + (FALLBACK_TIER,)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_price(c, places: int = 2) -> Column:
    """A price rounded to cents."""
    return F.round(_col(c), places)


def daily_return_pct(open_, close) -> Column:
    """Open-to-close change in percent of the open, rounded to 4 places; NULL for a zero or NULL open.

    Divides before multiplying by 100, and never raises on a zero divisor.
    """
    o, c = _col(open_), _col(close)
    return F.round(F.try_divide(c - o, F.when(o != 0, o)) * F.lit(100), 4)


def market_cap_millions(c) -> Column:
    """Market capitalisation, already in millions, rounded to 2 places (no scaling)."""
    return F.round(_col(c), 2)


def market_cap_tier(c) -> Column:
    """Size tier of an unrounded market cap; NULL and NaN fall through to the fallback tier."""
    c = _col(c)
    valid = c.isNotNull() & ~F.isnan(c)
    expr = None
    for bound, label in TIER_BOUNDS:
        cond = valid & (c >= F.lit(float(bound)))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(FALLBACK_TIER)

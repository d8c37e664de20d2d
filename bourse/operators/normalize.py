"""Feed normalisation: provider payload rows onto the raw table schemas.

Nothing is filtered here; bad values become NULL instead of raising, so a
single NaN or empty string never aborts a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.cleaning import finite_or_null, is_finite, iso_date, not_nan, whole_volume

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
NORMALIZED_PRICE_COLUMNS = (
    "ticker", "trade_date", "open_price", "high_price", "low_price", "close_price", "volume",
    "file_id", "run_date",
)


def adjusted_prices(bars: DataFrame) -> dict:
    """Split- and dividend-adjusted open, high, low and close as Columns.

    Where ``adj_close`` is finite, the factor ``adj_close / close`` (NULL for a
    zero, NULL or NaN close) scales open, high and low, and close becomes
    ``adj_close``.  Elsewhere the raw prices stay.
    """
    close = F.col("close")
    adj = F.col("adj_close")
    usable = is_finite(adj)
    factor = F.when(close.isNotNull() & ~F.isnan(close) & (close != 0), F.try_divide(adj, close))
    out = {}
    for raw, name in (("open", "open_price"), ("high", "high_price"), ("low", "low_price")):
        out[name] = F.when(usable, F.col(raw) * factor).otherwise(F.col(raw))
    out["close_price"] = F.when(usable, adj).otherwise(close)
    return out


def normalize_prices(bars: DataFrame, keep=()) -> DataFrame:
    """Provider bars as typed price records, one row per input row.

    Adjusts for splits and dividends first, then turns NULL, NaN and infinite
    prices into NULL and rounds the others half to even at 6 places; volume is
    truncated toward zero to a whole number.  ``trade_date`` is the calendar
    date of ``bar_ts``.  Columns named in ``keep`` are passed through.
    """
    adj = adjusted_prices(bars)
    adjusted = bars.select(
        "ticker", F.to_date("bar_ts").alias("trade_date"),
        *[adj[name].alias(name) for name in PRICE_COLUMNS],
        whole_volume("volume").alias("volume"), "file_id", "run_date", *keep,
    )
    return adjusted.select(
        "ticker", "trade_date",
        *[F.bround(finite_or_null(name), 6).alias(name) for name in PRICE_COLUMNS],
        "volume", "file_id", "run_date", *keep,
    )


def normalize_profiles(payloads: DataFrame, keep=()) -> DataFrame:
    """Profile payloads mapped onto the raw profile columns, one row per payload.

    Text is kept exactly; market cap (already in millions) only loses NaN; the
    IPO text becomes a DATE or NULL.
    """
    return payloads.select(
        "file_id",
        "ticker",
        F.col("name").alias("company_name"),
        F.col("industry").alias("sector"),
        "exchange",
        not_nan("market_capitalization").alias("market_cap"),
        "country",
        "currency",
        F.col("logo").alias("logo_url"),
        iso_date("ipo").alias("ipo_date"),
        "weburl",
        "run_date",
        *keep,
    )


def normalize_statements(rows: DataFrame) -> DataFrame:
    """Statement payload rows mapped onto the raw statement columns with a typed fiscal date."""
    return rows.select(
        "file_id",
        "ticker",
        iso_date("date").alias("fiscal_date"),
        F.col("calendar_year").alias("fiscal_year"),
        "period",
        "revenue",
        "gross_profit",
        "operating_income",
        "net_income",
        "eps",
        "ebitda",
        "run_date",
    )

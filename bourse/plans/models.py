"""The four models: staged prices and profiles, the company dimension and the price fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.metrics import daily_return_pct, market_cap_millions, market_cap_tier, round_price
from bourse.operators.incremental import merge_on_keys
from bourse.schemas import DIM_COMPANY, FCT_STOCK_PRICES, STG_COMPANY_PROFILES, STG_STOCK_PRICES
from bourse.session import checked_broadcast, rows_bound

STG_PRICE_COLUMNS = [f.name for f in STG_STOCK_PRICES.fields]
STG_PROFILE_COLUMNS = [f.name for f in STG_COMPANY_PROFILES.fields]
DIM_COLUMNS = [f.name for f in DIM_COMPANY.fields]
FCT_COLUMNS = [f.name for f in FCT_STOCK_PRICES.fields]
FACT_KEYS = ["ticker", "trade_date"]


def _audit():
    return [
        F.col("_source").alias("source_system"),
        F.col("_extracted_at").alias("extracted_at"),
        F.col("_loaded_at").alias("loaded_at"),
    ]


def stg_stock_prices(raw_prices: DataFrame) -> DataFrame:
    """Staged prices: rows with a positive unrounded close, prices rounded to cents, open-to-close return.

    The return is computed from the unrounded raw prices in the same
    ``select`` as the rounding, so the rounded values never feed it.  No
    deduplication.
    """
    return raw_prices.where(F.col("close_price") > 0).select(
        "ticker",
        "trade_date",
        round_price("open_price").alias("open_price"),
        round_price("high_price").alias("high_price"),
        round_price("low_price").alias("low_price"),
        round_price("close_price").alias("close_price"),
        "volume",
        daily_return_pct("open_price", "close_price").alias("daily_return_pct"),
        *_audit(),
    )


def stg_company_profiles(raw_profiles: DataFrame) -> DataFrame:
    """Staged profiles: rows with a ticker, market cap rounded, size tier from the unrounded cap, no URLs."""
    return _keep_bound(raw_profiles, raw_profiles.where(F.col("ticker").isNotNull()).select(
        "ticker",
        "company_name",
        "sector",
        "exchange",
        "country",
        "currency",
        "ipo_date",
        market_cap_millions("market_cap").alias("market_cap_millions"),
        market_cap_tier("market_cap").alias("market_cap_tier"),
        *_audit(),
    ))


def _keep_bound(source: DataFrame, derived: DataFrame) -> DataFrame:
    """A row-preserving or filtering projection keeps the source's proven row bound."""
    bound = rows_bound(source)
    if bound is not None:
        derived._bourse_rows = bound
    return derived


def dim_company(stg_profiles: DataFrame) -> DataFrame:
    """The company dimension: staged profiles as they are, one row per ticker, no history."""
    return _keep_bound(stg_profiles, stg_profiles.select(*DIM_COLUMNS))


def enrich_prices(stg_prices: DataFrame, stg_profiles: DataFrame) -> DataFrame:
    """Left join on exact ticker adding sector and size tier; unmatched prices keep NULLs.

    The profile side has one row per company, so after a size check it is
    broadcast and the price side is never shuffled.
    """
    company = checked_broadcast(_keep_bound(stg_profiles, stg_profiles.select("ticker", "sector", "market_cap_tier")))
    return stg_prices.join(company, "ticker", "left").select(*FCT_COLUMNS)


def fct_stock_prices(stg_prices: DataFrame, stg_profiles: DataFrame) -> DataFrame:
    """Price fact, full build."""
    return enrich_prices(stg_prices, stg_profiles)


def fct_stock_prices_increment(stg_prices: DataFrame, stg_profiles: DataFrame, existing: DataFrame | None) -> DataFrame:
    """The fact after an incremental run: later days enriched with current profiles, merged on key.

    Only staged rows strictly after the existing fact's latest date (over all
    tickers) are taken; an absent or empty fact takes everything.  Existing
    rows keep the sector and tier they were loaded with.
    """
    if existing is None:
        return fct_stock_prices(stg_prices, stg_profiles)
    mark = existing.agg(F.max("trade_date")).first()[0]
    new = stg_prices if mark is None else stg_prices.where(F.col("trade_date") > F.lit(mark))
    return merge_on_keys(existing.select(*FCT_COLUMNS), enrich_prices(new, stg_profiles), FACT_KEYS)

"""Provider feeds as sources: the bars, profiles and statements a load consumes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.operators.universe import in_universe
from bourse.operators.versions import latest_bars, pick_greatest
from bourse.sources.landing import PRICE_DATASET, PROFILE_DATASET, STATEMENT_DATASET, Landing, non_empty_profile, with_arrival

PRICE_SOURCE_COLUMNS = ["ticker", "bar_ts", "trade_date", "open", "high", "low", "close", "adj_close", "volume",
                        "file_id", "run_date"]
PROFILE_SOURCE_COLUMNS = ["ticker", "file_id", "name", "industry", "exchange", "market_capitalization", "country",
                          "currency", "logo", "ipo", "weburl", "run_date"]
STATEMENT_SOURCE_COLUMNS = ["file_id", "ticker", "date", "calendar_year", "period", "revenue", "gross_profit",
                            "operating_income", "net_income", "eps", "ebitda", "run_date"]


def price_source(bars: DataFrame, universe: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Bars of the requested tickers with trade dates in ``[start, end)``, as landed.

    The date range is also stated on ``bar_ts`` itself so that it reaches the
    Parquet scan as a pushed filter.
    """
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end, dt.time())
    rows = bars.where((F.col("bar_ts") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("bar_ts") < F.lit(hi).cast("timestamp_ntz")))
    rows = rows.withColumn("trade_date", F.to_date("bar_ts"))
    rows = rows.where((F.col("trade_date") >= F.lit(start)) & (F.col("trade_date") < F.lit(end)))
    return in_universe(rows, universe).select(*PRICE_SOURCE_COLUMNS)


def profile_source(landing: Landing, universe: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The latest non-empty profile payload of each requested ticker, unchanged."""
    p = landing.profile_payloads()
    if as_of is not None:
        p = p.where(F.col("run_date") <= F.lit(as_of))
    p = in_universe(p.where(non_empty_profile(p)), universe)
    p = with_arrival(p, landing.file_arrivals(PROFILE_DATASET))
    keep = [c for c in PROFILE_SOURCE_COLUMNS if c != "ticker"]
    return pick_greatest(p, ["ticker"], ["run_date", "landed_at", "file_id"], keep).select(*PROFILE_SOURCE_COLUMNS)


def statement_source(landing: Landing, universe: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Every row of each requested ticker's latest non-empty statement fetch, unchanged."""
    s = landing.statement_payloads()
    if as_of is not None:
        s = s.where(F.col("run_date") <= F.lit(as_of))
    s = in_universe(s, universe)
    fetches = with_arrival(s.select("ticker", "file_id", "run_date").distinct(), landing.file_arrivals(STATEMENT_DATASET))
    latest = pick_greatest(fetches, ["ticker"], ["run_date", "landed_at", "file_id"], ["file_id"])
    return s.join(latest.select("file_id"), "file_id", "left_semi").select(*STATEMENT_SOURCE_COLUMNS)


def point_in_time_bars(landing: Landing, prices: DataFrame, as_of) -> DataFrame:
    """Current bars as known at a past UTC instant: files landed later have no effect."""
    instant = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    micros = int(instant.timestamp() * 1_000_000)
    cutoff_day = instant.astimezone(dt.timezone.utc).date()
    arrivals = landing.file_arrivals(PRICE_DATASET).where(F.unix_micros("landed_at") <= F.lit(micros))
    known = prices.where(F.col("trade_date") <= F.lit(cutoff_day)).join(arrivals.select("file_id"), "file_id", "left_semi")
    return latest_bars(known, arrivals)

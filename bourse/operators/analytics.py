"""Market analytics over the price fact and the company dimension.

Per-ticker time-series windows run on the fact reduced to one row per ticker
and day, so a window partition holds at most one row per trading day of that
ticker: its size is bounded by the calendar, never by how often a hot symbol
was re-delivered.  Per-day rankings use ``row_number`` filters, which Spark
turns into a partial top-k before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.session import checked_broadcast

TRADING_DAYS_PER_YEAR = 252


def one_row_per_day(fact: DataFrame, order: Sequence[str] = ("close_price", "volume")) -> DataFrame:
    """The fact with one row per (ticker, trade_date): greatest close (NULL last), then greatest volume."""
    rest = [c for c in fact.columns if c not in ("ticker", "trade_date")]
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest]))
    return fact.groupBy("ticker", "trade_date").agg(best.alias("_b")).select(
        "ticker", "trade_date", *[F.col(f"_b.{c}").alias(c) for c in rest]
    )


def _by_ticker():
    return Window.partitionBy("ticker").orderBy("trade_date")


def close_to_close_returns(fact: DataFrame) -> DataFrame:
    """Day-over-day close return per ticker, next to the open-to-close return."""
    w = _by_ticker()
    daily = one_row_per_day(fact)
    prev_close = F.lag("close_price").over(w)
    prev_date = F.lag("trade_date").over(w)
    out = daily.select(
        "ticker", "trade_date", "close_price",
        prev_date.alias("prev_trade_date"), prev_close.alias("prev_close"), "daily_return_pct",
    )
    pc = F.col("prev_close")
    return out.select(
        "ticker", "trade_date", "close_price", "prev_trade_date", "prev_close",
        F.datediff("trade_date", "prev_trade_date").alias("gap_days"),
        (F.try_divide(F.col("close_price") - pc, F.when(pc != 0, pc)) * 100).alias("return_pct"),
        "daily_return_pct",
    )


def moving_averages(fact: DataFrame, windows: Sequence[int] = (20, 50)) -> DataFrame:
    """Row-based moving averages of the close (NULL until the ticker has enough rows)."""
    w = _by_ticker()
    daily = one_row_per_day(fact)
    n = F.row_number().over(w)
    cols = ["ticker", "trade_date", "close_price"]
    for k in windows:
        cols.append(F.when(n >= k, F.avg("close_price").over(w.rowsBetween(-(k - 1), 0))).alias(f"ma_{k}"))
    return daily.select(*cols)


def rolling_volatility(fact: DataFrame, window: int = 20) -> DataFrame:
    """Sample standard deviation of the daily return over the last ``window`` rows, and annualised."""
    w = _by_ticker()
    daily = one_row_per_day(fact)
    vol = F.when(F.row_number().over(w) >= window,
                 F.stddev_samp("daily_return_pct").over(w.rowsBetween(-(window - 1), 0)))
    return daily.select("ticker", "trade_date", vol.alias(f"vol_{window}")).withColumn(
        f"vol_{window}_annual", F.col(f"vol_{window}") * F.sqrt(F.lit(float(TRADING_DAYS_PER_YEAR)))
    )


def drawdowns(fact: DataFrame) -> DataFrame:
    """Each ticker's largest peak-to-trough fall of the close, with the peak and trough dates."""
    rows = fact.where(F.col("close_price") > 0).select("ticker", "trade_date", "close_price")
    upto = _by_ticker().rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("ticker")
    peak = F.max("close_price").over(upto)
    rows = rows.withColumn("peak", peak)
    rows = rows.withColumn("dd", (F.col("peak") - F.col("close_price")) / F.col("peak") * 100)
    rows = rows.withColumn("max_dd", F.max("dd").over(whole))
    rows = rows.withColumn("trough_date", F.min(F.when(F.col("dd") == F.col("max_dd"), F.col("trade_date"))).over(whole))
    at_trough = (F.col("trade_date") == F.col("trough_date")) & (F.col("dd") == F.col("max_dd"))
    rows = rows.withColumn("trough_close", F.min(F.when(at_trough, F.col("close_price"))).over(whole))
    rows = rows.withColumn("trough_peak", F.max(F.when(at_trough, F.col("peak"))).over(whole))
    is_peak = (F.col("trade_date") <= F.col("trough_date")) & (F.col("close_price") == F.col("trough_peak"))
    return rows.groupBy("ticker").agg(
        F.first("max_dd").alias("max_drawdown_pct"),
        F.min(F.when(is_peak, F.col("trade_date"))).alias("peak_date"),
        F.first("trough_peak").alias("peak_close"),
        F.first("trough_date").alias("trough_date"),
        F.first("trough_close").alias("trough_close"),
    )


def fifty_two_week_range(fact: DataFrame, days: int = 365) -> DataFrame:
    """52-week high and low per ticker as of its latest day, and the last close's distance below the high."""
    last = F.max("trade_date").over(Window.partitionBy("ticker"))
    rows = fact.select("ticker", "trade_date", "high_price", "low_price", "close_price").withColumn("last_date", last)
    inside = (F.col("trade_date") > F.date_sub("last_date", days)) & (F.col("trade_date") <= F.col("last_date"))
    agg = rows.groupBy("ticker").agg(
        F.max("last_date").alias("last_date"),
        F.max(F.when(F.col("trade_date") == F.col("last_date"), F.col("close_price"))).alias("last_close"),
        F.max(F.when(inside, F.col("high_price"))).alias("high_52w"),
        F.min(F.when(inside, F.col("low_price"))).alias("low_52w"),
    )
    h = F.col("high_52w")
    return agg.withColumn(
        "pct_below_high", F.try_divide(h - F.col("last_close"), F.when(h != 0, h)) * 100
    )


def top_movers(fact: DataFrame, k: int = 5) -> DataFrame:
    """Each day's ``k`` biggest gainers and losers by daily return; ties go to the smaller ticker."""
    daily = one_row_per_day(fact)
    r = F.col("daily_return_pct")
    cols = ["trade_date", "ticker", "sector", "market_cap_tier", "daily_return_pct"]
    gain_w = Window.partitionBy("trade_date").orderBy(r.desc(), F.col("ticker").asc())
    loss_w = Window.partitionBy("trade_date").orderBy(r.asc(), F.col("ticker").asc())
    gains = daily.where(r > 0).select(*cols, F.lit("gain").alias("direction"), F.row_number().over(gain_w).alias("rank"))
    losses = daily.where(r < 0).select(*cols, F.lit("loss").alias("direction"), F.row_number().over(loss_w).alias("rank"))
    out = gains.where(F.col("rank") <= k).unionByName(losses.where(F.col("rank") <= k))
    return out.select("trade_date", "direction", F.col("rank").cast("int").alias("rank"), "ticker", "sector",
                      "market_cap_tier", "daily_return_pct")


def volume_leaders(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most traded tickers of each calendar month."""
    monthly = (
        fact.withColumn("month", F.trunc("trade_date", "month"))
        .groupBy("month", "ticker")
        .agg(F.sum("volume").alias("total_volume"), F.count_distinct("trade_date").alias("days"))
        .where(F.col("total_volume").isNotNull())
    )
    w = Window.partitionBy("month").orderBy(F.col("total_volume").desc(), F.col("ticker").asc())
    return (
        monthly.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int").alias("rank"), "ticker",
                F.col("total_volume").cast("long").alias("total_volume"), F.col("days").cast("long").alias("days"))
    )


def segment_daily_summary(fact: DataFrame) -> DataFrame:
    """Daily breadth and average return per sector, per size tier, and for the whole market.

    Rows are first added up per ticker and day, which tells whether a ticker is new to a
    segment.  Only these sums are expanded into their three segments, and adding them
    up needs one small state per day and segment instead of one per ticker.
    """
    r, sums = F.col("daily_return_pct"), ["rows", "advancers", "decliners", "returns", "return_sum", "volume"]
    per_ticker = (
        fact.select("trade_date", "ticker", "sector", "market_cap_tier", "daily_return_pct", "volume")
        .repartition("trade_date", "ticker")
        .groupBy("trade_date", "ticker", "sector", "market_cap_tier")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(r > 0).alias("advancers"),
            F.count_if(r < 0).alias("decliners"),
            F.count(r).alias("returns"),
            F.sum(r).alias("return_sum"),
            F.sum("volume").alias("volume"),
        )
    )
    # At most one part per sector and tier that the ticker has on the day.
    days = per_ticker.groupBy("trade_date", "ticker").agg(F.collect_list(F.struct("sector", "market_cap_tier", *sums)).alias("parts"))

    def level(name: str, segment: Callable[[Column], Column]) -> Column:
        def row(part: Column, i: Column) -> Column:
            seen = F.exists(F.slice("parts", F.lit(1), i), lambda other: segment(other).eqNullSafe(segment(part)))
            new = (F.col("ticker").isNotNull() & ~seen).cast("long")
            return F.struct(F.lit(name).alias("level"), segment(part).alias("segment"), new.alias("new"), *[part[c].alias(c) for c in sums])

        return F.transform("parts", row)

    segments = F.concat(level("sector", lambda p: p["sector"]), level("tier", lambda p: p["market_cap_tier"]),
                        level("all", lambda p: F.lit(None).cast("string")))
    return (
        days.select("trade_date", F.inline(segments))
        .groupBy("trade_date", "level", "segment")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("new").alias("tickers"),
            F.sum("advancers").alias("advancers"),
            F.sum("decliners").alias("decliners"),
            F.try_divide(F.sum("return_sum"), F.sum("returns")).alias("avg_return_pct"),
            F.sum("volume").cast("long").alias("total_volume"),
        )
    )


def sector_cap_weighted_returns(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Daily equal-weighted and market-cap-weighted return per sector (current caps)."""
    caps = checked_broadcast(dim.select("ticker", "market_cap_millions"))
    rows = fact.where(F.col("daily_return_pct").isNotNull()).select("trade_date", "sector", "ticker", "daily_return_pct")
    rows = rows.join(caps, "ticker", "left")
    cap = F.col("market_cap_millions")
    weighted = F.when(cap > 0, F.col("daily_return_pct") * cap)
    return rows.groupBy("trade_date", "sector").agg(
        F.count_distinct("ticker").alias("tickers"),
        F.avg("daily_return_pct").alias("equal_weighted_pct"),
        F.try_divide(F.sum(weighted), F.sum(F.when(cap > 0, cap))).alias("cap_weighted_pct"),
    )


def tier_distribution(dim: DataFrame) -> DataFrame:
    """Companies, total and median market cap per size tier and sector."""
    cap = F.col("market_cap_millions")
    return dim.groupBy("market_cap_tier", "sector").agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum(cap).alias("total_cap_millions"),
        F.median(cap).alias("median_cap_millions"),
    )


def approx_return_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of the daily return per sector.

    ``percentile_approx`` keeps a mergeable sketch per group, so the whole fact
    is summarised in one pass with partial aggregation; ``n`` is exact.
    """
    qs = [0.01, 0.25, 0.5, 0.75, 0.99]
    rows = fact.where(F.col("daily_return_pct").isNotNull())
    agg = rows.groupBy("sector").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("daily_return_pct", qs, accuracy).alias("_q"),
    )
    names = ["p01", "p25", "p50", "p75", "p99"]
    return agg.select("sector", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def market_beta(returns: DataFrame) -> DataFrame:
    """Beta and correlation of each ticker's daily returns with the plain mean return of all tickers.

    Both are NULL where the market stood still on all of a ticker's days, or there are fewer than two;
    the correlation also where the ticker's return never changes.
    """
    rows = returns.where(F.col("return_pct").isNotNull()).select("ticker", "trade_date", "return_pct")
    # One row per trading day: bounded by the calendar.
    market = F.broadcast(rows.groupBy("trade_date").agg(F.avg("return_pct").alias("market")))
    of = rows.join(market, "trade_date").groupBy("ticker").agg(
        F.count("*").alias("days"), F.covar_pop("return_pct", "market").alias("together"), F.var_pop("market").alias("spread"),
        F.var_pop("return_pct").alias("own_spread"), (F.min("market") < F.max("market")).alias("market_moves"),
        (F.min("return_pct") < F.max("return_pct")).alias("moves"))
    return of.select("ticker", "days", F.when(F.col("market_moves"), F.try_divide(F.col("together"), F.col("spread"))).alias("beta"),
                     F.when(F.col("market_moves") & F.col("moves"), F.try_divide(F.col("together"), F.sqrt(F.col("spread") * F.col("own_spread")))).alias("correlation"))


#: Maximum drawdown per ticker as one statement over a view ``{fact}``.  It works from each day's highest and
#: lowest close and finds peak dates by a join, to compare ``drawdowns`` against.
MAXIMUM_DRAWDOWN_SQL = """
WITH days AS (
    SELECT ticker, trade_date, max(close_price) AS highest, min(close_price) AS lowest
    FROM {fact} WHERE close_price > 0 GROUP BY ticker, trade_date
), falls AS (
    SELECT *, max(highest) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak FROM days
), worst AS (
    SELECT ticker, max_by(struct(trade_date, lowest, peak, fall), struct(fall, -unix_date(trade_date))) AS w
    FROM (SELECT *, (peak - lowest) / peak * 100 AS fall FROM falls) GROUP BY ticker
)
SELECT worst.ticker, max(w.fall) AS max_drawdown_pct, min(days.trade_date) AS peak_date, max(w.peak) AS peak_close,
       max(w.trade_date) AS trough_date, max(w.lowest) AS trough_close
FROM worst JOIN days ON days.ticker = worst.ticker AND days.highest = w.peak AND days.trade_date <= w.trade_date
GROUP BY worst.ticker
"""

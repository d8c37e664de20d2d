"""Monthly bars of the price fact, and what portfolios of past winners and losers earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.analytics import one_row_per_day

PORTFOLIOS = 5


def monthly_bars(fact: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and days per ticker and month, with the return on the month before.

    The open is the first that is known.  The return is NULL where the ticker has no row in the
    calendar month before, or closed it at 0.
    """
    days = one_row_per_day(fact, ("close_price", "volume", "open_price", "high_price", "low_price"))
    bars = days.groupBy("ticker", F.trunc("trade_date", "month").alias("month")).agg(
        F.min_by("open_price", F.when(F.col("open_price").isNotNull(), F.col("trade_date"))).alias("open_price"),
        F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"),
        F.max_by("close_price", "trade_date").alias("close_price"), F.sum("volume").alias("volume"), F.count("*").alias("days"))
    line = Window.partitionBy("ticker").orderBy("month")
    before = F.when(F.lag("month").over(line) == F.add_months("month", -1), F.lag("close_price").over(line))
    bars = bars.withColumn("before", before)
    change = F.try_divide(F.col("close_price") - F.col("before"), F.col("before")) * 100
    return bars.select(*[c for c in bars.columns if c != "before"], change.alias("return_pct"))


def momentum_portfolios(months: DataFrame, portfolios: int = PORTFOLIOS) -> DataFrame:
    """Monthly return and growth of portfolios formed by each ticker's return over the twelve months before.

    For a month, the tickers with a close one and thirteen months earlier are ranked by the change between
    the two and dealt into equal ``portfolios``, the winners first.  A ticker without a close in the month
    counts as unchanged.  ``value`` is what 100 had grown to.  A month ranks at most every ticker once.
    """
    closes = months.where("close_price > 0").select("ticker", "month", "close_price")
    last = closes.agg(F.max("month")).first()[0]

    def ahead(n: int, name: str) -> DataFrame:
        return closes.select("ticker", F.add_months("month", n).alias("month"), F.col("close_price").alias(name))

    held = ahead(1, "recent").join(ahead(13, "old"), ["ticker", "month"]).where(F.col("month") <= F.lit(last))
    ranked = held.join(closes, ["ticker", "month"], "left").withColumn(
        "number", F.row_number().over(Window.partitionBy("month").orderBy(F.desc(F.col("recent") / F.col("old")), "ticker")))
    n = F.count("*").over(Window.partitionBy("month"))
    dealt = ranked.withColumn("portfolio", (1 + F.floor(portfolios * (F.col("number") - 1) / n)).cast("int"))
    earned = F.coalesce((F.col("close_price") / F.col("recent") - 1) * 100, F.lit(0.0))
    out = dealt.groupBy("month", "portfolio").agg(F.count("*").alias("tickers"), F.avg(earned).alias("return_pct"))
    growth = F.product(1 + F.col("return_pct") / 100).over(Window.partitionBy("portfolio").orderBy("month"))
    return out.withColumn("value", 100 * growth)

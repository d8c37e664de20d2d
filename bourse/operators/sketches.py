"""Approximate and sampled views of the price feed: one pass, mergeable state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size (log2 of buckets): about 0.8 % relative error; small
# cardinalities are counted exactly before the sketch switches to HLL mode.
HLL_LG_K = 14


def approx_distinct_tickers_daily(bars: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct tickers per trade date, from a mergeable HLL sketch per day."""
    return (
        bars.groupBy(F.to_date("bar_ts").alias("trade_date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("ticker", lg_k)).alias("approx_tickers"))
        .select("trade_date", F.col("approx_tickers").cast("long").alias("approx_tickers"))
    )


def top_tickers_by_rows(bars: DataFrame, k: int = 10, share: float = 0.05) -> DataFrame:
    """The ``k`` heaviest tickers by delivered rows, and every other that holds ``share`` of all rows.

    Counting is a partial aggregation: each task keeps one counter per ticker it
    sees and only those counters are shuffled, so the counts carry no error.
    Ties go to the smaller ticker.
    """
    counts = bars.groupBy("ticker").agg(F.count(F.lit(1)).cast("long").alias("approx_rows"))
    heavy = counts.where(F.col("approx_rows") >= share * bars.count())
    return counts.orderBy(F.col("approx_rows").desc(), F.col("ticker").asc()).limit(k).union(heavy).distinct()


def sampled_rows(df: DataFrame, fraction: float = 0.001, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample: each row kept independently with probability ``fraction``.

    A hash of the seed, the row's values and its number among identical rows decides,
    so the same data gives the same sample however it is partitioned.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    each = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    draw = F.pmod(F.xxhash64(F.lit(seed), "_copy", *df.columns), F.lit(1 << 53)) / float(1 << 53)
    return each.where(draw < fraction).select(*df.columns)

"""Batch forms of the arrival-order views the streams maintain.

Each gives, for the whole landing zone at once, the table its stream ends
with, so a stream can be checked against (or rebuilt from) a batch job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.cleaning import run_time, utc_date
from bourse.operators.normalize import normalize_profiles
from bourse.operators.universe import in_universe
from bourse.operators.versions import pick_greatest, pick_least
from bourse.plans.loads import PROFILE_ATTRS, RAW_PROFILE_COLUMNS
from bourse.schemas import PROFILE_SOURCE
from bourse.sources.landing import non_empty_profile, with_arrival

RAW_BAR_COLUMNS = ["ticker", "bar_ts", "open", "high", "low", "close", "adj_close", "volume", "file_id", "run_date"]


def latest_close(latest: DataFrame) -> DataFrame:
    """Per ticker, its newest day in the current bars, with that day's close and file."""
    return pick_greatest(latest, ["ticker"], ["trade_date"], ["trade_date", "close_price", "file_id"]).select(
        "ticker", F.col("trade_date").alias("last_trade_date"), "close_price", "file_id"
    )


def quality_counts(prices: DataFrame, by: Sequence[str] = ("run_date",)) -> DataFrame:
    """Data-quality counters of normalised price rows per run date."""
    o, c, v = F.col("open_price"), F.col("close_price"), F.col("volume")
    return prices.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("file_id").alias("files"),
        F.count_if(c.isNull()).alias("null_close"),
        F.count_if(c <= 0).alias("non_positive_close"),
        F.count_if(o == 0).alias("zero_open"),
        F.count_if(v.isNull()).alias("null_volume"),
        F.count_if(v <= 0).alias("non_positive_volume"),
        F.count_if((o != 0) & (F.abs(c - o) / F.abs(o) > 0.75)).alias("big_moves"),
    )


def profiles_in_landing_order(payloads: DataFrame, arrivals: DataFrame, universe: DataFrame) -> DataFrame:
    """The profile table upserted in landing order: last payload's attributes, first payload's stamp."""
    rows = in_universe(payloads.where(non_empty_profile(payloads)), universe)
    norm = with_arrival(normalize_profiles(rows), arrivals)
    last = pick_greatest(norm, ["ticker"], ["landed_at", "file_id"], PROFILE_ATTRS + ["run_date"])
    first = pick_least(norm, ["ticker"], ["landed_at", "file_id"], ["run_date"]).withColumnRenamed("run_date", "first_run")
    return last.join(first, "ticker").select(
        "ticker", *PROFILE_ATTRS, run_time("first_run").alias("_extracted_at"), run_time("run_date").alias("_loaded_at"),
        F.lit(PROFILE_SOURCE).alias("_source"),
    ).select(*RAW_PROFILE_COLUMNS)


def newest_days(bars: DataFrame) -> DataFrame:
    """The newest trade date of each landed file: ``file_id``, ``landed_at`` and ``newest``."""
    return bars.groupBy("file_id", "landed_at").agg(F.max(F.to_date("bar_ts")).alias("newest"))


def late_bars_of_files(bars: DataFrame, files: DataFrame) -> DataFrame:
    """Bars dated on or before the newest day of every earlier-landed file (landing time, file id).

    ``files`` has the newest day of all files so far, as ``newest_days`` gives it, and ``bars`` those
    of some of them.  The mark of a file combines the newest day of all earlier landing days (a
    running maximum over one row per landing day, bounded by the calendar) with
    the newest day of the earlier files of its own landing day (a window per
    landing day), so no step orders all files in one task.
    """
    files = files.withColumn("landed_day", utc_date("landed_at"))
    days = files.groupBy("landed_day").agg(F.max("newest").alias("day_newest"))
    before = F.max("day_newest").over(Window.orderBy("landed_day").rowsBetween(Window.unboundedPreceding, -1))
    days = F.broadcast(days.select("landed_day", before.alias("before_day")))
    within = F.max("newest").over(
        Window.partitionBy("landed_day").orderBy("landed_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    marks = files.withColumn("within_day", within).join(days, "landed_day").select(
        "file_id", F.greatest("before_day", "within_day").alias("mark")
    )
    rows = bars.dropDuplicates(RAW_BAR_COLUMNS).withColumn("trade_date", F.to_date("bar_ts"))
    return rows.join(marks, "file_id").where(F.col("trade_date") <= F.col("mark")).select(
        "ticker", "trade_date", "file_id", "mark"
    )


def late_bar_alerts(bars: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Late bars of a whole landing zone; ``arrivals`` is ``(file_id, landed_at)``."""
    landed = with_arrival(bars, arrivals)
    return late_bars_of_files(landed, newest_days(landed))

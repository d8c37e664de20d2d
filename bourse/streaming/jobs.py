"""The streaming jobs: catch-up price merge, latest close, profile upserts, quality counters, late-bar alerts.

Each job takes a stream of landed files and the folder it works in, processes what
has landed since its last run, and returns its table as it then stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.cleaning import run_time
from bourse.operators.arrivals import late_bars_of_files, newest_days, quality_counts
from bourse.operators.normalize import normalize_prices, normalize_profiles
from bourse.operators.universe import in_universe
from bourse.operators.versions import BAR_KEY, BAR_VALUES, pick_greatest
from bourse.plans.loads import PROFILE_ATTRS, RAW_PROFILE_COLUMNS
from bourse.schemas import PROFILE_SOURCE
from bourse.sources.landing import non_empty_profile
from bourse.sources.tables import TableStore, with_month

MONTH = "trade_month"
BAR_ORDER = ["landed_at", "file_id", "close_price", "volume", "open_price", "high_price", "low_price"]


class Feed:
    """The rows of a landed stream, appended to a log under ``root`` batch by batch, and the tables made from them."""

    def __init__(self, landed: DataFrame, root: str):
        self.landed = landed
        self.root = root
        self.tables = TableStore(landed.sparkSession, root)

    def append(self) -> None:
        """Append what has landed since the last run as one micro-batch, then stop.

        The batch's number is its start time, which a repeated batch keeps.
        """
        numbered = self.landed.withColumn("batch", F.unix_millis(F.current_timestamp()))
        writer = numbered.writeStream.format("parquet").partitionBy("batch").option("path", f"{self.root}/log")
        writer.option("checkpointLocation", f"{self.root}/checkpoint").trigger(once=True).start().awaitTermination()

    def new_rows(self, table: str) -> DataFrame:
        """Logged rows, with their ``batch``, that the table has not taken in: those after its last batch."""
        log = self.tables.read("log", f"{self.landed.schema.toDDL()}, batch long")
        last = self.tables.read(table, "batch long").agg(F.max("batch")).first()[0]
        return log if last is None else log.where(F.col("batch") > last)

    def take_in(self, table: str, part: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Store ``part`` of every new batch under the batch's number and return the table with all parts.

        ``part`` keeps the ``batch`` column.  A batch that was stored in part before a stop is replaced.
        """
        self.append()
        made = part(self.new_rows(table))
        self.tables.replace_partitions(table, made, ["batch"])
        return self.tables.read(table, made.schema)


def catch_up_stream(landed: DataFrame, universe: DataFrame, root: str) -> DataFrame:
    """Merge newly landed price files into the stored bars on (ticker, trade_date); the latest-landed bar wins.

    Only the months that a batch touches are rewritten.  There is no date window: late and corrected
    bars replace earlier values.  Within a file the greater close, then the greater volume
    (NULL last) wins.  Merging keeps the greatest version of a bar, so a merge that was cut
    short is repeated without harm; the batch is noted in ``merged`` when it is complete.
    """
    feed = Feed(landed, root)
    feed.append()
    new = feed.new_rows("merged")
    columns = [*BAR_KEY, *BAR_VALUES, "file_id", "landed_at", MONTH]
    bars = with_month(in_universe(normalize_prices(new, keep=["landed_at"]), universe)).select(*columns)
    stored = feed.tables.read("bars", bars.schema)
    months = [r[0] for r in bars.select(MONTH).distinct().collect()]  # bounded by the calendar
    merged = pick_greatest(stored.where(F.col(MONTH).isin(months)).union(bars), [*BAR_KEY, MONTH], BAR_ORDER, columns[2:-1])
    feed.tables.replace_partitions("bars", merged.select(*columns), [MONTH])
    feed.tables.append("merged", new.select("batch").distinct())
    return feed.tables.read("bars", bars.schema).select(*BAR_KEY, *BAR_VALUES, "file_id")


def latest_close_stream(landed: DataFrame, root: str) -> DataFrame:
    """Per ticker, its newest trade date and that day's current close.

    Each batch adds one row per ticker; the greatest of them counts.
    """
    order, keep = ["trade_date", *BAR_ORDER], ["landed_at", "volume", "open_price", "high_price", "low_price", "trade_date", "close_price", "file_id"]
    parts = Feed(landed, root).take_in("closes", lambda rows: pick_greatest(
        normalize_prices(rows, keep=["landed_at", "batch"]), ["ticker", "batch"], order, keep))
    return pick_greatest(parts, ["ticker"], order, keep).select("ticker", F.col("trade_date").alias("last_trade_date"), "close_price", "file_id")


def profile_upsert_stream(landed: DataFrame, universe: DataFrame, root: str) -> DataFrame:
    """Upsert non-empty profile payloads on ticker in landing order, the last payload winning wholesale.

    Each batch adds a ticker's first and last payload; the first of all gives ``_extracted_at``, the
    last of all the rest.
    """

    def ends(rows: DataFrame) -> DataFrame:
        known = in_universe(rows.where(non_empty_profile(rows)), universe)
        payload = F.struct("landed_at", "file_id", "run_date", *PROFILE_ATTRS)
        return normalize_profiles(known, keep=["landed_at", "batch"]).groupBy("ticker", "batch").agg(
            F.min(payload).alias("first"), F.max(payload).alias("last"))

    every = Feed(landed, root).take_in("profiles", ends).groupBy("ticker").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return every.select(
        "ticker", *[F.col(f"last.{a}").alias(a) for a in PROFILE_ATTRS], run_time(F.col("first.run_date")).alias("_extracted_at"),
        run_time(F.col("last.run_date")).alias("_loaded_at"), F.lit(PROFILE_SOURCE).alias("_source")).select(*RAW_PROFILE_COLUMNS)


def quality_counts_stream(landed: DataFrame, root: str) -> DataFrame:
    """Data-quality counters of the price feed per run date.

    Each batch adds its own counters.  A provider file lands whole, so it counts in one batch only.
    """
    parts = Feed(landed, root).take_in("counts", lambda rows: quality_counts(normalize_prices(rows, keep=["batch"]), ["batch", "run_date"]))
    counters = [c for c in parts.columns if c not in ("batch", "run_date")]
    return parts.groupBy("run_date").agg(*[F.sum(c).alias(c) for c in counters])


def late_bar_alert_stream(landed: DataFrame, root: str) -> DataFrame:
    """Bars that landed dated on or before the newest day of all earlier-landed files.

    The newest day of every file is stored, so a batch is compared with all files before it and
    only its own bars are read.
    """
    feed = Feed(landed, root)
    feed.append()
    new = feed.new_rows("files")
    own = newest_days(new).withColumn("batch", F.lit(new.agg(F.max("batch")).first()[0]).cast("long"))
    stored = feed.tables.read("files", own.schema)
    alerts = late_bars_of_files(new, stored.union(own)).join(own.select("file_id", "batch"), "file_id")
    feed.tables.replace_partitions("alerts", alerts, ["batch"])
    feed.tables.append("files", own)
    return feed.tables.read("alerts", alerts.schema).select("ticker", "trade_date", "file_id", "mark")

"""The ticker universe: the symbols the sector watchlists ask to load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.session import checked_broadcast, proven_small, rows_bound


def ticker_universe(watchlists: DataFrame, checked: bool = False) -> DataFrame:
    """One row per distinct non-NULL symbol of any list, compared as exact text.

    Sector labels are not kept.  Each list is exploded on the executors; the
    distinct is a partial (map-side) aggregation.  With ``checked`` the result
    is counted once and marked small, so later joins broadcast it directly.
    """
    u = (
        watchlists.select(F.explode("symbols").alias("ticker"))
        .where(F.col("ticker").isNotNull())
        .distinct()
    )
    return checked_broadcast(u) if checked else u


def _renamed(universe: DataFrame, column: str) -> DataFrame:
    if column == "ticker":
        return universe
    out = universe.withColumnRenamed("ticker", column)
    bound = rows_bound(universe)
    return proven_small(out, bound) if bound is not None else out


def in_universe(df: DataFrame, universe: DataFrame, column: str = "ticker") -> DataFrame:
    """Rows of ``df`` whose ``column`` is a universe symbol (exact text; NULL never matches).

    The universe is broadcast only after its size is checked.
    """
    return df.join(checked_broadcast(_renamed(universe, column)), column, "left_semi")


def outside_universe(df: DataFrame, universe: DataFrame, column: str = "ticker") -> DataFrame:
    """Rows of ``df`` whose ``column`` is not a universe symbol (NULL included)."""
    return df.join(checked_broadcast(_renamed(universe, column)), column, "left_anti")


def _spelling(column: str) -> Column:
    """A symbol without outer spaces and with A to Z in one case."""
    return F.translate(F.btrim(F.col(column), F.lit(" ")), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def misspelt(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Rows whose ticker is no universe symbol but fits exactly one but for case and outer spaces, under that symbol."""
    fits = universe.groupBy(_spelling("ticker").alias("spelling")).agg(F.count("*").alias("n"), F.min("ticker").alias("symbol"))
    rows = outside_universe(df, universe).withColumn("spelling", _spelling("ticker"))
    found = rows.join(checked_broadcast(fits.where("n = 1").select("spelling", "symbol")), "spelling")
    return found.withColumn("ticker", F.col("symbol")).select(*df.columns)

"""Versions of a bar: picking the current one, and finding repeats and restatements.

Every pick is a ``groupBy`` with ``max``/``min`` of a struct whose leading
fields are the ordering.  Spark orders NULL fields lowest, so "greatest, NULL
last" is a plain ``max``.  The aggregation is partial (map-side), so a key
that carries a very large share of the rows is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.sources.landing import with_arrival

BAR_VALUES = ("open_price", "high_price", "low_price", "close_price", "volume")
BAR_KEY = ("ticker", "trade_date")
VERSION_ORDER = ("close_price", "volume", "open_price", "high_price", "low_price")


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence, keep: Sequence[str], how: str) -> DataFrame:
    order_fields = [(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(order)]
    keep_fields = [F.col(c).alias(c) for c in keep]
    agg = F.max if how == "max" else F.min
    best = agg(F.struct(*order_fields, *keep_fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in keep])


def pick_greatest(df: DataFrame, keys: Sequence[str], order: Sequence, keep: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (NULL loses), carrying ``keep``."""
    return _pick(df, keys, order, keep, "max")


def pick_least(df: DataFrame, keys: Sequence[str], order: Sequence, keep: Sequence[str]) -> DataFrame:
    """One row per key: the row with the least ``order`` tuple (NULL first), carrying ``keep``."""
    return _pick(df, keys, order, keep, "min")


def latest_bars(prices: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One current bar per ``(ticker, trade_date)``: the latest-landed version wins.

    ``prices`` are normalised price records; ``arrivals`` is ``(file_id,
    landed_at)``.  Files are ordered by ``landed_at`` then ``file_id``; within a
    file the greater close wins (NULL last), then the greater volume.  Callers
    restrict the files (by run date or landing time) before calling.
    """
    rows = with_arrival(prices, arrivals)
    return pick_greatest(
        rows,
        BAR_KEY,
        ["landed_at", "file_id", "close_price", "volume", "open_price", "high_price", "low_price"],
        list(BAR_VALUES) + ["file_id"],
    ).select(*BAR_KEY, *BAR_VALUES, "file_id")


def file_versions(prices: DataFrame) -> DataFrame:
    """Each file's version of a bar: its bar with the greater close (NULL last), then greater volume."""
    return pick_greatest(
        prices,
        [*BAR_KEY, "file_id"],
        VERSION_ORDER,
        list(BAR_VALUES),
    )


def _tuple(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def duplicate_bars(prices: DataFrame) -> DataFrame:
    """Ticker-days carried by two or more normalised rows, with whether the deliveries disagree."""
    return (
        prices.groupBy(*BAR_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("file_id").alias("files"),
            F.count_distinct(_tuple(BAR_VALUES)).alias("versions"),
        )
        .where(F.col("rows") >= 2)
        .withColumn("conflicting", F.col("versions") > 1)
    )


def bar_corrections(prices: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Bars restated by a later file: first and latest delivered close, and the change in percent.

    Two stages: the per-file version (one row per ticker, day and file), then
    per ticker and day the earliest and latest file and the number of distinct
    versions.  Only days whose versions disagree are returned.
    """
    versions = with_arrival(file_versions(prices), arrivals)
    order = F.struct("landed_at", "file_id")
    agg = versions.groupBy(*BAR_KEY).agg(
        F.min(F.struct(order.alias("o"), F.col("file_id"), F.col("close_price"))).alias("first"),
        F.max(F.struct(order.alias("o"), F.col("file_id"), F.col("close_price"))).alias("last"),
        F.count_distinct(_tuple(BAR_VALUES)).alias("versions"),
    )
    first_close = F.col("first.close_price")
    last_close = F.col("last.close_price")
    return agg.where(F.col("versions") > 1).select(
        *BAR_KEY,
        F.col("first.file_id").alias("first_file_id"),
        F.col("last.file_id").alias("last_file_id"),
        first_close.alias("first_close"),
        last_close.alias("last_close"),
        (F.try_divide(last_close - first_close, F.when(first_close != 0, first_close)) * 100).alias("change_pct"),
        F.col("versions").cast("long").alias("versions"),
    )


CHANGE_COLUMNS = [*BAR_KEY, "change_no", "op", *BAR_VALUES, "previous_close", "file_id", "changed_at"]


def bar_changes(landed: DataFrame, known: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Every insert and update of a ticker's daily bar, in the order in which files landed.

    ``landed`` are normalised bars with ``landed_at``.  Each file has one version of a bar, and a version that equals
    the one before it is no change.  ``known`` are earlier changes, from files that landed before: the new ones
    follow on from them.  A bar's versions are few, one per file that carries it.

    The bars are dealt by ticker and day before any of them is sorted, to ``tasks`` tasks if given.
    """
    columns = [*BAR_KEY, *BAR_VALUES, "file_id", "changed_at"]
    rows = landed.withColumnRenamed("landed_at", "changed_at").select(*columns, F.lit(True).alias("new"))
    if known is not None:
        touched = known.join(landed.select(*BAR_KEY).distinct(), list(BAR_KEY), "left_semi")
        rows = rows.union(touched.select(*columns, F.lit(False)))
    dealt = rows.repartition(tasks, *BAR_KEY) if tasks else rows.repartition(*BAR_KEY)
    versions = pick_greatest(dealt, [*BAR_KEY, "changed_at", "file_id", "new"], VERSION_ORDER, BAR_VALUES)
    line = Window.partitionBy(*BAR_KEY).orderBy("changed_at", "file_id")
    before = versions.withColumns({"first": F.row_number().over(line) == 1, "before": F.lag(_tuple(BAR_VALUES)).over(line)})
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"before.{c}")) for c in BAR_VALUES])
    return before.where(F.col("first") | ~same).withColumns({
        "change_no": F.row_number().over(line), "op": F.when(F.col("first"), "insert").otherwise("update"),
        "previous_close": F.col("before.close_price"),
    }).where("new").select(*CHANGE_COLUMNS)

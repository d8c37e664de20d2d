"""Company-profile history: versions with validity dates, tier moves and sector label conflicts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.metrics import market_cap_tier

TRACKED = ["company_name", "sector", "exchange", "country", "currency", "market_cap_tier"]
FETCH_ORDER = ["run_date", "landed_at", "file_id"]


def _ordered():
    return Window.partitionBy("ticker").orderBy(*FETCH_ORDER)


def profile_history(fetches: DataFrame) -> DataFrame:
    """Profile versions per ticker: consecutive fetches with equal tracked attributes form one version.

    ``fetches`` are normalised non-empty payloads with ``landed_at``.  A ticker's
    fetches are few (one every few weeks), so the per-ticker window is small.
    """
    rows = fetches.withColumn("market_cap_tier", market_cap_tier("market_cap"))
    w = _ordered()
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in TRACKED])
    first = F.row_number().over(w) == 1
    rows = rows.withColumn("_new", F.when(first | ~same, 1).otherwise(0))
    rows = rows.withColumn("version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = rows.where(F.col("_new") == 1).select("ticker", "version", *TRACKED, F.col("run_date").alias("valid_from"))
    vw = Window.partitionBy("ticker").orderBy("version")
    nxt = F.lead("valid_from").over(vw)
    return versions.select(
        "ticker", F.col("version").cast("int").alias("version"), *TRACKED, "valid_from",
        nxt.alias("valid_to"), nxt.isNull().alias("is_current"),
    )


def tier_migrations(fetches: DataFrame) -> DataFrame:
    """Each move between size tiers from one fetch of a ticker to the next."""
    rows = fetches.withColumn("tier", market_cap_tier("market_cap"))
    w = _ordered()
    rows = rows.withColumn("from_tier", F.lag("tier").over(w))
    return rows.where(F.col("from_tier").isNotNull() & (F.col("from_tier") != F.col("tier"))).select(
        "ticker", "file_id", F.col("run_date").alias("change_date"), "from_tier", F.col("tier").alias("to_tier")
    )


def sector_label_conflicts(dim: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Tickers whose provider sector is NULL or is not exactly one of their watchlists' sector labels."""
    listed = (
        watchlists.select("sector", F.explode("symbols").alias("ticker"))
        .where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.array_sort(F.collect_set("sector")).alias("list_sectors"))
    )
    j = dim.select("ticker", F.col("sector").alias("provider_sector")).join(listed, "ticker")
    ok = F.col("provider_sector").isNotNull() & F.array_contains("list_sectors", F.col("provider_sector"))
    return j.where(~ok).select("ticker", "list_sectors", "provider_sector")

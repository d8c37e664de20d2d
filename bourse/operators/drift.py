"""Drift between an incrementally built fact and a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["ticker", "trade_date"]
VALUES = ["open_price", "high_price", "low_price", "close_price", "volume", "daily_return_pct"]


def _side(df: DataFrame, tag: str) -> DataFrame:
    return df.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct("sector", "market_cap_tier", *VALUES))).alias(f"{tag}_rows"),
        F.array_sort(F.collect_list(F.struct(F.col("sector").alias("v")))).alias(f"{tag}_sector"),
        F.array_sort(F.collect_list(F.struct(F.col("market_cap_tier").alias("v")))).alias(f"{tag}_tier"),
        F.array_sort(F.collect_list(F.struct(*VALUES))).alias(f"{tag}_values"),
    )


def fact_drift(incremental: DataFrame, rebuild: DataFrame) -> DataFrame:
    """Keys whose rows are not the same multiset on both sides (audit columns ignored).

    Rows of one key are few (one per delivery of a ticker's day), so each side
    is reduced to a sorted array per key and the two are compared null-safely.
    """
    j = _side(incremental, "i").join(_side(rebuild, "r"), KEY, "full_outer")
    both = F.col("i_rows").isNotNull() & F.col("r_rows").isNotNull()

    def differs(name):
        return F.when(both, ~F.col(f"i_{name}").eqNullSafe(F.col(f"r_{name}")))

    return j.where(~F.col("i_rows").eqNullSafe(F.col("r_rows"))).select(
        *KEY,
        F.col("i_rows").isNotNull().alias("in_incremental"),
        F.col("r_rows").isNotNull().alias("in_rebuild"),
        differs("sector").alias("sector_differs"),
        differs("tier").alias("tier_differs"),
        differs("values").alias("values_differ"),
    )

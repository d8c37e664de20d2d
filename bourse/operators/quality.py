"""Data-quality checks: each returns its violations; zero rows passes.

``quality_report`` runs the 26 declared checks over the four models, sharing
one aggregate pass per model for all row-level checks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.metrics import TIERS
from bourse.session import checked_broadcast

RETURN_BOUND = 75


def check_not_null(df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ("ticker", "trade_date")) -> DataFrame:
    """One row per row and column holding NULL: ``(column_name, *id_columns)``. NaN is not NULL."""
    arr = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (
        df.select(F.explode(F.array_compact(arr)).alias("column_name"), *id_columns)
    )


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each non-NULL key value occurring more than once, with its count ``n``."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return df.where(cond).groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_accepted_values(df: DataFrame, column: str, accepted) -> DataFrame:
    """Each distinct non-NULL value outside the accepted list, with its row count ``n``.

    ``accepted`` is a Python list or a one-column DataFrame (compared exactly).
    """
    base = df.where(F.col(column).isNotNull())
    if isinstance(accepted, DataFrame):
        allowed = checked_broadcast(accepted.select(F.col(accepted.columns[0]).alias(column)).distinct())
        outside = base.join(allowed, column, "left_anti")
    else:
        outside = base.where(~F.col(column).isin(list(accepted)))
    return outside.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def check_close_positive(fact: DataFrame) -> DataFrame:
    """Fact rows whose rounded close is zero or below."""
    return fact.where(F.col("close_price") <= 0).select("ticker", "trade_date", "close_price")


def check_volume_positive(fact: DataFrame) -> DataFrame:
    """Fact rows whose volume is zero or below; NULL passes."""
    return fact.where(F.col("volume") <= 0).select("ticker", "trade_date", "volume")


def check_return_bounds(fact: DataFrame, bound: float = RETURN_BOUND) -> DataFrame:
    """Fact rows whose rounded return is above ``bound`` or below ``-bound``; the bounds themselves pass."""
    r = F.col("daily_return_pct")
    return fact.where((r > bound) | (r < -bound)).select("ticker", "trade_date", "daily_return_pct")


# Declared checks of each model, in report order: (check_name, column_name).
STG_PRICE_CHECKS = [
    ("not_null", "ticker"), ("not_null", "trade_date"), ("not_null", "close_price"),
    ("not_null", "volume"), ("not_null", "daily_return_pct"), ("accepted_values", "ticker"),
]
STG_PROFILE_CHECKS = [
    ("not_null", "ticker"), ("not_null", "company_name"), ("not_null", "market_cap_tier"),
    ("unique", "ticker"), ("accepted_values", "market_cap_tier"),
]
DIM_CHECKS = [
    ("not_null", "ticker"), ("not_null", "company_name"), ("not_null", "sector"),
    ("not_null", "market_cap_tier"), ("unique", "ticker"), ("accepted_values", "market_cap_tier"),
]
FCT_CHECKS = [
    ("not_null", "ticker"), ("not_null", "trade_date"), ("not_null", "close_price"),
    ("not_null", "daily_return_pct"), ("not_null", "sector"), ("not_null", "market_cap_tier"),
    ("close_price_positive", "close_price"), ("volume_positive", "volume"),
    ("daily_return_within_bounds", "daily_return_pct"),
]
MODEL_CHECKS = {
    "stg_stock_prices": STG_PRICE_CHECKS,
    "stg_company_profiles": STG_PROFILE_CHECKS,
    "dim_company": DIM_CHECKS,
    "fct_stock_prices": FCT_CHECKS,
}


def _row_failure(check: str, column: str):
    c = F.col(column)
    if check == "not_null":
        return F.count_if(c.isNull())
    if check == "close_price_positive":
        return F.count_if(c <= 0)
    if check == "volume_positive":
        return F.count_if(c <= 0)
    if check == "daily_return_within_bounds":
        return F.count_if((c > RETURN_BOUND) | (c < -RETURN_BOUND))
    return None


def model_report(model: str, df: DataFrame, checks, accepted: dict | None = None) -> DataFrame:
    """``(model, check_name, column_name, failures, passed)`` for one model's checks.

    Row-level checks share one aggregate over the model; unique and
    accepted-values checks count their violation rows (one per duplicated or
    outside value).
    """
    accepted = accepted or {}
    row_checks = [(i, ch, col) for i, (ch, col) in enumerate(checks) if _row_failure(ch, col) is not None]
    parts = []
    if row_checks:
        agg = df.agg(*[_row_failure(ch, col).alias(f"f{i}") for i, ch, col in row_checks])
        stack = ", ".join(f"{i}, '{ch}', '{col}', f{i}" for i, ch, col in row_checks)
        parts.append(agg.selectExpr(f"stack({len(row_checks)}, {stack}) as (pos, check_name, column_name, failures)"))
    for i, (ch, col) in enumerate(checks):
        if ch == "unique":
            n = check_unique(df, [col]).agg(F.count(F.lit(1)).alias("failures"))
        elif ch == "accepted_values":
            n = check_accepted_values(df, col, accepted[col]).agg(F.count(F.lit(1)).alias("failures"))
        else:
            continue
        parts.append(n.select(F.lit(i).alias("pos"), F.lit(ch).alias("check_name"), F.lit(col).alias("column_name"), "failures"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        F.lit(model).alias("model"), "pos", "check_name", "column_name",
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def accepted_of(universe: DataFrame) -> dict:
    """The values that each model's columns accept."""
    tiers = {"market_cap_tier": list(TIERS)}
    return {"stg_stock_prices": {"ticker": universe}, "stg_company_profiles": tiers, "dim_company": tiers, "fct_stock_prices": {}}


def quality_report(models: dict, universe: DataFrame) -> DataFrame:
    """All declared checks of the given models (name to DataFrame), one row per check."""
    accepted = accepted_of(universe)
    parts = []
    for order, (name, checks) in enumerate(MODEL_CHECKS.items()):
        if name in models:
            parts.append(model_report(name, models[name], checks, accepted[name]).withColumn("_m", F.lit(order)))
    out = reduce(DataFrame.unionByName, parts)
    return out.orderBy("_m", "pos").drop("_m", "pos")


def quality_report_by(models: dict, universe: DataFrame, groups: DataFrame) -> DataFrame:
    """All declared checks of the given models for each row of ``groups``, over the model rows equal to it in its columns.

    Each model is aggregated once for all its row-level checks.  Every group gets a row per
    check, also without rows in a model.
    """
    by, accepted, found = groups.columns, accepted_of(universe), []
    for model, df in models.items():
        row_checks = [(ch, col) for ch, col in MODEL_CHECKS[model] if _row_failure(ch, col) is not None]
        counts = df.groupBy(*by).agg(*[_row_failure(ch, col).alias(f"f{i}") for i, (ch, col) in enumerate(row_checks)])
        stack = ", ".join(f"'{ch}', '{col}', f{i}" for i, (ch, col) in enumerate(row_checks))
        found.append(counts.selectExpr(*by, f"'{model}' as model", f"stack({len(row_checks)}, {stack}) as (check_name, column_name, failures)"))
        for ch, col in MODEL_CHECKS[model]:
            if (ch, col) in row_checks:
                continue
            if ch == "unique":
                values = check_unique(df, [*by, col])
            elif isinstance(allowed := accepted[model][col], DataFrame):
                outside = df.where(F.col(col).isNotNull()).join(checked_broadcast(allowed.select(F.col(allowed.columns[0]).alias(col))), col, "left_anti")
                values = outside.select(*by, col).distinct()
            else:
                values = df.where(~F.col(col).isin(allowed)).select(*by, col).distinct()
            found.append(values.groupBy(*by).agg(F.count("*").alias("failures"))
                         .select(*by, F.lit(model).alias("model"), F.lit(ch).alias("check_name"), F.lit(col).alias("column_name"), "failures"))
    declared = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.lit(ch).alias("check_name"), F.lit(col).alias("column_name"))
                                   for m in models for ch, col in MODEL_CHECKS[m]]))
    grid = groups.select(*by, declared.alias("check")).select(*by, "check.*")
    failures = F.coalesce("failures", F.lit(0)).cast("long")
    return (grid.join(reduce(DataFrame.unionByName, found), [*by, "model", "check_name", "column_name"], "left")
            .select(*by, "model", "check_name", "column_name", failures.alias("failures"), (failures == 0).alias("passed")))

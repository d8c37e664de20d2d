"""Table maintenance rules as pure functions: windows, date-range replace, upsert, replace by key, merge, sync."""

import datetime as dt

from pyspark.sql import types as T
from bourse.plans.models import fct_stock_prices, fct_stock_prices_increment

D = dt.date


def _bars(spark, rows):
    return spark.createDataFrame(rows, "ticker string, trade_date date, close_price double")


def _stg(spark, rows):
    return spark.createDataFrame(rows, "ticker string, trade_date date, open_price double, high_price double, "
                                 "low_price double, close_price double, volume bigint, daily_return_pct double, "
                                 "source_system string, extracted_at timestamp_ntz, loaded_at timestamp_ntz")


def _profiles(spark, tier):
    return spark.createDataFrame([("A", "Tech", tier)], "ticker string, sector string, market_cap_tier string")


def test_incremental_fact_keeps_tiers_of_loaded_rows(spark):
    days = [("A", D(2024, 1, d), 1.0, 1.0, 1.0, 1.0, 1, 0.0, "s", None, None) for d in (1, 2, 3)]
    first = fct_stock_prices(_stg(spark, days), _profiles(spark, "Large Cap"))
    later = _stg(spark, days + [("A", D(2024, 1, 4), 1.0, 1.0, 1.0, 1.0, 1, 0.0, "s", None, None)])
    out = fct_stock_prices_increment(later, _profiles(spark, "Mega Cap"), first)
    tiers = {r["trade_date"].day: r["market_cap_tier"] for r in out.collect()}
    assert tiers == {1: "Large Cap", 2: "Large Cap", 3: "Large Cap", 4: "Mega Cap"}


def test_incremental_fact_on_empty_target_is_a_first_build(spark):
    days = [("A", D(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1, 0.0, "s", None, None)]
    empty = fct_stock_prices(_stg(spark, []), _profiles(spark, "Large Cap"))
    out = fct_stock_prices_increment(_stg(spark, days), _profiles(spark, "Large Cap"), empty)
    assert out.count() == 1

"""Scalar rules: staging prices, tiers, normalisation of bars, profiles and statements."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from bourse.functions.metrics import daily_return_pct, market_cap_tier, round_price
from bourse.operators.normalize import normalize_prices, normalize_profiles, normalize_statements
from bourse.plans.models import stg_stock_prices
from tests.landing_zone import PRICE_BARS, PROFILE_PAYLOADS, STATEMENT_PAYLOADS

NAN = float("nan")


@pytest.mark.parametrize(
    "open_, close, staged_open, staged_close, ret",
    [
        (100.0, 101.5, 100.0, 101.5, 1.5),
        (1.004, 1.005, 1.0, 1.01, 0.0996),
        (0.0, 10.0, 0.0, 10.0, None),
        (None, 5.0, None, 5.0, None),
        (10.0, 0.004, 10.0, 0.0, -99.96),
        (100.0, 175.0, 100.0, 175.0, 75.0),
        (100.0, 25.0, 100.0, 25.0, -75.0),
        (100.0, 175.00004, 100.0, 175.0, 75.0),
        (100.0, 175.01, 100.0, 175.01, 75.01),
        (-10.0, 5.0, -10.0, 5.0, -150.0),
    ],
)
def test_staged_prices(spark, open_, close, staged_open, staged_close, ret):
    raw = spark.createDataFrame(
        [("A", dt.date(2024, 1, 2), open_, close, close, close, 5, None, None, "price_feed")],
        "ticker string, trade_date date, open_price double, high_price double, low_price double, "
        "close_price double, volume bigint, _extracted_at timestamp_ntz, _loaded_at timestamp_ntz, _source string",
    )
    row = stg_stock_prices(raw).first()
    assert row["open_price"] == staged_open
    assert row["close_price"] == staged_close
    assert row["daily_return_pct"] == ret


@pytest.mark.parametrize("close", [0.0, -1.0, None])
def test_non_positive_closes_are_dropped(spark, close):
    raw = spark.createDataFrame(
        [("A", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, close, 5, None, None, "x")],
        "ticker string, trade_date date, open_price double, high_price double, low_price double, "
        "close_price double, volume bigint, _extracted_at timestamp_ntz, _loaded_at timestamp_ntz, _source string",
    )
    assert stg_stock_prices(raw).count() == 0


@pytest.mark.parametrize(
    "cap, tier",
    [
        (200000.0, "Mega Cap"), (199999.996, "Large Cap"), (10000.0, "Large Cap"), (9999.99, "Mid Cap"),
        (2000.0, "Mid Cap"), (1999.99, "Small Cap"), (300.0, "Small Cap"), (299.99, "Micro Cap"),
        (0.0, "Micro Cap"), (-1.0, "Micro Cap"), (None, "Micro Cap"), (NAN, "Micro Cap"),
    ],
)
def test_tiers(spark, cap, tier):
    df = spark.createDataFrame([(cap,)], "c double")
    assert df.select(market_cap_tier("c")).first()[0] == tier


def test_rounded_market_cap_can_show_a_higher_tier_bound(spark):
    df = spark.createDataFrame([(199999.996,)], "c double")
    row = df.select(round_price("c").alias("r"), market_cap_tier("c").alias("t")).first()
    assert row["r"] == 200000.0 and row["t"] == "Large Cap"


def test_return_of_zero_open_does_not_raise(spark):
    df = spark.createDataFrame([(0.0, 1.0)], "o double, c double")
    assert df.select(daily_return_pct("o", "c")).first()[0] is None


def _bars(spark, rows):
    return spark.createDataFrame(rows, PRICE_BARS)


def test_normalize_prices_rounds_truncates_and_nulls(spark):
    t = dt.datetime(2024, 1, 2, 5, 0)
    rows = [
        ("A", t, 0.0078125, 1.0, 1.0, 1.0, None, 12.9, 1, dt.date(2024, 1, 3)),
        ("B", t, NAN, float("inf"), 1.0, NAN, None, NAN, 2, dt.date(2024, 1, 3)),
        ("C", t, 1.0, 1.0, 1.0, 1.0, None, -3.7, 3, dt.date(2024, 1, 3)),
    ]
    out = {r["ticker"]: r for r in normalize_prices(_bars(spark, rows)).collect()}
    assert out["A"]["open_price"] == 0.007812
    assert out["A"]["volume"] == 12
    assert out["A"]["trade_date"] == dt.date(2024, 1, 2)
    assert out["B"]["open_price"] is None and out["B"]["high_price"] is None and out["B"]["close_price"] is None
    assert out["B"]["volume"] is None
    assert out["C"]["volume"] == -3


def test_normalize_prices_adjusts_for_splits(spark):
    t = dt.datetime(2024, 1, 2)
    rows = [
        ("A", t, 100.0, 110.0, 90.0, 100.0, 50.0, 10.0, 1, dt.date(2024, 1, 3)),
        ("B", t, 100.0, 110.0, 90.0, 0.0, 50.0, 10.0, 2, dt.date(2024, 1, 3)),
        ("C", t, 100.0, 110.0, 90.0, 100.0, NAN, 10.0, 3, dt.date(2024, 1, 3)),
    ]
    out = {r["ticker"]: r for r in normalize_prices(_bars(spark, rows)).collect()}
    assert (out["A"]["open_price"], out["A"]["high_price"], out["A"]["low_price"], out["A"]["close_price"]) == (50.0, 55.0, 45.0, 50.0)
    assert out["B"]["open_price"] is None and out["B"]["close_price"] == 50.0
    assert out["C"]["open_price"] == 100.0 and out["C"]["close_price"] == 100.0


def test_normalize_profiles_types_ipo_and_keeps_text(spark):
    rows = [
        (1, "A", " Name ", "tech ", "X", NAN, "US", "USD", "l", "", "w", dt.date(2024, 1, 2)),
        (2, "B", "N", "T", "X", 12.5, "US", "USD", "l", "N/A", "w", dt.date(2024, 1, 2)),
        (3, "C", "N", "T", "X", 12.5, "US", "USD", "l", "2006-11-12", "w", dt.date(2024, 1, 2)),
        (4, "D", "N", "T", "X", 12.5, "US", "USD", "l", "2024-02-30", "w", dt.date(2024, 1, 2)),
    ]
    out = {r["ticker"]: r for r in normalize_profiles(spark.createDataFrame(rows, PROFILE_PAYLOADS)).collect()}
    assert out["A"]["market_cap"] is None and out["A"]["ipo_date"] is None
    assert out["A"]["company_name"] == " Name " and out["A"]["sector"] == "tech "
    assert out["B"]["ipo_date"] is None
    assert out["C"]["ipo_date"] == dt.date(2006, 11, 12)
    assert out["D"]["ipo_date"] is None


def test_normalize_statements_keeps_values(spark):
    rows = [(1, "A", "", None, "fy", NAN, None, None, -5.0, None, None, dt.date(2024, 1, 2))]
    r = normalize_statements(spark.createDataFrame(rows, STATEMENT_PAYLOADS)).first()
    assert r["fiscal_date"] is None and r["period"] == "fy" and math.isnan(r["revenue"]) and r["net_income"] == -5.0

"""Sources, models, checks and feed reports over a small landing zone, with every expected row worked out by hand."""

import pytest

from bourse.functions import metrics
from bourse.operators import quality as Q
from bourse.plans import models as M
from bourse.plans import queries as q
from bourse.schemas import RAW_COMPANY_PROFILES
from tests.test_loads import _zone


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return _zone().write(spark, str(tmp_path_factory.mktemp("hand")))


def rows(df, *columns):
    """Rows as tuples, days as texts."""
    return sorted((tuple(str(v) if hasattr(v, "isoformat") else v for v in r) for r in df.select(*columns).collect()), key=str)


def test_sources_return_what_landed(spark, root):
    bars = q.price_source_query(spark, root, "2024-01-03", "2024-01-05")
    assert rows(bars, "ticker", "trade_date", "file_id") == [
        ("AAA", "2024-01-03", 1), ("AAA", "2024-01-04", 1), ("AAA", "2024-01-04", 1), ("AAA", "2024-01-04", 7), ("BBB", "2024-01-04", 2)]
    assert rows(q.profile_source_query(spark, root), "ticker", "file_id", "name") == [("AAA", 10, "Alpha"), ("BBB", 12, "Beta")]
    assert rows(q.profile_source_query(spark, root, "2024-01-05"), "ticker", "file_id") == [("AAA", 9)]
    assert rows(q.statement_source_query(spark, root), "ticker", "file_id", "date") == [
        *[("AAA", 14, f"{y}-12-31") for y in range(2016, 2023)], ("BBB", 16, ""), ("BBB", 16, "2022-12-31")]


def test_latest_statements_are_the_newest_five(spark, root):
    assert rows(q.latest_statements_query(spark, root), "ticker", "rank", "fiscal_date", "revenue") == [
        *[("AAA", n, f"{2023 - n}-12-31", 2123.0 - n) for n in range(1, 6)], ("BBB", 1, "2022-12-31", 5.0), ("BBB", 2, None, 1.0)]


def test_company_dimension(spark, root):
    columns = ["ticker", "company_name", "sector", "market_cap_millions", "market_cap_tier", "extracted_at", "loaded_at"]
    expected = [("AAA", "Alpha", None, 9000.0, "Mid Cap", "2024-01-05 19:00:00", "2024-01-08 19:00:00"),
                ("BBB", "Beta", "Technology", None, "Micro Cap", "2024-01-09 19:00:00", "2024-01-09 19:00:00")]
    assert rows(q.dim_company_query(spark, root), *columns) == rows(q.stg_company_profiles_query(spark, root), *columns) == expected


def test_profiles_without_a_ticker_are_dropped_and_caps_only_rounded(spark):
    caps = {"A": 199999.996, "B": 2000.004, None: 5.0}
    raw = spark.createDataFrame([(t, *[None] * 3, cap, *[None] * 8) for t, cap in caps.items()], RAW_COMPANY_PROFILES)
    assert rows(M.stg_company_profiles(raw), "ticker", "market_cap_millions", "market_cap_tier") == [("A", 200000.0, "Large Cap"), ("B", 2000.0, "Mid Cap")]
    assert rows(spark.range(1).select(metrics.market_cap_millions("id").alias("c")), "c") == [(0,)]


def test_each_check_returns_its_violations(spark, root):
    assert rows(q.check_not_null_query(spark, root), "column_name", "ticker", "trade_date") == [("volume", "BBB", "2024-01-04")]
    assert rows(q.check_unique_query(spark, root), "ticker") == []
    assert rows(q.check_accepted_values_query(spark, root), "value", "n") == [("ZZZ", 1)]
    assert rows(q.check_close_positive_query(spark, root), "*") == [("CCC", "2024-01-08", 0.0)]
    assert rows(q.check_volume_positive_query(spark, root), "*") == [("CCC", "2024-01-08", 0)]
    assert rows(q.check_return_bounds_query(spark, root), "*") == [("CCC", "2024-01-08", -99.6)]
    made = spark.createDataFrame([("A", 75.0), ("A", -75.0), ("B", 75.1), (None, None), (None, -76.0)], "ticker string, daily_return_pct double")
    assert rows(Q.check_unique(made, ["ticker"]), "*") == [("A", 2)]
    dated = made.selectExpr("ticker", "date'2024-01-02' as trade_date", "daily_return_pct")
    assert rows(Q.check_return_bounds(dated), "ticker", "daily_return_pct") == [("B", 75.1), (None, -76.0)]


def test_quality_report_counts_them(spark, root):
    report = q.quality_report_query(spark, root).collect()
    assert len(report) == 26
    fact = "fct_stock_prices"
    assert {(r.model, r.check_name, r.column_name): r.failures for r in report if not r.passed} == {
        ("stg_stock_prices", "not_null", "volume"): 1, ("dim_company", "not_null", "sector"): 1, (fact, "not_null", "sector"): 5,
        (fact, "not_null", "market_cap_tier"): 1, (fact, "close_price_positive", "close_price"): 1, (fact, "volume_positive", "volume"): 1,
        (fact, "daily_return_within_bounds", "daily_return_pct"): 1}

"""Every query with reference SQL returns the same multiset of rows as DuckDB on the small landing zones."""

import importlib

import pytest

from tests.compare import diff, duckdb_rows
from bourse.plans.reference_sql import REFERENCE_SQL

queries = importlib.import_module("bourse.plans.queries")

# Query name to the library function of (spark, root) it states.
FUNCTIONS = {
    "ticker_universe": queries.ticker_universe_query,
    "normalize_prices": queries.normalize_prices_query,
    "normalize_profiles": queries.normalize_profiles_query,
    "normalize_statements": queries.normalize_statements_query,
    "latest_bars": queries.latest_bars_query,
    "duplicate_bars": queries.duplicate_bars_query,
    "load_prices": queries.load_prices_query,
    "load_prices_per_ticker_mark": queries.load_prices_per_ticker_mark_query,
    "load_profiles": queries.load_profiles_query,
    "stg_stock_prices": queries.stg_stock_prices_query,
    "stg_company_profiles": queries.stg_company_profiles_query,
    "dim_company": queries.dim_company_query,
    "fct_stock_prices": queries.fct_stock_prices_query,
    "check_not_null": queries.check_not_null_query,
    "check_unique": queries.check_unique_query,
    "check_accepted_values": queries.check_accepted_values_query,
    "check_close_positive": queries.check_close_positive_query,
    "check_volume_positive": queries.check_volume_positive_query,
    "check_return_bounds": queries.check_return_bounds_query,
    "close_to_close_returns": queries.close_to_close_returns_query,
    "moving_averages": queries.moving_averages_query,
    "rolling_volatility": queries.rolling_volatility_query,
    "fifty_two_week_range": queries.fifty_two_week_range_query,
    "top_movers": queries.top_movers_query,
    "volume_leaders": queries.volume_leaders_query,
    "segment_daily_summary": queries.segment_daily_summary_query,
    "sector_cap_weighted_returns": queries.sector_cap_weighted_returns_query,
    "tier_distribution": queries.tier_distribution_query,
    "price_source": queries.price_source_query,
    "profile_source": queries.profile_source_query,
    "statement_source": queries.statement_source_query,
    "point_in_time_prices": queries.point_in_time_prices_query,
    "validate_price_rows": queries.validate_price_rows_query,
    "tier_migrations": queries.tier_migrations_query,
    "sector_label_conflicts": queries.sector_label_conflicts_query,
    "approx_top_tickers_by_rows": queries.approx_top_tickers_by_rows_query,
    "latest_statements": queries.latest_statements_query,
    "statement_restatements": queries.statement_restatements_query,
    "revenue_growth": queries.revenue_growth_query,
    "bar_corrections": queries.bar_corrections_query,
    "drawdowns": queries.drawdowns_query,
    "profile_history": queries.profile_history_query,
    "archive_write": queries.archive_write_query,
    "archive_read": queries.archive_read_query,
    "restore_from_archive": queries.restore_from_archive_query,
    "load_statements": queries.load_statements_query,
    "quality_report": queries.quality_report_query,
    "fct_stock_prices_incremental": queries.fct_stock_prices_incremental_query,
    "fact_rebuild_drift": queries.fact_rebuild_drift_query,
    "upsert_profiles": queries.upsert_profiles_query,
    "valuation_ratios_asof": queries.valuation_ratios_asof_query,
    "build_marts": queries.build_marts_query,
    "daily_refresh": queries.daily_refresh_query,
}

# Queries that write an archive per ticker and day are slow on local disks; they run on one zone.
ONE_ZONE = {"load_prices", "load_prices_per_ticker_mark", "load_profiles", "load_statements", "archive_write",
            "archive_read", "restore_from_archive", "daily_refresh", "quality_report", "build_marts",
            "fct_stock_prices_incremental"}


def test_every_reference_has_a_function():
    assert set(REFERENCE_SQL) <= set(FUNCTIONS)


@pytest.mark.parametrize("zone", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference(spark, data_dir, zone, name):
    if zone == "odd" and name in ONE_ZONE:
        pytest.skip("archive-writing load checked on sf0.001")
    root = f"{data_dir}/{zone}"
    cols, ref = duckdb_rows(root, REFERENCE_SQL[name])
    df = FUNCTIONS[name](spark, root)
    assert list(df.columns) == cols
    only_spark, only_ref = diff([tuple(r) for r in df.collect()], ref)
    assert not only_spark and not only_ref, (only_spark, only_ref)

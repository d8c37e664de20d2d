"""Replayed days, repairs, per-ticker marks and text lengths against results worked out by hand."""

import datetime as dt

import pytest
from bourse.operators.universe import ticker_universe
from bourse.plans import models as M
from bourse.plans import queries as q
from bourse.plans.history import replay_daily_refresh
from bourse.plans.jobs import Storage, daily_refresh, extend_fact, repair_prices
from bourse.sources.landing import Landing
from tests.landing_zone import d
from tests.test_loads import _zone

COUNTS = ("window_start", "profiles_loaded", "profiles_skipped", "price_tickers_loaded", "price_tickers_skipped",
          "price_rows", "fact_rows", "fact_rows_without_sector")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    zone = _zone()
    zone.price_file("ZZZ", "2024-01-10", [("2024-01-09", 1, 1, 1, 1, None, 1.0)])  # a day that loads nothing
    return zone.write(spark, str(tmp_path_factory.mktemp("history")))


@pytest.fixture
def replayed(spark, root, tmp_path):
    storage, landing = Storage(spark, str(tmp_path)), Landing(spark, root)
    universe = ticker_universe(landing.watchlists(), checked=True)
    return storage, landing, universe, replay_daily_refresh(storage, landing, universe)


def facts(storage):
    return sorted((r.ticker, str(r.trade_date), r.sector or "", r.market_cap_tier or "", r.close_price) for r in storage.fact().collect())


LOADED = [("AAA", "2024-01-02", "Technology", "Mega Cap", 10.5), ("AAA", "2024-01-03", "Technology", "Mega Cap", 10.7),
          ("AAA", "2024-01-04", "Technology", "Mega Cap", 10.6), ("AAA", "2024-01-05", "", "Mid Cap", 10.8),
          ("BBB", "2023-12-29", "", "", 5.1), ("BBB", "2024-01-04", "", "", 5.0), ("CCC", "2024-01-08", "", "", 0.0)]


def test_every_day_reports_what_it_loaded_skipped_and_added(replayed):
    storage, landing, universe, report = replayed
    expected = {
        d("2024-01-05"): (d("2022-01-05"), 1, 0, 2, 0, 5, 5, 2),
        d("2024-01-08"): (d("2024-01-05"), 1, 1, 1, 1, 1, 1, 1),
        d("2024-01-09"): (d("2024-01-06"), 1, 0, 2, 0, 2, 1, 1),
        d("2024-01-10"): (d("2024-01-09"), 0, 0, 0, 0, 0, 0, 0),
    }
    assert {r.run_date: tuple(r[c] for c in COUNTS) for r in report.collect()} == expected
    assert facts(storage) == LOADED
    skipped = {(r.dataset, str(r.run_date), r.ticker) for r in storage.reports.read("skipped_tickers").collect()}
    assert skipped == {("stock_prices", "2024-01-08", "BBB"), ("company_profiles", "2024-01-08", "BBB")}
    again = replay_daily_refresh(storage, landing, universe)
    assert {r.run_date: tuple(r[c] for c in COUNTS) for r in again.collect()} == expected


def test_daily_runs_leave_the_reports_of_the_replay(spark, replayed, root, tmp_path):
    replay, landing, universe, _ = replayed
    daily = Storage(spark, str(tmp_path / "daily"))
    for day in ("2024-01-05", "2024-01-08", "2024-01-08", "2024-01-09"):
        steps = {r.step: r.status for r in daily_refresh(daily, landing, universe, d(day), gate=False).collect()}
        assert steps["load_profiles"] == steps["load_prices"] == "success"
    stored = [{tuple(r) for r in s.reports.read("skipped_tickers").select("dataset", "run_date", "ticker").collect()} for s in (daily, replay)]
    assert stored[0] == stored[1]
    assert {tuple(r) for r in daily.raw_prices().collect()} == {tuple(r) for r in replay.raw_prices().collect()}
    checks = daily.reports.read("build_checks").groupBy("run_date").count().collect()
    assert {(r.run_date, r["count"]) for r in checks} == {(d(day), 26) for day in ("2024-01-05", "2024-01-08", "2024-01-09")}


def test_checks_count_at_the_run_that_brought_the_defect(replayed):
    rows = replayed[0].reports.read("run_checks").collect()
    assert len(rows) == 4 * 26
    failed = {(str(r.run_date)[8:], r.model, r.check_name, r.column_name): r.failures for r in rows if not r.passed}
    fact = "fct_stock_prices"
    assert failed == {
        ("05", "stg_stock_prices", "not_null", "volume"): 1, ("05", fact, "not_null", "sector"): 2, ("05", fact, "not_null", "market_cap_tier"): 2,
        ("08", "dim_company", "not_null", "sector"): 1, ("08", fact, "not_null", "sector"): 1,
        ("09", fact, "not_null", "sector"): 1, ("09", fact, "not_null", "market_cap_tier"): 1, ("09", fact, "close_price_positive", "close_price"): 1,
        ("09", fact, "volume_positive", "volume"): 1, ("09", fact, "daily_return_within_bounds", "daily_return_pct"): 1,
    }


def test_repair_changes_only_missed_and_stale_days(replayed):
    storage, landing, universe, _ = replayed
    before = {tuple(r) for r in storage.raw_prices().collect()}
    repair_prices(storage, landing, universe)
    after = {tuple(r) for r in storage.raw_prices().collect()}
    assert {(r[0], str(r[1]), r[5]) for r in before - after} == {("AAA", "2024-01-04", 10.6), ("AAA", "2024-01-05", 10.8)}
    assert {(r[0], str(r[1]), r[5]) for r in after - before} == {("AAA", "2024-01-04", 12.0), ("AAA", "2024-01-05", 99.0), ("CCC", "2024-01-02", 1.0)}
    assert {r[7] for r in after - before} == {dt.datetime(2024, 1, 10, 19)}
    changed = [("AAA", "2024-01-04", "", "Mid Cap", 12.0), ("AAA", "2024-01-05", "", "Mid Cap", 99.0), ("CCC", "2024-01-02", "", "", 1.0)]
    assert facts(storage) == sorted([r for r in LOADED if r[:2] not in {c[:2] for c in changed}] + changed)
    repair_prices(storage, landing, universe)
    assert {tuple(r) for r in storage.raw_prices().collect()} == after


def test_a_mark_per_ticker_brings_new_histories(spark, root):
    got = q.fct_stock_prices_per_ticker_mark_query(spark, root, "2024-01-05").collect()
    assert sorted((r.ticker, str(r.trade_date), r.sector or "") for r in got) == [
        ("AAA", "2024-01-02", "Technology"), ("AAA", "2024-01-03", "Technology"), ("AAA", "2024-01-04", "Technology"), ("AAA", "2024-01-05", ""),
        ("BBB", "2023-12-29", ""), ("BBB", "2024-01-04", ""), ("CCC", "2024-01-02", ""), ("CCC", "2024-01-08", "")]


def test_extending_the_fact_twice_adds_nothing(replayed):
    storage, *_ = replayed
    staged = M.stg_stock_prices(storage.raw_prices()), M.stg_company_profiles(storage.raw_profiles())
    extend_fact(storage, *staged)
    assert facts(storage) == LOADED

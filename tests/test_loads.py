"""The loads: set-based replays equal the sequential daily runs, reruns change nothing."""

import datetime as dt

import pytest

from bourse.operators.universe import ticker_universe
from bourse.plans import loads as L
from bourse.plans.jobs import Storage, build_marts
from bourse.sources.landing import Landing
from bourse.sources.tables import TableStore
from tests.landing_zone import ZoneBuilder, d

NAN = float("nan")


def _zone():
    z = ZoneBuilder()
    z.watchlist("tech", "Technology", ["AAA", "BBB", "AAA"])
    z.watchlist("fin", "Financials", ["CCC", None])
    # First history file of AAA, then daily files, a re-run, a late correction and an empty file.
    z.price_file("AAA", "2024-01-05", [("2024-01-02", 10, 11, 9, 10.5, None, 100.0), ("2024-01-03", 10.5, 11, 10, 10.7, None, 120.0),
                                       ("2024-01-04", 10.7, 11, 10, 10.6, None, 90.0), ("2024-01-04", 10.7, 11, 10, 10.6, None, 90.0)])
    z.price_file("BBB", "2024-01-05", [("2023-12-29", 5, 5.5, 4.9, 5.2, 5.1, 10.5), ("2024-01-04", 5.2, 5.3, 5.0, 5.1, 5.0, NAN)])
    z.price_file("AAA", "2024-01-08", [("2024-01-05", 10.6, 10.9, 10.1, 10.8, None, 80.0)])
    z.price_file("AAA", "2024-01-08", [("2024-01-05", 10.6, 10.9, 10.1, 99.0, None, 80.0)])
    z.price_file("BBB", "2024-01-08", [])
    z.price_file("CCC", "2024-01-09", [("2024-01-02", 1, 1, 1, 1, None, 1.0), ("2024-01-08", 1, 1, 1, 0.004, None, 0.0)])
    z.price_file("AAA", "2024-01-09", [("2024-01-04", 10.7, 11, 10, 12.0, None, 95.0), ("2024-01-08", 10.8, 11, 10, 0.0, None, 70.0)])
    z.price_file("ZZZ", "2024-01-09", [("2024-01-08", 1, 1, 1, 1, None, 1.0)])
    z.profile("AAA", "2024-01-05", name="Alpha", industry="Technology", cap=250000.0, ipo="2000-01-01")
    z.profile("AAA", "2024-01-08", name="Alpha", industry=None, cap=9000.0)
    z.profile("BBB", "2024-01-08")
    z.profile("BBB", "2024-01-09", name="Beta", industry="Technology", cap=NAN, ipo="")
    z.profile(None, "2024-01-09", name="Nobody")
    z.statements_fetch("AAA", "2024-01-05", [(f"{y}-12-31", str(y), "FY", 100.0 + y, 1.0, 0.5) for y in range(2016, 2023)])
    z.statements_fetch("AAA", "2024-01-09", [])
    z.statements_fetch("BBB", "2024-01-08", [("2022-12-31", "2022", "FY", 5.0, 1.0, 0.1), ("", None, None, 1.0, None, None)])
    return z


RUN_DATES = [d("2024-01-05"), d("2024-01-08"), d("2024-01-09")]


@pytest.fixture(scope="module")
def zone(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("zone"))
    _zone().write(spark, root)
    return Landing(spark, root)


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.mark.parametrize("by_ticker", [False, True])
def test_price_replay_equals_daily_runs_and_reruns_change_nothing(spark, zone, tmp_path, by_ticker):
    universe = ticker_universe(zone.watchlists())
    store = TableStore(spark, str(tmp_path / "raw"))
    for day in RUN_DATES:
        L.run_price_load(store, zone, universe, day, by_ticker=by_ticker)
    cols = L.RAW_PRICE_COLUMNS
    schema = L.with_field(L.RAW_STOCK_PRICES, "trade_month", L.T.StringType())
    daily = _rows(store.read(L.PRICE_TABLE, schema).select(*cols), cols)
    L.run_price_load(store, zone, universe, RUN_DATES[-1], by_ticker=by_ticker)
    assert _rows(store.read(L.PRICE_TABLE, schema).select(*cols), cols) == daily
    replay = _rows(L.replay_price_loads(zone, universe, by_ticker=by_ticker), cols)
    assert replay == daily
    tickers = {r[0] for r in daily}
    assert "ZZZ" not in tickers


def test_global_mark_leaves_gaps_per_ticker_mark_fills_them(spark, zone):
    universe = ticker_universe(zone.watchlists())
    glob = L.replay_price_loads(zone, universe)
    per = L.replay_price_loads(zone, universe, by_ticker=True)
    ccc_glob = {r["trade_date"] for r in glob.where("ticker = 'CCC'").collect()}
    ccc_per = {r["trade_date"] for r in per.where("ticker = 'CCC'").collect()}
    assert d("2024-01-02") not in ccc_glob and d("2024-01-02") in ccc_per


def test_first_file_of_a_day_wins_over_its_rerun(spark, zone):
    rows = L.replay_price_loads(zone, ticker_universe(zone.watchlists())).where("ticker = 'AAA'").collect()
    assert {r["close_price"] for r in rows if r["trade_date"] == d("2024-01-05")} == {10.8}


def test_profile_replay_equals_daily_runs(spark, zone, tmp_path):
    universe = ticker_universe(zone.watchlists())
    store = TableStore(spark, str(tmp_path / "raw"))
    for day in RUN_DATES:
        L.run_profile_load(store, zone, universe, day)
    cols = L.RAW_PROFILE_COLUMNS
    daily = _rows(store.read(L.PROFILE_TABLE), cols)
    assert _rows(L.replay_profile_loads(zone, universe), cols) == daily
    by = {r[0]: r for r in daily}
    assert by["AAA"][2] is None and by["AAA"][4] == 9000.0
    assert by["AAA"][10] == dt.datetime(2024, 1, 5, 19) and by["AAA"][11] == dt.datetime(2024, 1, 8, 19)
    assert by["BBB"][10] == dt.datetime(2024, 1, 9, 19)


def test_statement_replay_equals_daily_runs(spark, zone, tmp_path):
    universe = ticker_universe(zone.watchlists())
    store = TableStore(spark, str(tmp_path / "raw"))
    for day in RUN_DATES:
        L.run_statement_load(store, zone, universe, day)
    cols = L.RAW_STATEMENT_COLUMNS
    daily = _rows(store.read(L.STATEMENT_TABLE), cols)
    replay = _rows(L.replay_statement_loads(zone, universe), cols)
    assert replay == daily
    aaa = [r for r in replay if r[0] == "AAA"]
    assert len(aaa) == 5 and min(r[2] for r in aaa) == "2018"


def test_build_marts_gate_skips_downstream_models(spark, zone, tmp_path):
    universe = ticker_universe(zone.watchlists())
    storage = Storage(spark, str(tmp_path / "store"))
    store = storage.raw
    for day in RUN_DATES:
        L.run_profile_load(store, zone, universe, day)
        L.run_price_load(store, zone, universe, day)
    status, ok = build_marts(storage, universe, gate=True)
    got = {r["model"]: (r["status"], r["failed_checks"]) for r in status.collect()}
    assert not ok
    assert got["stg_stock_prices"][0] == "fail"
    assert got["fct_stock_prices"] == ("skipped", None)
    status, _ = build_marts(storage, universe, gate=False)
    assert {r["model"]: r["status"] for r in status.collect()}["fct_stock_prices"] in ("pass", "fail")
    assert storage.fact().count() > 0


def test_only_the_last_statement_fetch_of_a_day_is_archived(spark):
    day = dt.date(2024, 3, 1)
    rows = [("A", day, 1, dt.datetime(2024, 3, 1, 19), "old"), ("A", day, 2, dt.datetime(2024, 3, 1, 20), "new"),
            ("A", dt.date(2024, 5, 1), 3, dt.datetime(2024, 5, 1, 19), "later")]
    df = spark.createDataFrame(rows, "ticker string, run_date date, file_id long, landed_at timestamp, v string")
    assert {r.v for r in L.last_fetch_per_run(df).collect()} == {"new", "later"}

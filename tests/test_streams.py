"""Streams over landed files equal their batch forms, however files fall into runs and wherever a run stops."""

import pytest
from pyspark.sql import functions as F

from bourse.operators import arrivals as AR
from bourse.operators.normalize import normalize_prices
from bourse.operators.universe import in_universe, ticker_universe
from bourse.operators.versions import latest_bars
from bourse.sources.landing import Landing
from bourse.sources.tables import TableStore
from bourse.streaming import jobs as J
from bourse.streaming.sources import LANDED_PRICE_SCHEMA, LANDED_PROFILE_SCHEMA, landed_stream
from tests.landing_zone import utc
from tests.test_loads import _zone


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module")
def zone(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("zone"))
    z = _zone()
    # A late file landed after later days, carrying an old correction.
    z.price_file("BBB", "2024-01-09", [("2023-12-29", 5, 5.5, 4.9, 5.9, 5.8, 11.0)], landed=utc("2024-01-10T09:00:00"))
    z.write(spark, root)
    return Landing(spark, root)


def _runs(spark, zone, table, schema, folder, job, days=("2024-01-05", "2024-01-08", "2024-01-09")):
    """Land each day's files and run the job after each; the last result."""
    for day in days:
        rows = zone.table(table).join(zone.file_arrivals(), "file_id").where(F.col("run_date") == day)
        rows.select(*schema.names).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        result = job(landed_stream(spark, f"{folder}/landing", schema), f"{folder}/job")
    return result


def test_price_streams_equal_batch(spark, zone, tmp_path):
    universe = ticker_universe(zone.watchlists())
    prices, arrivals = normalize_prices(zone.price_bars()), zone.file_arrivals()
    latest = latest_bars(prices, arrivals)
    for name, job, expected in (
        ("bars", lambda landed, root: J.catch_up_stream(landed, universe, root), in_universe(latest, universe)),
        ("closes", J.latest_close_stream, AR.latest_close(latest)),
        ("counts", J.quality_counts_stream, AR.quality_counts(prices)),
        ("alerts", J.late_bar_alert_stream, AR.late_bar_alerts(zone.price_bars(), arrivals)),
    ):
        assert _sorted(_runs(spark, zone, "price_bars", LANDED_PRICE_SCHEMA, str(tmp_path / name), job)) == _sorted(expected), name


def test_late_bars_by_hand(spark, zone, tmp_path):
    alerts = _runs(spark, zone, "price_bars", LANDED_PRICE_SCHEMA, str(tmp_path), J.late_bar_alert_stream)
    assert {(r.ticker, str(r.trade_date), str(r.mark)) for r in alerts.collect()} == {
        ("BBB", "2023-12-29", "2024-01-04"), ("BBB", "2024-01-04", "2024-01-04"), ("AAA", "2024-01-05", "2024-01-05"),
        ("CCC", "2024-01-02", "2024-01-05"), ("AAA", "2024-01-04", "2024-01-08"), ("AAA", "2024-01-08", "2024-01-08"),
        ("ZZZ", "2024-01-08", "2024-01-08"), ("BBB", "2023-12-29", "2024-01-08")}


def test_profile_stream_equals_batch(spark, zone, tmp_path):
    universe = ticker_universe(zone.watchlists())
    got = _runs(spark, zone, "profile_payloads", LANDED_PROFILE_SCHEMA, str(tmp_path), lambda landed, root: J.profile_upsert_stream(landed, universe, root))
    assert _sorted(got) == _sorted(AR.profiles_in_landing_order(zone.profile_payloads(), zone.file_arrivals(), universe))


@pytest.mark.parametrize("table", ["merged", "counts"])
def test_a_run_that_stops_after_appending_loses_and_repeats_nothing(spark, zone, tmp_path, table, monkeypatch):
    universe = ticker_universe(zone.watchlists())
    job = {"merged": lambda landed, root: J.catch_up_stream(landed, universe, root), "counts": J.quality_counts_stream}[table]

    def stops(landed, root):
        with monkeypatch.context() as broken:
            broken.setattr(TableStore, "replace_partitions", lambda *args: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                job(landed, root)
        job(landed, root)
        return job(landed, root)

    plain = _runs(spark, zone, "price_bars", LANDED_PRICE_SCHEMA, str(tmp_path / "plain"), job)
    assert _sorted(_runs(spark, zone, "price_bars", LANDED_PRICE_SCHEMA, str(tmp_path / "stopped"), stops)) == _sorted(plain)

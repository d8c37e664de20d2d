"""Approximate and sampled queries against exact answers."""

import importlib

from pyspark.sql import functions as F

from bourse.operators import sketches as SK
from bourse.plans.queries import Feeds

queries = importlib.import_module("bourse.plans.queries")


def test_distinct_tickers_per_day_within_tolerance(spark, data_dir):
    for zone in ("sf0.01", "odd"):
        bars = Feeds(spark, f"{data_dir}/{zone}").landing.price_bars()
        exact = {r[0]: r[1] for r in bars.groupBy(F.to_date("bar_ts")).agg(F.count_distinct("ticker")).collect()}
        approx = {r[0]: r[1] for r in SK.approx_distinct_tickers_daily(bars).collect()}
        assert approx.keys() == exact.keys()
        for day, n in exact.items():
            if n <= 100:
                assert approx[day] == n
            assert abs(approx[day] - n) <= 0.1 * n


def test_heavy_tickers_found(spark, data_dir):
    bars = Feeds(spark, f"{data_dir}/sf0.01").landing.price_bars()
    total = bars.count()
    exact = {r[0]: r[1] for r in bars.groupBy("ticker").count().collect()}
    got = {r["ticker"]: r["approx_rows"] for r in SK.top_tickers_by_rows(bars).collect()}
    heavy = {t for t, n in exact.items() if n >= 0.05 * total}
    assert heavy <= set(got)
    assert len(got) == max(10, len(heavy))
    for t, n in got.items():
        assert abs(n - exact[t]) <= 0.005 * total


def test_return_quantiles_within_rank_tolerance(spark, data_dir):
    f = Feeds(spark, f"{data_dir}/sf0.01")
    fact = f.fact().where(F.col("daily_return_pct").isNotNull())
    groups = {}
    for r in fact.select("sector", "daily_return_pct").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in queries.approx_return_quantiles_query(spark, f"{data_dir}/sf0.01").collect():
        values = sorted(groups[r["sector"]])
        n = len(values)
        assert r["n"] == n
        for q, name in ((0.01, "p01"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            v = r[name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_and_sized(spark, data_dir):
    f = Feeds(spark, f"{data_dir}/sf0.01")
    a = SK.sampled_rows(f.prices(), 0.05, seed=7).collect()
    b = SK.sampled_rows(f.prices(), 0.05, seed=7).collect()
    n = f.prices().count()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    sd = (n * 0.05 * 0.95) ** 0.5
    assert abs(len(a) - 0.05 * n) <= 4 * sd


def test_sample_does_not_depend_on_partitioning(spark):
    rows = [(i % 400, None if i % 7 else "x") for i in range(2000)]
    df = spark.createDataFrame(rows, "a long, b string")
    one, many = (sorted(map(str, SK.sampled_rows(df.repartition(n), 0.3).collect())) for n in (1, 9))
    assert one == many and 480 < len(one) < 720

"""Plan properties: broadcast of the small sides, pushed filters and pruned scans, no Python in batch plans."""

import datetime as dt
import importlib

from bourse.plans.queries import Feeds

queries = importlib.import_module("bourse.plans.queries")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_enrichment_is_a_broadcast_join(spark, data_dir):
    plan = _plan(Feeds(spark, f"{data_dir}/sf0.001").fact())
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan


def test_price_source_pushes_the_date_range_to_the_scan(spark, data_dir):
    plan = _plan(queries.price_source_query(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(bar_ts" in plan and "LessThan(bar_ts" in plan


def test_batch_plans_have_no_python(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for fn in (queries.fct_stock_prices_frame, queries.latest_bars_query, queries.top_movers_query,
               queries.valuation_ratios_asof_query, queries.segment_daily_summary_query):
        plan = _plan(fn(spark, root))
        assert "Python" not in plan and "ArrowEval" not in plan, fn.__name__


def test_incremental_reads_prune_month_partitions(spark, tmp_path):
    import datetime as dt

    from bourse.sources.tables import TableStore, rows_since, with_month

    rows = [("A", dt.date(2024, m, 15), float(m)) for m in range(1, 13)]
    df = spark.createDataFrame(rows, "ticker string, trade_date date, close_price double")
    store = TableStore(spark, str(tmp_path))
    store.overwrite("prices", with_month(df), ["trade_month"], reads_target=False)
    recent = rows_since(store.read("prices", "ticker string, trade_date date, close_price double, trade_month string"),
                        dt.date(2024, 11, 1))
    plan = _plan(recent)
    assert "PartitionFilters: [isnotnull(trade_month" in plan and "2024-11" in plan
    assert sorted(r["trade_date"].month for r in recent.collect()) == [11, 12]


def test_segments_are_summed_from_one_row_per_ticker_and_day(spark):
    from bourse.operators.analytics import segment_daily_summary

    day = dt.date(2024, 1, 2)
    fact = spark.createDataFrame([
        (day, "A", "Tech", "Large", 2.0, 10), (day, "A", "Tech", "Small", -1.0, None), (day, "A", None, "Large", None, 5),
        (day, "B", "Tech", "Large", 0.0, 1), (day, None, None, None, None, None),
    ], "trade_date date, ticker string, sector string, market_cap_tier string, daily_return_pct double, volume long")
    got = segment_daily_summary(fact)
    assert {tuple(r)[1:] for r in got.collect()} == {
        ("sector", "Tech", 3, 2, 1, 1, 1 / 3, 11), ("sector", None, 2, 1, 0, 0, None, 5),
        ("tier", "Large", 3, 2, 1, 0, 1.0, 16), ("tier", "Small", 1, 1, 0, 1, -1.0, None), ("tier", None, 1, 0, 0, 0, None, None),
        ("all", None, 5, 2, 1, 1, 1 / 3, 16)}
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and plan.index("Generate") < plan.rindex("Aggregate")


def test_partitions_that_are_read_are_replaced_in_one_write(spark, tmp_path):
    from bourse.sources.tables import TableStore

    store = TableStore(spark, str(tmp_path))
    rows = spark.createDataFrame([("A", 1.0, "2024-01"), ("B", 2.0, "2024-02")], "ticker string, close_price double, trade_month string")
    store.overwrite("prices", rows, ["trade_month"], reads_target=False)
    stored = store.read("prices", rows.schema)
    store.replace_partitions("prices", stored.where("trade_month = '2024-01'").withColumn("close_price", stored.close_price + 1), ["trade_month"])
    assert sorted(map(tuple, store.read("prices", rows.schema).collect())) == [("A", 2.0, "2024-01"), ("B", 2.0, "2024-02")]
    assert not (tmp_path / "_staging").exists()


def test_a_patch_writes_its_months_once(spark, tmp_path):
    from bourse.sources.tables import TableStore, patch_rows

    store, schema = TableStore(spark, str(tmp_path)), "ticker string, close_price double, trade_month string"
    store.overwrite("prices", spark.createDataFrame([("A", 1.0, "2024-01"), ("B", 2.0, "2024-01"), ("C", 3.0, "2024-02")], schema),
                    ["trade_month"], reads_target=False)
    new = spark.createDataFrame([("A", 9.0, "2024-01"), ("D", 4.0, "2024-03")], schema)
    patch_rows(store, "prices", store.read("prices", schema), new.select("ticker", "trade_month"), new)
    assert sorted(map(tuple, store.read("prices", schema).collect())) == [
        ("A", 9.0, "2024-01"), ("B", 2.0, "2024-01"), ("C", 3.0, "2024-02"), ("D", 4.0, "2024-03")]
    assert not (tmp_path / "_staging").exists()
    patch_rows(store, "prices", store.read("prices", schema), new.select("ticker", "trade_month").where("ticker = 'D'"), new.limit(0))
    assert sorted(r.ticker for r in store.read("prices", schema).collect()) == ["A", "B", "C"]

"""Monthly bars, portfolios, betas, margins, misspelt bars and the change feed against results worked out by hand."""

import datetime as dt

import pytest

from bourse import session
from bourse.operators import analytics as A
from bourse.operators import statements as ST
from bourse.operators.monthly import momentum_portfolios, monthly_bars
from bourse.operators.versions import bar_changes
from bourse.plans import queries as q
from tests.landing_zone import ZoneBuilder, d, utc

FACT = "ticker string, trade_date date, open_price double, high_price double, low_price double, close_price double, volume long"


def test_monthly_bars_look_back_one_calendar_month(spark):
    rows = [("A", d("2024-01-03"), None, 5.0, 2.0, 4.0, 10), ("A", d("2024-01-04"), 3.0, 9.0, 1.0, 8.0, None), ("A", d("2024-01-04"), 3.5, 7.0, 3.0, 7.0, 99),
            ("A", d("2024-02-01"), 8.0, 8.0, 8.0, 10.0, None), ("A", d("2024-04-01"), 8.0, None, 8.0, 12.0, 1), ("B", d("2024-02-01"), 1.0, 1.0, 1.0, 0.0, 1),
            ("B", d("2024-03-01"), 1.0, 1.0, 1.0, 1.0, 1)]
    got = {(r.ticker, str(r.month)): tuple(r[2:]) for r in monthly_bars(spark.createDataFrame(rows, FACT)).collect()}
    assert got == {
        ("A", "2024-01-01"): (3.0, 9.0, 1.0, 8.0, 10, 2, None), ("A", "2024-02-01"): (8.0, 8.0, 8.0, 10.0, None, 1, 25.0),
        ("A", "2024-04-01"): (8.0, None, 8.0, 12.0, 1, 1, None), ("B", "2024-02-01"): (1.0, 1.0, 1.0, 0.0, 1, 1, None),
        ("B", "2024-03-01"): (1.0, 1.0, 1.0, 1.0, 1, 1, None)}


def test_winners_and_losers_are_ranked_by_the_past_alone(spark):
    closes = {"A": {"2023-01": 1, "2024-01": 4, "2024-02": 6}, "B": {"2023-01": 1, "2024-01": 2, "2024-02": 1, "2023-02": 1},
              "C": {"2023-01": 1, "2024-01": 2}, "D": {"2024-01": 1, "2024-02": 9}}
    rows = [(t, d(f"{m}-01"), float(c)) for t, months in closes.items() for m, c in months.items()]
    made = spark.createDataFrame(rows, "ticker string, month date, close_price double")
    got = {(str(r.month), r.portfolio): (r.tickers, round(r.return_pct, 9), round(r.value, 9)) for r in momentum_portfolios(made, 2).collect()}
    assert got == {("2024-02-01", 1): (2, 0.0, 100.0), ("2024-02-01", 2): (1, 0.0, 100.0)}
    more = momentum_portfolios(made, 5).collect()
    assert {r.portfolio: r.return_pct for r in more} == {1: 50.0, 2: -50.0, 4: 0.0}


def test_beta_and_correlation(spark):
    days = [d(f"2024-01-0{n}") for n in range(2, 6)]
    rows = [("A", day, r) for day, r in zip(days, (2.0, -2.0, 4.0, None), strict=True)] + [("B", day, 0.0) for day in days[:3]] + [("C", days[3], 1.0)]
    got = {r.ticker: (r.days, r.beta, r.correlation) for r in A.market_beta(spark.createDataFrame(rows, "ticker string, trade_date date, return_pct double")).collect()}
    assert got["A"] == (3, pytest.approx(2.0), pytest.approx(1.0))
    assert got["B"] == (3, pytest.approx(0.0), None)
    assert got["C"] == (1, None, None)


def test_both_drawdown_statements_agree(spark, data_dir):
    def rows(df):
        return {r[0]: (round(r[1], 9), *r[2:]) for r in df.collect()}

    fact = q.Feeds(spark, f"{data_dir}/sf0.001").fact().checkpoint()
    one_a_day = A.one_row_per_day(fact)
    assert rows(A.drawdowns(one_a_day)) == rows(spark.sql(A.MAXIMUM_DRAWDOWN_SQL, fact=one_a_day))


def test_margins_against_peers(spark):
    schema = ("ticker string, fiscal_date date, fiscal_year string, period string, revenue double, gross_profit double, operating_income double, "
              "net_income double, run_date date, landed_at timestamp, file_id long")
    day, at = d("2024-01-02"), dt.datetime(2024, 1, 2, 19)
    rows = [("A", day, "2023", "fy", 100.0, 50.0, None, 10.0, day, at, 1), ("A", day, "2023", "FY", 200.0, 50.0, 20.0, 10.0, day, at, 2),
            ("B", day, "2023", "FY", 100.0, float("nan"), 1.0, 20.0, day, at, 3), ("C", day, "2023", "FY", 0.0, 1.0, 1.0, 1.0, day, at, 4),
            ("D", day, "2023", "FY", 10.0, 1.0, 1.0, 1.0, day, at, 5), ("A", day, None, "FY", 1.0, 1.0, 1.0, 1.0, day, at, 2), ("A", day, "2023", "Q1", 1.0, 1.0, 1.0, 1.0, day, at, 9)]
    companies = spark.createDataFrame([(t, "Technology") for t in "ABC"], "ticker string, sector string")
    got = {r.ticker: tuple(r[5:]) for r in ST.company_margins(spark.createDataFrame(rows, schema), companies).collect()}
    assert got == {"A": (25.0, 10.0, 5.0, 2, 12.5, 2), "B": (None, 1.0, 20.0, 2, 12.5, 1), "C": (None, None, None, 2, 12.5, None), "D": (10.0, 10.0, 10.0, 1, 10.0, 1)}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    z = ZoneBuilder()
    z.watchlist("all", "Technology", ["AAA", "BBB", "bbb"])
    bar = ("2024-01-02", 1, 1, 1, 1, None, 1.0)
    z.price_file("AAA", "2024-01-03", [bar])
    z.price_file(" aaa", "2024-01-04", [bar, ("2024-01-03", 2, 2, 2, 2, None, 2.0)])
    z.price_file("aaa ", "2024-01-05", [("2024-01-03", 3, 3, 3, 3, None, 2.0)], landed=utc("2024-01-04T01:00:00"))
    z.price_file("Bbb", "2024-01-04", [bar])
    z.price_file("AAA", "2024-01-05", [bar, ("2024-01-04", 4, 4, 4, 4, None, None)])
    z.price_file("AAA", "2024-01-08", [("2024-01-02", 1, 1, 1, 5, None, 1.0), ("2024-01-04", 4, 4, 4, 4, None, None)])
    z.price_file("AAA", "2024-01-09", [bar])
    return z.write(spark, str(tmp_path_factory.mktemp("reports")))


def test_misspelt_bars_are_recovered_once(spark, root):
    from bourse.plans.jobs import recover_misspelt_bars

    f, storage = q._stored_fact(spark, root, "recovered")
    before = storage.raw_prices().count()
    for _ in range(2):
        got = recover_misspelt_bars(storage, f.landing, f.universe()).collect()
        assert [(r.ticker, str(r.trade_date), r.close_price) for r in got] == [("AAA", "2024-01-03", 2.0)]
        assert storage.raw_prices().count() == before + 1
        assert storage.fact().where("trade_date = '2024-01-03'").count() == 1


@pytest.mark.parametrize("until", ["2024-01-01", "2024-01-05", "2024-01-08", "2024-01-09"])
def test_change_feed_follows_versions_over_runs(spark, root, until):
    got = q.bar_change_feed_query(spark, root, until).where("ticker = 'AAA'").collect()
    assert sorted((str(r.trade_date)[8:], r.change_no, r.op, r.close_price, r.previous_close, str(r.changed_at)[8:10]) for r in got) == [
        ("02", 1, "insert", 1.0, None, "03"), ("02", 2, "update", 5.0, 1.0, "08"), ("02", 3, "update", 1.0, 5.0, "09"), ("04", 1, "insert", 4.0, None, "05")]


def test_change_feed_is_dealt_to_more_tasks_as_it_grows(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    assert session.tasks_for(spark.range(1000)) == 100
    day, landed = dt.date(2024, 1, 2), dt.datetime(2024, 1, 3)
    bars = spark.createDataFrame(
        [(f"T{i % 9}", day, 1.0, 1.0, 1.0, 1.0 + i // 9, 5, i, landed) for i in range(18)],
        "ticker string, trade_date date, open_price double, high_price double, low_price double, close_price double, "
        "volume bigint, file_id bigint, landed_at timestamp")
    changes = bar_changes(bars, tasks=7)
    assert changes.rdd.getNumPartitions() == 7
    assert sorted((r.ticker, r.change_no, r.op, r.previous_close) for r in changes.collect()) == [
        (f"T{i}", *change) for i in range(9) for change in ((1, "insert", None), (2, "update", 1.0))]

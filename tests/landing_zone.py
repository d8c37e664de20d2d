"""Small landing zones built by the tests: every table of a landing folder, written as Parquet.

The symbols, prices and payloads are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

PRICE_BARS = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("bar_ts", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()), T.StructField("volume", T.DoubleType()),
    T.StructField("file_id", T.LongType()), T.StructField("run_date", T.DateType()),
])
PROFILE_PAYLOADS = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("industry", T.StringType()),
    T.StructField("exchange", T.StringType()), T.StructField("market_capitalization", T.DoubleType()),
    T.StructField("country", T.StringType()), T.StructField("currency", T.StringType()),
    T.StructField("logo", T.StringType()), T.StructField("ipo", T.StringType()),
    T.StructField("weburl", T.StringType()), T.StructField("run_date", T.DateType()),
])
STATEMENT_PAYLOADS = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("ticker", T.StringType()),
    T.StructField("date", T.StringType()), T.StructField("calendar_year", T.StringType()),
    T.StructField("period", T.StringType()), T.StructField("revenue", T.DoubleType()),
    T.StructField("gross_profit", T.DoubleType()), T.StructField("operating_income", T.DoubleType()),
    T.StructField("net_income", T.DoubleType()), T.StructField("eps", T.DoubleType()),
    T.StructField("ebitda", T.DoubleType()), T.StructField("run_date", T.DateType()),
])
LANDED_FILES = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("dataset", T.StringType()),
    T.StructField("ticker", T.StringType()), T.StructField("run_date", T.DateType()),
    T.StructField("object_key", T.StringType()), T.StructField("n_records", T.IntegerType()),
    T.StructField("size_bytes", T.LongType()), T.StructField("landed_at", T.TimestampType()),
])
WATCHLISTS = T.StructType([
    T.StructField("list_name", T.StringType()), T.StructField("sector", T.StringType()),
    T.StructField("symbols", T.ArrayType(T.StringType())), T.StructField("updated_at", T.TimestampType()),
])


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def utc(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


class ZoneBuilder:
    """Collects landing rows and writes them as a landing folder."""

    def __init__(self):
        self.bars, self.profiles, self.statements, self.files = [], [], [], []
        self.lists = []
        self._next = 1

    def _file(self, dataset, ticker, run_date, n, landed=None):
        fid = self._next
        self._next += 1
        landed = landed or utc(f"{run_date}T19:{fid % 60:02d}:00")
        key = f"{dataset}/{ticker}/{run_date}.json" if ticker is not None else f"{dataset}/{run_date}.json"
        self.files.append((fid, dataset, ticker, d(run_date), key, n, 100 * n + 2, landed))
        return fid

    def price_file(self, ticker, run_date, bars, landed=None):
        """``bars``: tuples (day, open, high, low, close, adj_close, volume)."""
        fid = self._file("stock_prices", ticker, run_date, len(bars), landed)
        for day, o, h, lo, c, a, v in bars:
            prices = [None if x is None else float(x) for x in (o, h, lo, c, a, v)]
            self.bars.append((ticker, ts(f"{day}T00:00:00"), *prices, fid, d(run_date)))
        return fid

    def profile(self, ticker, run_date, name=None, industry=None, cap=None, ipo=None, landed=None, **kw):
        fid = self._file("company_profiles", ticker, run_date, 1, landed)
        self.profiles.append((fid, ticker, name, industry, kw.get("exchange"), cap, kw.get("country"),
                              kw.get("currency"), kw.get("logo"), ipo, kw.get("weburl"), d(run_date)))
        return fid

    def statements_fetch(self, ticker, run_date, rows, landed=None):
        """``rows``: tuples (date, calendar_year, period, revenue, net_income, eps)."""
        fid = self._file("financial_statements", ticker, run_date, len(rows), landed)
        for date, year, period, rev, ni, eps in rows:
            self.statements.append((fid, ticker, date, year, period, rev, None, None, ni, eps, None, d(run_date)))
        return fid

    def watchlist(self, name, sector, symbols):
        self.lists.append((name, sector, symbols, utc("2020-12-30T12:00:00")))

    def write(self, spark, root: str) -> str:
        for name, rows, schema in (
            ("price_bars", self.bars, PRICE_BARS),
            ("profile_payloads", self.profiles, PROFILE_PAYLOADS),
            ("statement_payloads", self.statements, STATEMENT_PAYLOADS),
            ("landed_files", self.files, LANDED_FILES),
            ("watchlists", self.lists, WATCHLISTS),
        ):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
        return root

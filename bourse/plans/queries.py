"""Named queries over a landing-zone folder: each is ``f(spark, root) -> DataFrame``.

These are the library's entry points for reports and checks.  Each reads the
landing tables under ``root`` and composes operators; jobs that must store
tables write them under a fresh folder of the session's shared root and return
the stored result read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import analytics as A
from bourse.operators import profiles as P
from bourse.operators import quality as Q
from bourse.operators import sketches as SK
from bourse.operators import statements as ST
from bourse.operators.normalize import normalize_prices, normalize_profiles, normalize_statements
from bourse.operators.monthly import momentum_portfolios, monthly_bars
from bourse.operators.universe import in_universe, ticker_universe
from bourse.operators.versions import bar_corrections as _bar_corrections
from bourse.operators.versions import duplicate_bars as _duplicate_bars
from bourse.operators.versions import latest_bars as _latest_bars
from bourse.plans import loads as L
from bourse.plans import models as M
from bourse.sources.landing import PRICE_DATASET, Landing


def _d(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


class Feeds:
    """The landing zone plus the derived inputs most queries share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.landing = Landing(spark, root)

    def universe(self) -> DataFrame:
        if not hasattr(self, "_universe"):
            self._universe = ticker_universe(self.landing.watchlists(), checked=True)
        return self._universe

    def prices(self, run_before=None, run_from=None) -> DataFrame:
        bars = self.landing.price_bars()
        if run_before is not None:
            bars = bars.where(F.col("run_date") < F.lit(_d(run_before)))
        if run_from is not None:
            bars = bars.where(F.col("run_date") >= F.lit(_d(run_from)))
        return normalize_prices(bars)

    def price_arrivals(self) -> DataFrame:
        return self.landing.file_arrivals(PRICE_DATASET)

    def latest_bars(self, run_before=None, run_from=None) -> DataFrame:
        return _latest_bars(self.prices(run_before, run_from), self.price_arrivals())

    def raw_prices(self, as_of=None, by_ticker=False) -> DataFrame:
        return L.replay_price_loads(self.landing, self.universe(), as_of, by_ticker)

    def raw_profiles(self, as_of=None) -> DataFrame:
        return L.replay_profile_loads(self.landing, self.universe(), as_of)

    def stg_prices(self, as_of=None) -> DataFrame:
        return M.stg_stock_prices(self.raw_prices(as_of))

    def stg_profiles(self, as_of=None) -> DataFrame:
        return M.stg_company_profiles(self.raw_profiles(as_of))

    def fact(self, as_of=None) -> DataFrame:
        return M.fct_stock_prices(self.stg_prices(as_of), self.stg_profiles(as_of))


# ----------------------------------------------------------------------------- feeds


def ticker_universe_query(spark, root):
    """Symbols requested by the watchlists."""
    return Feeds(spark, root).universe()


def normalize_prices_query(spark, root):
    """Provider bars as typed price records, one row per bar."""
    return Feeds(spark, root).prices()


def normalize_profiles_query(spark, root):
    """Profile payloads on the raw profile schema."""
    return normalize_profiles(Landing(spark, root).profile_payloads())


def normalize_statements_query(spark, root):
    """Statement payload rows on the raw statement schema."""
    return normalize_statements(Landing(spark, root).statement_payloads())


def latest_bars_query(spark, root):
    """One current bar per ticker and day, latest-landed version winning."""
    return Feeds(spark, root).latest_bars()


def duplicate_bars_query(spark, root):
    """Ticker-days delivered more than once."""
    return _duplicate_bars(Feeds(spark, root).prices())


def bar_corrections_query(spark, root):
    """Bars restated by later files."""
    f = Feeds(spark, root)
    return _bar_corrections(f.prices(), f.price_arrivals())


# ----------------------------------------------------------------------------- models


def stg_stock_prices_query(spark, root):
    """Staged prices from the replayed raw price table."""
    return Feeds(spark, root).stg_prices()


def stg_company_profiles_query(spark, root):
    """Staged profiles from the replayed raw profile table."""
    return Feeds(spark, root).stg_profiles()


def fct_stock_prices_frame(spark, root):
    """Price fact, full build, without storing it."""
    return Feeds(spark, root).fact()


def check_not_null_query(spark, root):
    """Not-null violations of the staged prices."""
    stg = Feeds(spark, root).stg_prices()
    return Q.check_not_null(stg, ["ticker", "trade_date", "close_price", "volume", "daily_return_pct"])


def check_unique_query(spark, root):
    """Duplicated (ticker, trade_date) keys of the staged prices."""
    return Q.check_unique(Feeds(spark, root).stg_prices(), ["ticker", "trade_date"])


def check_accepted_values_query(spark, root):
    """Price-feed tickers outside the universe."""
    f = Feeds(spark, root)
    return Q.check_accepted_values(f.landing.price_bars(), "ticker", f.universe())


def check_close_positive_query(spark, root):
    """Fact rows with a rounded close of zero or below."""
    return Q.check_close_positive(Feeds(spark, root).fact())


def check_volume_positive_query(spark, root):
    """Fact rows with a volume of zero or below."""
    return Q.check_volume_positive(Feeds(spark, root).fact())


def check_return_bounds_query(spark, root):
    """Fact rows with a rounded return beyond plus or minus 75 percent."""
    return Q.check_return_bounds(Feeds(spark, root).fact())


# ----------------------------------------------------------------------------- analytics


def close_to_close_returns_query(spark, root):
    """Day-over-day close returns from the fact."""
    return A.close_to_close_returns(Feeds(spark, root).fact())


def moving_averages_query(spark, root):
    """20- and 50-row moving averages of the close."""
    return A.moving_averages(Feeds(spark, root).fact())


def rolling_volatility_query(spark, root):
    """Rolling 20-row volatility of the daily return."""
    return A.rolling_volatility(Feeds(spark, root).fact())


def drawdowns_query(spark, root):
    """Maximum drawdown per ticker."""
    return A.drawdowns(Feeds(spark, root).fact())


def fifty_two_week_range_query(spark, root):
    """52-week high and low per ticker."""
    return A.fifty_two_week_range(Feeds(spark, root).fact())


def top_movers_query(spark, root):
    """Daily top five gainers and losers."""
    return A.top_movers(Feeds(spark, root).fact())


def volume_leaders_query(spark, root):
    """Monthly top ten tickers by volume."""
    return A.volume_leaders(Feeds(spark, root).fact())


def segment_daily_summary_query(spark, root):
    """Daily breadth by sector, tier and market."""
    return A.segment_daily_summary(Feeds(spark, root).fact())


def sector_cap_weighted_returns_query(spark, root):
    """Daily equal- and cap-weighted sector returns."""
    f = Feeds(spark, root)
    return A.sector_cap_weighted_returns(f.fact(), M.dim_company(f.stg_profiles()))


def tier_distribution_query(spark, root):
    """Companies and market value per tier and sector."""
    return A.tier_distribution(M.dim_company(Feeds(spark, root).stg_profiles()))


def approx_return_quantiles_query(spark, root):
    """Approximate return percentiles per sector."""
    return A.approx_return_quantiles(Feeds(spark, root).fact())


# ----------------------------------------------------------------------------- feed audits


def price_source_query(spark, root, start="2024-01-01", end="2024-07-01"):
    """Universe bars with trade dates in [start, end)."""
    from bourse.sources.feeds import price_source

    f = Feeds(spark, root)
    return price_source(f.landing.price_bars(), f.universe(), _d(start), _d(end))


def profile_source_query(spark, root, as_of=None):
    """Current non-empty profile payload per universe ticker."""
    from bourse.sources.feeds import profile_source

    f = Feeds(spark, root)
    return profile_source(f.landing, f.universe(), _d(as_of) if as_of else None)


def statement_source_query(spark, root, as_of=None):
    """Rows of each universe ticker's latest non-empty statement fetch."""
    from bourse.sources.feeds import statement_source

    f = Feeds(spark, root)
    return statement_source(f.landing, f.universe(), _d(as_of) if as_of else None)


def point_in_time_prices_query(spark, root, as_of="2024-06-28 20:00:00"):
    """Price history as known at a past UTC instant."""
    from bourse.sources.feeds import point_in_time_bars

    f = Feeds(spark, root)
    return point_in_time_bars(f.landing, f.prices(), as_of)


def validate_price_rows_query(spark, root):
    """Quarantine landed price rows breaking a feed rule, with their problem codes; returns the quarantine table."""
    from bourse.plans.jobs import quarantine_price_rows

    f = Feeds(spark, root)
    _, quarantined = quarantine_price_rows(_storage(spark, "validate_price_rows"), f.landing.price_bars(), f.universe())
    return quarantined


# ----------------------------------------------------------------------------- statements and profiles


def _statement_rows(spark, root):
    return L.statement_rows(Landing(spark, root))


def latest_statements_query(spark, root, n=5):
    """Newest statements per ticker in their latest version."""
    return ST.latest_statements(_statement_rows(spark, root), n)


def statement_restatements_query(spark, root):
    """Annual figures changed between fetches."""
    return ST.statement_restatements(_statement_rows(spark, root))


def revenue_growth_query(spark, root):
    """Year-over-year revenue and net income growth."""
    return ST.revenue_growth(_statement_rows(spark, root))


def valuation_ratios_asof_query(spark, root):
    """Price-to-earnings from statements known by each day."""
    f = Feeds(spark, root)
    prices = A.one_row_per_day(f.fact().select("ticker", "trade_date", "close_price"), order=("close_price",))
    return ST.valuation_ratios_asof(prices, _statement_rows(spark, root))


def profile_history_query(spark, root):
    """Company profile versions with validity dates."""
    f = Feeds(spark, root)
    return P.profile_history(L.profile_fetches(f.landing, f.universe()))


def tier_migrations_query(spark, root):
    """Moves between size tiers across profile fetches."""
    f = Feeds(spark, root)
    return P.tier_migrations(L.profile_fetches(f.landing, f.universe()))


def sector_label_conflicts_query(spark, root):
    """Tickers whose provider sector disagrees with their watchlists."""
    f = Feeds(spark, root)
    return P.sector_label_conflicts(M.dim_company(f.stg_profiles()), f.landing.watchlists())


# ----------------------------------------------------------------------------- sketches


def approx_distinct_tickers_daily_query(spark, root):
    """Approximate distinct tickers per trade date."""
    return SK.approx_distinct_tickers_daily(Landing(spark, root).price_bars())


def approx_top_tickers_by_rows_query(spark, root):
    """Heaviest tickers by delivered rows."""
    return SK.top_tickers_by_rows(Landing(spark, root).price_bars())


def sampled_bar_audit_query(spark, root, fraction=0.001, seed=42):
    """Reproducible sample of normalised bars."""
    return SK.sampled_rows(Feeds(spark, root).prices(), fraction, seed)


# ----------------------------------------------------------------------------- stored jobs


def _storage(spark, name: str, layout: str = "lines"):
    from bourse.plans.jobs import Storage
    from bourse.session import fresh_dir

    return Storage(spark, fresh_dir(spark, name), layout)


def fct_stock_prices_query(spark, root):
    """Build the price fact in full, store it partitioned by month and return it read back."""
    from bourse.sources.tables import split_by_month, with_month

    storage = _storage(spark, "fct_stock_prices")
    fact = Feeds(spark, root).fact()
    storage.marts.overwrite("fct_stock_prices", split_by_month(with_month(fact)), ["trade_month"], reads_target=False)
    return storage.fact()


def dim_company_query(spark, root):
    """Build the company dimension, overwrite the stored table in full and return it read back."""
    storage = _storage(spark, "dim_company")
    storage.marts.overwrite("dim_company", M.dim_company(Feeds(spark, root).stg_profiles()), reads_target=False)
    return storage.dim()


def load_prices_query(spark, root, as_of=None):
    """Replay the daily price load over every landed run date; the stored raw price table."""
    from bourse.plans.jobs import load_prices_replay

    f = Feeds(spark, root)
    return load_prices_replay(_storage(spark, "load_prices"), f.landing, f.universe(), _d(as_of) if as_of else None)


def load_prices_per_ticker_mark_query(spark, root, as_of=None):
    """The price load replay with a mark per ticker."""
    from bourse.plans.jobs import load_prices_replay

    f = Feeds(spark, root)
    return load_prices_replay(_storage(spark, "load_prices_per_ticker"), f.landing, f.universe(),
                              _d(as_of) if as_of else None, by_ticker=True)


def load_profiles_query(spark, root, as_of=None):
    """Replay the profile load over every landed payload; the stored raw profile table."""
    from bourse.plans.jobs import load_profiles_replay

    f = Feeds(spark, root)
    return load_profiles_replay(_storage(spark, "load_profiles"), f.landing, f.universe(), _d(as_of) if as_of else None)


def load_statements_query(spark, root, as_of=None):
    """Replay the statement load; the stored raw statement table."""
    from bourse.plans.jobs import load_statements_replay

    f = Feeds(spark, root)
    return load_statements_replay(_storage(spark, "load_statements"), f.landing, f.universe(), _d(as_of) if as_of else None)


def _stored_raw(spark, root, name):
    from bourse.plans.jobs import load_prices_replay, load_profiles_replay

    f = Feeds(spark, root)
    storage = _storage(spark, name)
    load_profiles_replay(storage, f.landing, f.universe(), archive=False)
    load_prices_replay(storage, f.landing, f.universe(), archive=False)
    return f, storage


def build_marts_query(spark, root, gate=True):
    """Build and check the marts from the replayed raw tables; one status row per model."""
    from bourse.plans.jobs import build_marts

    f, storage = _stored_raw(spark, root, "build_marts")
    status, _ = build_marts(storage, f.universe(), gate)
    return status


def quality_report_query(spark, root):
    """All 26 declared checks over the four models, built without gating."""
    from bourse.plans.jobs import build_models

    f, storage = _stored_raw(spark, root, "quality_report")
    return Q.quality_report(build_models(storage.raw_prices(), storage.raw_profiles()), f.universe())


def daily_refresh_query(spark, root, run_date=None, gate=True):
    """One scheduled day (default: the latest landed run date) on top of the earlier days' tables."""
    from bourse.plans.jobs import daily_refresh, prepare_before

    f = Feeds(spark, root)
    day = _d(run_date) if run_date else f.landing.landed_files().agg(F.max("run_date")).first()[0]
    storage = _storage(spark, "daily_refresh")
    prepare_before(storage, f.landing, f.universe(), day)
    return daily_refresh(storage, f.landing, f.universe(), day, gate)


# ----------------------------------------------------------------------------- table maintenance


def replay_daily_refresh_query(spark, root):
    """Every landed day loaded and built from empty tables on: what each run loaded, skipped and added."""
    from bourse.plans.history import replay_daily_refresh

    f = Feeds(spark, root)
    return replay_daily_refresh(_storage(spark, "replay_daily_refresh"), f.landing, f.universe())


def quality_report_by_run_query(spark, root):
    """The declared checks over what each daily run stored, to see when a defect entered the feed."""
    from bourse.plans.history import replay_daily_refresh

    f = Feeds(spark, root)
    storage = _storage(spark, "quality_report_by_run")
    replay_daily_refresh(storage, f.landing, f.universe())
    return storage.reports.read("run_checks")


def _stored_fact(spark, root, name):
    """The stored raw tables and the fact built from them."""
    from bourse.sources.tables import split_by_month, with_month

    f, storage = _stored_raw(spark, root, name)
    fact = M.fct_stock_prices(M.stg_stock_prices(storage.raw_prices()), M.stg_company_profiles(storage.raw_profiles()))
    storage.marts.overwrite("fct_stock_prices", split_by_month(with_month(fact)), ["trade_month"], reads_target=False)
    return f, storage


def repair_prices_query(spark, root):
    """The stored prices after the windowed loads, with landed days that they missed or hold stale put right."""
    from bourse.plans.jobs import repair_prices

    f, storage = _stored_fact(spark, root, "repair_prices")
    repair_prices(storage, f.landing, f.universe())
    return storage.raw_prices()


def fct_stock_prices_per_ticker_mark_query(spark, root, first_as_of="2024-12-31"):
    """A fact built as of one day, then extended by each ticker's own mark through the latest run."""
    from bourse.plans.jobs import extend_fact
    from bourse.sources.tables import split_by_month, with_month

    f = Feeds(spark, root)
    storage = _storage(spark, "fct_per_ticker_mark")
    first = M.fct_stock_prices(M.stg_stock_prices(f.raw_prices(_d(first_as_of), by_ticker=True)), f.stg_profiles(_d(first_as_of)))
    storage.marts.overwrite("fct_stock_prices", split_by_month(with_month(first)), ["trade_month"], reads_target=False)
    extend_fact(storage, M.stg_stock_prices(f.raw_prices(by_ticker=True)), f.stg_profiles())
    return storage.fact()


def monthly_bars_query(spark, root):
    """Monthly bars per ticker with the return on the month before."""
    return monthly_bars(Feeds(spark, root).fact())


def momentum_backtest_query(spark, root):
    """Returns and growth of five portfolios formed by the return of the twelve months before."""
    return momentum_portfolios(monthly_bars_query(spark, root).checkpoint())


def market_beta_query(spark, root):
    """How strongly each ticker moves with the average of all tickers."""
    return A.market_beta(A.close_to_close_returns(Feeds(spark, root).fact()))


def drawdowns_sql_query(spark, root):
    """Maximum drawdowns by a statement of their own, to compare the other query against."""
    return spark.sql(A.MAXIMUM_DRAWDOWN_SQL, fact=Feeds(spark, root).fact())


def company_margins_query(spark, root):
    """Store and return each company's yearly margins beside those of its sector."""
    f, storage = Feeds(spark, root), _storage(spark, "company_margins")
    rows = in_universe(L.statement_rows(f.landing), f.universe())
    storage.marts.overwrite("company_margins", ST.company_margins(rows, f.stg_profiles()), reads_target=False)
    return storage.marts.read("company_margins")


def recover_misspelt_bars_query(spark, root):
    """Bars that the loads miss because of their ticker's spelling, after adding them to the stored tables."""
    from bourse.plans.jobs import recover_misspelt_bars

    f, storage = _stored_fact(spark, root, "recover_misspelt_bars")
    return recover_misspelt_bars(storage, f.landing, f.universe())


def bar_change_feed_query(spark, root, first_until="2024-01-01"):
    """Every change of a daily bar in landing order, stored in two runs: files until a day, then the rest."""
    from bourse.plans.jobs import follow_bar_changes

    landing, storage = Landing(spark, root), _storage(spark, "bar_change_feed")
    follow_bar_changes(storage, landing, dt.datetime.combine(_d(first_until), dt.time()))
    return follow_bar_changes(storage, landing)


_PRICE_TABLE_SCHEMA = "ticker string, trade_date date, open_price double, high_price double, low_price double, " \
                      "close_price double, volume bigint, trade_month string"


def upsert_profiles_query(spark, root, cutoff="2025-01-02"):
    """Upsert the payloads from ``cutoff`` on into the profile table loaded before it."""
    f = Feeds(spark, root)
    day = _d(cutoff)
    target = L.replay_profile_loads(f.landing, f.universe(), day - dt.timedelta(days=1))
    batch = L.profile_batch(f.landing, f.universe(), since=day)
    return L.upsert_profiles(target, batch)


def _incremental_fact(f: Feeds, first_as_of, storage=None):
    from bourse.sources.tables import split_by_month, with_month

    first = _d(first_as_of)
    build1 = f.fact(as_of=first)
    if storage is None:
        return M.fct_stock_prices_increment(f.stg_prices(), f.stg_profiles(), build1.checkpoint(eager=True))
    marts = storage.marts
    marts.overwrite("fct_stock_prices", split_by_month(with_month(build1)), ["trade_month"], reads_target=False)
    existing = storage.fact()
    mark = existing.agg(F.max("trade_date")).first()[0]
    if mark is None:
        marts.overwrite("fct_stock_prices", split_by_month(with_month(f.fact())), ["trade_month"], reads_target=False)
        return storage.fact()
    from bourse.sources.tables import rows_since

    affected = rows_since(storage.fact_table(), mark.replace(day=1)).select(*M.FCT_COLUMNS)
    new_rows = M.fct_stock_prices_increment(f.stg_prices(), f.stg_profiles(), affected)
    marts.replace_partitions("fct_stock_prices", with_month(new_rows), ["trade_month"])
    return storage.fact()


def fct_stock_prices_incremental_query(spark, root, first_as_of="2024-12-31"):
    """A full fact build at ``first_as_of``, then an incremental run through the latest date, stored in place."""
    f = Feeds(spark, root)
    return _incremental_fact(f, first_as_of, _storage(spark, "fct_incremental"))


def fact_rebuild_drift_query(spark, root, first_as_of="2024-12-31"):
    """Where the incrementally built fact differs from a full rebuild."""
    from bourse.operators.drift import fact_drift

    f = Feeds(spark, root)
    incremental = _incremental_fact(f, first_as_of)
    return fact_drift(incremental, f.fact())


# ----------------------------------------------------------------------------- archive


def _archived_price_objects(f: Feeds):
    """Per (ticker, run_date) of price files with rows, the last-landed file's normalised bars."""
    from bourse.operators.versions import pick_greatest
    from bourse.sources.landing import with_arrival

    prices = f.prices()
    files = with_arrival(prices.select("ticker", "run_date", "file_id").distinct(), f.price_arrivals())
    last = pick_greatest(files, ["ticker", "run_date"], ["landed_at", "file_id"], ["file_id"])
    return prices.join(last.select("file_id"), "file_id", "left_semi")


def archive_write_query(spark, root, layout="lines"):
    """Archive each ticker's normalised bars per run date; returns the archive read back."""
    f = Feeds(spark, root)
    storage = _storage(spark, "archive_write", layout)
    storage.archive.write_prices(_archived_price_objects(f))
    return storage.archive.read("stock_prices")


def archive_read_query(spark, root):
    """Write the archive as indented documents and as JSON Lines; returns the documents read back."""
    f = Feeds(spark, root)
    objects = _archived_price_objects(f).checkpoint(eager=True)
    docs = _storage(spark, "archive_documents", "document")
    lines = _storage(spark, "archive_lines", "lines")
    docs.archive.write_prices(objects)
    lines.archive.write_prices(objects)
    return docs.archive.read("stock_prices")


def restore_from_archive_query(spark, root):
    """Rebuild the current price table from the archive alone and store it."""
    from bourse.operators.versions import pick_greatest

    f = Feeds(spark, root)
    storage = _storage(spark, "restore_from_archive", "lines")
    storage.archive.write_prices(_archived_price_objects(f))
    records = storage.archive.read("stock_prices")
    cols = ["open_price", "high_price", "low_price", "close_price", "volume", "run_date"]
    restored = pick_greatest(records, ["ticker", "trade_date"], ["run_date", "close_price", "volume", "open_price", "high_price", "low_price"], cols)
    storage.raw.overwrite("restored_prices", restored.select("ticker", "trade_date", *cols), reads_target=False)
    return storage.raw.read("restored_prices")


# ----------------------------------------------------------------------------- reports of our own


def skipped_price_tickers_query(spark, root):
    """Per run date, the universe tickers whose price run inserted nothing (empty or already-loaded response)."""
    f = Feeds(spark, root)
    batches = L.replay_price_batches(f.landing, f.universe())
    return L.skipped_price_tickers(f.landing, f.universe(), batches)


def late_bar_alerts_query(spark, root):
    """Batch form of the late-bar alert stream: rows dated on or before the newest day of earlier files."""
    from bourse.operators.arrivals import late_bar_alerts

    f = Feeds(spark, root)
    return late_bar_alerts(f.landing.price_bars(), f.price_arrivals())

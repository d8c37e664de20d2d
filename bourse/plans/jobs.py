"""End-to-end jobs over a storage root: loads that write, the mart build with its quality gate, and a daily run.

A job is a plain function of a session, a landing zone, a storage root and a
clock; none is a scheduler.  Storage layout under the root:

``raw/<table>``      raw tables (prices partitioned by ``trade_month``)
``marts/<table>``    company dimension and price fact
``archive/``         JSON archive, one object per feed, ticker and run date
``reports/<name>``   per-run reports (skipped tickers, check results)
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.schemas import with_field

from bourse.operators import quality as Q
from bourse.operators.incremental import incremental_filter
from bourse.operators.normalize import normalize_prices
from bourse.operators.universe import in_universe, misspelt
from bourse.operators.versions import BAR_VALUES, bar_changes, latest_bars, pick_greatest
from bourse.plans import loads as L
from bourse.plans import models as M
from bourse.schemas import FCT_STOCK_PRICES, PRICE_SOURCE, RAW_COMPANY_PROFILES, RAW_FINANCIAL_STATEMENTS, RAW_STOCK_PRICES
from bourse.session import tasks_for
from bourse.sources.archive import Archive
from bourse.sources.landing import PRICE_DATASET, Landing, non_empty_profile, with_arrival
from bourse.sources.tables import TableStore, patch_rows, register_view, split_by_month, with_month

log = logging.getLogger(__name__)

MONTH = "trade_month"


@dataclass
class Storage:
    """The raw, mart, archive and report areas of one storage root."""

    spark: SparkSession
    root: str
    archive_layout: str = "lines"

    @property
    def raw(self) -> TableStore:
        return TableStore(self.spark, f"{self.root}/raw")

    @property
    def marts(self) -> TableStore:
        return TableStore(self.spark, f"{self.root}/marts")

    @property
    def reports(self) -> TableStore:
        return TableStore(self.spark, f"{self.root}/reports")

    @property
    def archive(self) -> Archive:
        return Archive(self.spark, f"{self.root}/archive", self.archive_layout)

    def raw_prices(self) -> DataFrame:
        return self.price_table().select(*L.RAW_PRICE_COLUMNS)

    def price_table(self) -> DataFrame:
        """The stored raw prices with their ``trade_month`` partition column."""
        return self.raw.read(L.PRICE_TABLE, _price_table_schema())

    def raw_profiles(self) -> DataFrame:
        return self.raw.read(L.PROFILE_TABLE, RAW_COMPANY_PROFILES)

    def raw_statements(self) -> DataFrame:
        return self.raw.read(L.STATEMENT_TABLE, RAW_FINANCIAL_STATEMENTS)

    def fact(self) -> DataFrame:
        return self.fact_table().select(*M.FCT_COLUMNS)

    def fact_table(self) -> DataFrame:
        """The stored fact with its ``trade_month`` partition column."""
        return self.marts.read("fct_stock_prices", with_field(FCT_STOCK_PRICES, MONTH, T.StringType()))

    def dim(self) -> DataFrame:
        return self.marts.read("dim_company")


def _price_table_schema():
    return with_field(RAW_STOCK_PRICES, MONTH, T.StringType())


def load_prices_replay(storage: Storage, landing: Landing, universe: DataFrame, as_of=None,
                       by_ticker: bool = False, archive: bool = True) -> DataFrame:
    """Load every price run date up to ``as_of`` in one job and store the raw table.

    Creates the table if absent, archives each run's batch under
    ``stock_prices/<ticker>/<run date>``, reports the tickers skipped for
    empty responses and overwrites the table with the replayed state, so a
    rerun (or a resumed run) leaves the same table.
    """
    raw = storage.raw
    raw.ensure(L.PRICE_TABLE, _price_table_schema(), [MONTH])
    batches = L.replay_price_batches(landing, universe, as_of, by_ticker).checkpoint(eager=True)
    if archive:
        storage.archive.write_prices(batches)
    skipped = L.skipped_price_tickers(landing, universe, batches, as_of)
    storage.reports.overwrite("skipped_price_tickers", skipped, reads_target=False)
    table = L.stamped(batches, "price_feed").select(*L.RAW_PRICE_COLUMNS)
    raw.overwrite(L.PRICE_TABLE, split_by_month(with_month(table)), [MONTH], reads_target=False)
    return storage.raw_prices()


def load_profiles_replay(storage: Storage, landing: Landing, universe: DataFrame, as_of=None,
                         archive: bool = True) -> DataFrame:
    """Upsert every profile payload up to ``as_of`` in landing order and store the raw profile table."""
    raw = storage.raw
    raw.ensure(L.PROFILE_TABLE, RAW_COMPANY_PROFILES)
    if archive:
        fetches = L.profile_fetches(landing, universe, as_of)
        per_key = L.pick_greatest(fetches, ["ticker", "run_date"], ["landed_at", "file_id"],
                                  [c for c in L.PROFILE_ATTRS])
        storage.archive.write_profiles(per_key)
    payloads = landing.profile_payloads()
    if as_of is not None:
        payloads = payloads.where(F.col("run_date") <= F.lit(as_of))
    empty = L.in_universe(payloads.where(~non_empty_profile(payloads)), universe)
    storage.reports.overwrite("skipped_profile_tickers", empty.select("ticker", "run_date", "file_id"), reads_target=False)
    raw.overwrite(L.PROFILE_TABLE, L.replay_profile_loads(landing, universe, as_of), reads_target=False)
    return storage.raw_profiles()


def load_statements_replay(storage: Storage, landing: Landing, universe: DataFrame, as_of=None,
                           archive: bool = True, limit: int = 5) -> DataFrame:
    """Store the statement table after every fetch up to ``as_of``; empty fetches delete nothing."""
    raw = storage.raw
    raw.ensure(L.STATEMENT_TABLE, RAW_FINANCIAL_STATEMENTS)
    if archive:
        rows = L.in_universe(L.statement_rows(landing, as_of), universe)
        per_fetch = L.cut_statements_per_fetch(L.last_fetch_per_run(rows), limit)
        storage.archive.write_statements(per_fetch)
    raw.overwrite(L.STATEMENT_TABLE, L.replay_statement_loads(landing, universe, as_of, limit), reads_target=False)
    return storage.raw_statements()


# ----------------------------------------------------------------------------- marts


def build_models(raw_prices: DataFrame, raw_profiles: DataFrame) -> dict:
    """The four models from the raw tables (staging is lazy; the marts derive from it)."""
    stg_p = M.stg_stock_prices(raw_prices)
    stg_c = M.stg_company_profiles(raw_profiles)
    return {
        "stg_stock_prices": stg_p,
        "stg_company_profiles": stg_c,
        "dim_company": M.dim_company(stg_c),
        "fct_stock_prices": M.fct_stock_prices(stg_p, stg_c),
    }


def _failed_checks(report: DataFrame) -> dict:
    rows = report.groupBy("model").agg(F.count_if(~F.col("passed")).alias("failed")).collect()
    return {r["model"]: int(r["failed"]) for r in rows}


def report_day(storage: Storage, name: str, rows: DataFrame, run_date: dt.date) -> None:
    """Store a run's report rows (with ``run_date``) in place of those that an earlier run of the same day left.

    The report is partitioned by month, and only the month of the run is rewritten.
    """
    month, rows = "run_month", with_month(rows, "run_date", "run_month")
    if not storage.reports.exists(name):
        storage.reports.overwrite(name, rows, [month], reads_target=False)
        return
    stored = storage.reports.read(name, rows.schema)
    same_month = stored.where((F.col(month) == run_date.strftime("%Y-%m")) & (F.col("run_date") != F.lit(run_date)))
    storage.reports.replace_partitions(name, same_month.unionByName(rows), [month])


def build_marts(storage: Storage, universe: DataFrame, gate: bool = True, run_date: dt.date | None = None) -> tuple[DataFrame, bool]:
    """Build and check the models from the stored raw tables; returns ``(status, ok)``.

    With a ``run_date``, the result of every check is stored under it in the report ``build_checks``.

    Staging models are exposed as views and checked first.  With ``gate`` the
    dimension is built only if the staged profiles pass, and the fact only if
    both staging models pass.  Each built mart is written (the dimension in
    full, the fact as a full build partitioned by month) and then checked; its
    rows stay even when its checks fail.  ``ok`` is true when every model passes.
    """
    spark = storage.spark
    raw_prices = storage.raw_prices()
    raw_profiles = storage.raw_profiles()
    stg_p = register_view(M.stg_stock_prices(raw_prices), "stg_stock_prices")
    stg_c = register_view(M.stg_company_profiles(raw_profiles), "stg_company_profiles")
    staged = Q.quality_report({"stg_stock_prices": stg_p, "stg_company_profiles": stg_c}, universe)
    failed = _failed_checks(staged)
    status = {m: ("pass" if failed.get(m, 0) == 0 else "fail", failed.get(m, 0)) for m in ("stg_stock_prices", "stg_company_profiles")}
    build_dim = not gate or status["stg_company_profiles"][0] == "pass"
    build_fct = not gate or (build_dim and status["stg_stock_prices"][0] == "pass")
    reports = [staged]
    if build_dim:
        storage.marts.overwrite("dim_company", M.dim_company(stg_c), reads_target=False)
        dim = storage.dim()
        rep = Q.quality_report({"dim_company": dim}, universe)
        reports.append(rep)
        n = _failed_checks(rep).get("dim_company", 0)
        status["dim_company"] = ("pass" if n == 0 else "fail", n)
    else:
        status["dim_company"] = ("skipped", None)
    if build_fct:
        fact = M.fct_stock_prices(stg_p, stg_c)
        storage.marts.overwrite("fct_stock_prices", split_by_month(with_month(fact)), [MONTH], reads_target=False)
        rep = Q.quality_report({"fct_stock_prices": storage.fact()}, universe)
        reports.append(rep)
        n = _failed_checks(rep).get("fct_stock_prices", 0)
        status["fct_stock_prices"] = ("pass" if n == 0 else "fail", n)
    else:
        status["fct_stock_prices"] = ("skipped", None)
    if run_date is not None:
        report_day(storage, "build_checks", reduce(DataFrame.unionByName, reports).withColumn("run_date", F.lit(run_date)), run_date)
    order = ["stg_stock_prices", "stg_company_profiles", "dim_company", "fct_stock_prices"]
    rows = [(m, status[m][0], status[m][1]) for m in order]
    out = spark.createDataFrame(rows, "model string, status string, failed_checks int")
    ok = all(s == "pass" for s, _ in status.values())
    return out, ok


def extend_fact(storage: Storage, stg_prices: DataFrame, stg_profiles: DataFrame) -> None:
    """Add to the stored fact each ticker's staged rows after its own latest stored day.

    A new ticker brings its whole history.  Rows go to any month by appending, so no
    stored row is read into a rewrite or changes its sector or tier.  A second run adds nothing.
    """
    new = incremental_filter(stg_prices, storage.fact(), by=["ticker"])
    storage.marts.append("fct_stock_prices", split_by_month(with_month(M.enrich_prices(new, stg_profiles))), [MONTH])


def repair_prices(storage: Storage, landing: Landing, universe: DataFrame) -> None:
    """Bring the stored prices and fact in line with the latest landed bars.

    A ticker's day that the table holds once, with the landed values, stays as it is.  Every other
    landed day is replaced or added, in both tables, stamped with the latest run.  Only
    the months of such days are rewritten; a second repair finds none.
    """
    key, values = ["ticker", "trade_date"], BAR_VALUES
    true = latest_bars(in_universe(normalize_prices(landing.price_bars()), universe), landing.file_arrivals(PRICE_DATASET))
    held = storage.raw_prices().groupBy(*key).agg(F.count("*").alias("n"), F.min(F.struct(*values)).alias("held"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"held.{c}")) for c in values])
    wrong = true.join(held, key, "left").where(F.coalesce(F.col("n") != 1, F.lit(True)) | ~same).select(*key, *values)
    store_bars(storage, landing, wrong)


def store_bars(storage: Storage, landing: Landing, bars: DataFrame) -> None:
    """Put bars, one per ticker and day, in place of what the stored prices and fact hold for their days.

    They are stamped with the latest run, and the fact gives them their company as it now stands.
    """
    key = ["ticker", "trade_date"]
    last_run = landing.landed_files().agg(F.max("run_date")).first()[0]
    bars = with_month(L.stamped(bars.withColumn("run_date", F.lit(last_run)), PRICE_SOURCE).drop("run_date")).checkpoint()
    keys = bars.select(*key, MONTH)
    fact = with_month(M.enrich_prices(M.stg_stock_prices(bars), M.stg_company_profiles(storage.raw_profiles())))
    patch_rows(storage.marts, "fct_stock_prices", storage.fact_table(), keys, fact)
    patch_rows(storage.raw, L.PRICE_TABLE, storage.price_table(), keys, bars)


def recover_misspelt_bars(storage: Storage, landing: Landing, universe: DataFrame) -> DataFrame:
    """Add to the stored prices and fact the bars that landed only under another spelling of their symbol.

    Returns the recovered bars with the file that each came from.  A second run finds them stored.
    """
    prices, key = normalize_prices(landing.price_bars()), ["ticker", "trade_date"]
    found = with_arrival(misspelt(prices, universe), landing.file_arrivals(PRICE_DATASET)).join(prices.select(*key).distinct(), key, "left_anti")
    best = pick_greatest(found, key, ["landed_at", "file_id", "close_price", "volume", "open_price", "high_price", "low_price"], [*BAR_VALUES, "file_id"])
    best = best.select(*key, *BAR_VALUES, "file_id").checkpoint()
    store_bars(storage, landing, best.drop("file_id").join(storage.raw_prices().select(*key).distinct(), key, "left_anti"))
    return best


def follow_bar_changes(storage: Storage, landing: Landing, until: dt.datetime | None = None) -> DataFrame:
    """Add to the stored change feed what files that landed since the last run changed, and return the feed.

    The changes of a run are one partition, so a run that stopped midway is replaced when repeated.
    """
    feed, store = "bar_changes", storage.marts
    schema = ("ticker string, trade_date date, change_no int, op string, open_price double, high_price double, low_price double, "
              "close_price double, volume bigint, previous_close double, file_id bigint, changed_at timestamp, landed_until timestamp")
    done = storage.reports.read("bar_change_runs", "landed_until timestamp").agg(F.max("landed_until")).first()[0]
    files = landing.file_arrivals(PRICE_DATASET)
    files = files if until is None else files.where(F.col("landed_at") < F.lit(until))
    files = files if done is None else files.where(F.col("landed_at") > F.lit(done))
    latest = files.agg(F.max("landed_at")).first()[0]
    if latest is not None:
        known = None if done is None else store.read(feed, schema).where(F.col("landed_until") <= F.lit(done))
        tasks = tasks_for(landing.price_bars())
        changes = bar_changes(normalize_prices(landing.price_bars()).join(files.repartition(tasks, "file_id"), "file_id"), known, tasks)
        store.replace_partitions(feed, changes.withColumn("landed_until", F.lit(latest)), ["landed_until"])
        storage.reports.append("bar_change_runs", files.agg(F.max("landed_at").alias("landed_until")))
    return store.read(feed, schema).drop("landed_until")


# ----------------------------------------------------------------------------- daily run


def daily_refresh(storage: Storage, landing: Landing, universe: DataFrame, run_date: dt.date,
                  gate: bool = True) -> DataFrame:
    """One scheduled day: profile load, price load, mart build, stopping at the first failure.

    Returns ``(step, status)`` with status ``success``, ``failed`` or ``not_run``.  The reports
    ``skipped_tickers`` and ``build_checks`` keep what the day skipped and how its checks ended;
    a repeated day replaces its own rows.
    """
    steps = ["load_profiles", "load_prices", "build_marts"]
    status = {s: "not_run" for s in steps}

    def attempt(name, fn):
        try:
            ok = fn()
        except Exception:
            log.exception("%s failed on %s", name, run_date)
            status[name] = "failed"
            return False
        status[name] = "success" if ok else "failed"
        return ok

    archive = storage.archive
    if attempt("load_profiles", lambda: L.run_profile_load(storage.raw, landing, universe, run_date, archive) >= 0):
        if attempt("load_prices", lambda: _run_prices(storage, landing, universe, run_date, archive)):
            attempt("build_marts", lambda: build_marts(storage, universe, gate, run_date)[1])
    rows = [(s, status[s]) for s in steps]
    return storage.spark.createDataFrame(rows, "step string, status string")


def _run_prices(storage: Storage, landing: Landing, universe: DataFrame, run_date, archive) -> bool:
    L.run_price_load(storage.raw, landing, universe, run_date, archive)
    report_day(storage, "skipped_tickers", L.skipped_tickers(landing, universe, storage.raw_prices(), run_date, run_date), run_date)
    return True


def prepare_before(storage: Storage, landing: Landing, universe: DataFrame, run_date: dt.date) -> None:
    """Store the raw tables as the daily loads leave them after every run date before ``run_date``."""
    day_before = run_date - dt.timedelta(days=1)
    load_profiles_replay(storage, landing, universe, day_before, archive=False)
    load_prices_replay(storage, landing, universe, day_before, archive=False)


# ----------------------------------------------------------------------------- quarantine


def quarantine_price_rows(storage: Storage, bars: DataFrame, universe: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed price rows by the feed's rules; returns ``(passed, quarantined)`` read back.

    Failing rows go, with their problem codes, to ``quarantine/price_bars``;
    the others pass on unchanged to ``validated/price_bars``.  Both are
    written in one pass over a checkpointed classification.
    """
    from bourse.operators.feed_audit import price_row_problems

    checked = price_row_problems(bars, universe).checkpoint(eager=True)
    failing = F.size("problems") > 0
    quarantine = checked.where(failing).select("file_id", "ticker", "bar_ts", "run_date", "problems")
    passed = checked.where(~failing).select(*bars.columns)
    store = TableStore(storage.spark, f"{storage.root}/quarantine")
    clean = TableStore(storage.spark, f"{storage.root}/validated")
    store.overwrite("price_bars", quarantine, reads_target=False)
    clean.overwrite("price_bars", passed, reads_target=False)
    return clean.read("price_bars"), store.read("price_bars")

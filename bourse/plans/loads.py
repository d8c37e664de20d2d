"""The three feed loads: prices, company profiles and income statements.

Each load exists in two forms that give the same table:

* a **daily run** (``run_price_load`` and friends) that reads the stored table,
  computes its window, archives the batch and rewrites the table, exactly as
  the scheduled job does each day; and
* a **replay** (``replay_price_loads`` and friends) that computes, in one
  set-based Spark job, the table the daily runs would leave after every run
  date up to ``as_of``.  No loop over days or tickers: the sequential state
  (the high-water mark) is rebuilt with a cumulative window over a table with
  one row per run date (or per ticker and run date), whose size is bounded by
  the calendar rather than by the data.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.schemas import with_field

from bourse.functions.cleaning import run_time
from bourse.operators.incremental import replace_date_range, upsert_on_key, replace_by_key
from bourse.operators.normalize import NORMALIZED_PRICE_COLUMNS, normalize_prices, normalize_profiles, normalize_statements
from bourse.operators.universe import in_universe
from bourse.operators.versions import pick_greatest, pick_least
from bourse.schemas import (
    FIRST_LOAD_DAYS,
    PRICE_SOURCE,
    PROFILE_SOURCE,
    RAW_COMPANY_PROFILES,
    RAW_FINANCIAL_STATEMENTS,
    RAW_STOCK_PRICES,
    STATEMENT_SOURCE,
)
from bourse.session import checked_broadcast, rows_bound
from bourse.sources.landing import (
    PRICE_DATASET,
    PROFILE_DATASET,
    STATEMENT_DATASET,
    Landing,
    non_empty_profile,
    with_arrival,
)

PRICE_TABLE = "raw_stock_prices"
PROFILE_TABLE = "raw_company_profiles"
STATEMENT_TABLE = "raw_financial_statements"

RAW_PRICE_COLUMNS = [f.name for f in RAW_STOCK_PRICES.fields]
RAW_PROFILE_COLUMNS = [f.name for f in RAW_COMPANY_PROFILES.fields]
RAW_STATEMENT_COLUMNS = [f.name for f in RAW_FINANCIAL_STATEMENTS.fields]
PROFILE_ATTRS = [c for c in RAW_PROFILE_COLUMNS if c not in ("ticker", "_extracted_at", "_loaded_at", "_source")]
STATEMENT_VALUES = ["fiscal_date", "fiscal_year", "period", "revenue", "gross_profit", "operating_income",
                    "net_income", "eps", "ebitda"]


def _upto(df: DataFrame, as_of, col: str = "run_date") -> DataFrame:
    return df if as_of is None else df.where(F.col(col) <= F.lit(as_of).cast("date"))


def stamped(df: DataFrame, label: str, run_col: str = "run_date") -> DataFrame:
    """Add the audit columns: the run that stores a row, and the feed it came from."""
    ts = run_time(run_col)
    return df.withColumn("_extracted_at", ts).withColumn("_loaded_at", ts).withColumn("_source", F.lit(label))


# --------------------------------------------------------------------------- prices


def first_price_files(landing: Landing, universe: DataFrame, as_of=None, since=None) -> DataFrame:
    """Per universe ticker and run date, its earliest-landed price file (later ones are re-runs)."""
    files = landing.landed_files().where(F.col("dataset") == PRICE_DATASET)
    files = _upto(files, as_of)
    if since is not None:
        files = files.where(F.col("run_date") >= F.lit(since).cast("date"))
    files = in_universe(files.select("file_id", "ticker", "run_date", "landed_at"), universe)
    return pick_least(files, ["ticker", "run_date"], ["landed_at", "file_id"], ["file_id", "landed_at"])


def price_candidates(landing: Landing, universe: DataFrame, as_of=None, since=None) -> DataFrame:
    """Normalised bars of each universe ticker's first file per run date, exact repeats once."""
    first = first_price_files(landing, universe, as_of, since).select("file_id")
    bars = landing.price_bars()
    bars = _upto(bars, as_of)
    if since is not None:
        bars = bars.where(F.col("run_date") >= F.lit(since).cast("date"))
    rows = normalize_prices(bars).join(first, "file_id", "left_semi")
    return rows.select(*NORMALIZED_PRICE_COLUMNS).dropDuplicates()


def replay_windows(candidates: DataFrame, by_ticker: bool = False, history_days: int = FIRST_LOAD_DAYS) -> DataFrame:
    """Window start of every run, as sequential daily loads would have computed it.

    Per run ``R`` (per ticker with ``by_ticker``) the mark ``M`` is the latest
    date stored by earlier runs, and the window is ``[M + 1, R)``, or
    ``[R - history_days, R)`` while nothing is stored.  Loads only ever add
    dates above the mark, so ``M`` is a running maximum: the first run that
    admits any bar contributes its latest bar inside its first-load window,
    and every later run contributes its latest bar before ``R``.
    """
    part = ["ticker"] if by_ticker else []
    keys = [*part, "run_date"]
    before_run = F.col("trade_date") < F.col("run_date")
    in_first = before_run & (F.col("trade_date") >= F.date_sub("run_date", history_days))
    per_run = candidates.groupBy(*keys).agg(
        F.max(F.when(before_run, F.col("trade_date"))).alias("latest_before"),
        F.max(F.when(in_first, F.col("trade_date"))).alias("latest_in_first"),
    )
    # One row per run date (or per ticker and run date): bounded by the calendar.
    whole = Window.partitionBy(*part) if part else Window.partitionBy()
    ordered = whole.orderBy("run_date")
    first_run = F.min(F.when(F.col("latest_in_first").isNotNull(), F.col("run_date"))).over(whole)
    added = (
        F.when(F.col("run_date") == F.col("_first_run"), F.col("latest_in_first"))
        .when(F.col("run_date") > F.col("_first_run"), F.col("latest_before"))
    )
    mark = F.max(F.col("_added")).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    return (
        per_run.withColumn("_first_run", first_run)
        .withColumn("_added", added)
        .withColumn("mark", mark)
        .select(*keys, "mark", F.coalesce(F.date_add("mark", 1), F.date_sub("run_date", history_days)).alias("start"))
    )


def admitted_prices(candidates: DataFrame, by_ticker: bool = False, history_days: int = FIRST_LOAD_DAYS) -> DataFrame:
    """Candidate bars inside their run's window: the rows each daily run would have inserted."""
    windows = replay_windows(candidates, by_ticker, history_days)
    keys = ["ticker", "run_date"] if by_ticker else ["run_date"]
    windows = windows.select(*keys, "start")
    if not by_ticker:
        # One row per run date: bounded by the calendar, so it is broadcast as is.
        windows = F.broadcast(windows)
    return (
        candidates.join(windows, keys)
        .where((F.col("trade_date") >= F.col("start")) & (F.col("trade_date") < F.col("run_date")))
        .drop("start")
    )


def replay_price_loads(landing: Landing, universe: DataFrame, as_of=None, by_ticker: bool = False,
                       history_days: int = FIRST_LOAD_DAYS) -> DataFrame:
    """The raw price table after the daily price load ran for every run date up to ``as_of``.

    ``by_ticker`` gives each ticker its own mark instead of the global one.
    """
    cands = price_candidates(landing, universe, as_of)
    rows = admitted_prices(cands, by_ticker, history_days)
    return stamped(rows, PRICE_SOURCE).select(*RAW_PRICE_COLUMNS)


def replay_price_batches(landing: Landing, universe: DataFrame, as_of=None, by_ticker: bool = False,
                         history_days: int = FIRST_LOAD_DAYS) -> DataFrame:
    """Every run's batch with its run date: what each daily run archived and inserted."""
    cands = price_candidates(landing, universe, as_of)
    return admitted_prices(cands, by_ticker, history_days)


def skipped_price_tickers(landing: Landing, universe: DataFrame, batches: DataFrame, as_of=None) -> DataFrame:
    """Universe tickers whose run came back empty (no bar inside the window): left untouched."""
    first = first_price_files(landing, universe, as_of).select("ticker", "run_date")
    loaded = batches.select("ticker", "run_date").distinct()
    return first.join(loaded, ["ticker", "run_date"], "left_anti")


@dataclass
class PriceRunReport:
    run_date: dt.date
    window_start: dt.date | None
    inserted: int


def run_price_load(store, landing: Landing, universe: DataFrame, run_date: dt.date, archive=None,
                   by_ticker: bool = False, history_days: int = FIRST_LOAD_DAYS) -> PriceRunReport:
    """One scheduled price load for ``run_date`` against the stored raw table.

    Creates the table if absent, takes the mark (global or per ticker), loads
    each universe ticker's first file of the day inside the window, archives
    the batch, deletes the batch tickers' stored rows from the window start on
    and inserts the batch.  Re-running a loaded day changes nothing, because the
    mark has moved past the batch.
    """
    from bourse.sources.tables import replace_months, rows_since, with_month

    table_schema = with_field(RAW_STOCK_PRICES, "trade_month", T.StringType())
    store.ensure(PRICE_TABLE, table_schema, ["trade_month"])
    stored_all = store.read(PRICE_TABLE, table_schema)
    stored = stored_all.select(*RAW_PRICE_COLUMNS)
    day = F.lit(run_date).cast("date")
    cands = price_candidates(landing, universe, as_of=run_date, since=run_date)
    default_start = run_date - dt.timedelta(days=history_days)
    if by_ticker:
        marks = stored.groupBy("ticker").agg(F.max("trade_date").alias("mark"))
        starts = (
            cands.select("ticker").distinct().join(marks, "ticker", "left")
            .select("ticker", F.coalesce(F.date_add("mark", 1), F.lit(default_start)).alias("start"))
        )
        batch = cands.join(starts, "ticker").where((F.col("trade_date") >= F.col("start")) & (F.col("trade_date") < day))
        start_arg = starts
        window_start = None
    else:
        mark = stored.agg(F.max("trade_date")).first()[0]
        window_start = mark + dt.timedelta(days=1) if mark is not None else default_start
        batch = cands.where((F.col("trade_date") >= F.lit(window_start)) & (F.col("trade_date") < day))
        start_arg = window_start
    batch = batch.select(*NORMALIZED_PRICE_COLUMNS).checkpoint(eager=True)
    inserted = batch.count()
    if inserted:
        if archive is not None:
            archive.write_prices(batch)
        new_rows = stamped(batch, PRICE_SOURCE).select(*RAW_PRICE_COLUMNS)
        if by_ticker:
            first_start = batch.agg(F.min("trade_date")).first()[0]
        else:
            first_start = window_start
        touched_from = dt.date(first_start.year, first_start.month, 1)
        affected = rows_since(stored_all, touched_from).select(*RAW_PRICE_COLUMNS)
        updated = replace_date_range(affected, new_rows, start_arg)
        replace_months(store, PRICE_TABLE, stored_all, with_month(updated), touched_from)
    return PriceRunReport(run_date, window_start, inserted)


# --------------------------------------------------------------------------- skipped tickers


def profile_answers(landing: Landing, universe: DataFrame, since=None, as_of=None) -> DataFrame:
    """Per universe ticker and run date with a profile payload, whether any payload held something."""
    payloads = _upto(landing.profile_payloads(), as_of)
    if since is not None:
        payloads = payloads.where(F.col("run_date") >= F.lit(since).cast("date"))
    answered = F.bool_or(non_empty_profile(payloads)).alias("answered")
    return in_universe(payloads, universe).groupBy("run_date", "ticker").agg(answered)


def skipped_tickers(landing: Landing, universe: DataFrame, raw_prices: DataFrame, since=None, as_of=None) -> DataFrame:
    """Universe tickers that a run asked for without storing anything: ``dataset``, ``run_date`` and ``ticker``.

    Prices are skipped when the run stored no row of the ticker, profiles when all its payloads of
    the day were empty.  Both follow from what landed and what is stored, so a run that is
    repeated reports the same.
    """
    asked = first_price_files(landing, universe, as_of, since).select("run_date", "ticker")
    stored = raw_prices.select(F.to_date("_loaded_at").alias("run_date"), "ticker")
    if since is not None:
        stored = stored.where(F.col("run_date") >= F.lit(since).cast("date"))
    no_prices = asked.join(stored.distinct(), ["run_date", "ticker"], "left_anti")
    no_profiles = profile_answers(landing, universe, since, as_of).where(~F.col("answered"))
    return (no_prices.select(F.lit(PRICE_DATASET).alias("dataset"), "run_date", "ticker")
            .union(no_profiles.select(F.lit(PROFILE_DATASET), "run_date", "ticker")))


# --------------------------------------------------------------------------- profiles


def profile_fetches(landing: Landing, universe: DataFrame, as_of=None, since=None) -> DataFrame:
    """Non-empty profile payloads of universe tickers, normalised, with their landing time."""
    p = landing.profile_payloads()
    p = _upto(p, as_of)
    if since is not None:
        p = p.where(F.col("run_date") >= F.lit(since).cast("date"))
    p = in_universe(p.where(non_empty_profile(p)), universe)
    p = with_arrival(normalize_profiles(p), landing.file_arrivals(PROFILE_DATASET))
    return p


def _profile_order():
    return ["run_date", "landed_at", "file_id"]


def latest_profile_per_ticker(fetches: DataFrame) -> DataFrame:
    """Each ticker's last payload by run date, landing time and file id."""
    keep = ["file_id", "run_date", *PROFILE_ATTRS]
    return pick_greatest(fetches, ["ticker"], _profile_order(), keep)


def replay_profile_loads(landing: Landing, universe: DataFrame, as_of=None) -> DataFrame:
    """The raw profile table after every profile payload up to ``as_of`` was upserted in landing order.

    The last non-empty payload wins wholesale (NULLs included); the row was
    first inserted, and stamped ``_extracted_at``, by the ticker's first
    non-empty payload.
    """
    fetches = profile_fetches(landing, universe, as_of)
    order = F.struct(*_profile_order())
    agg = fetches.groupBy("ticker").agg(
        F.max(F.struct(order.alias("o"), *[F.col(a) for a in PROFILE_ATTRS], F.col("run_date").alias("rd"))).alias("last"),
        F.min(F.struct(order.alias("o"), F.col("run_date").alias("rd"))).alias("first"),
    )
    out = agg.select(
        "ticker",
        *[F.col(f"last.{a}").alias(a) for a in PROFILE_ATTRS],
        run_time(F.col("first.rd")).alias("_extracted_at"),
        run_time(F.col("last.rd")).alias("_loaded_at"),
        F.lit(PROFILE_SOURCE).alias("_source"),
    ).select(*RAW_PROFILE_COLUMNS)
    return _per_universe_ticker(out, universe)


def _per_universe_ticker(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Carry the universe's proven size to a frame with at most one row per universe ticker."""
    bound = rows_bound(universe)
    if bound is None:
        return df
    df._bourse_rows = bound
    return df


def profile_batch(landing: Landing, universe: DataFrame, since=None, as_of=None) -> DataFrame:
    """One upsert batch: each ticker's latest non-empty payload in the run dates ``[since, as_of]``."""
    latest = latest_profile_per_ticker(profile_fetches(landing, universe, as_of, since))
    return latest.withColumn("run_ts", run_time("run_date"))


def upsert_profiles(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a profile batch (one row per ticker, with ``run_ts``) into the raw profile table."""
    return upsert_on_key(target, batch, "ticker", PROFILE_ATTRS, "run_ts", PROFILE_SOURCE)


def run_profile_load(store, landing: Landing, universe: DataFrame, run_date: dt.date, archive=None) -> int:
    """One scheduled profile load: upsert the day's non-empty payloads; returns the batch size."""
    store.ensure(PROFILE_TABLE, RAW_COMPANY_PROFILES)
    batch = profile_batch(landing, universe, since=run_date, as_of=run_date).cache()
    n = batch.count()
    if n:
        if archive is not None:
            archive.write_profiles(batch)
        target = store.read(PROFILE_TABLE, RAW_COMPANY_PROFILES)
        store.overwrite(PROFILE_TABLE, upsert_profiles(target, batch))
    batch.unpersist()
    return n


# --------------------------------------------------------------------------- statements


def statement_rows(landing: Landing, as_of=None, since=None) -> DataFrame:
    """Normalised statement rows with their fetch's landing time."""
    s = landing.statement_payloads()
    s = _upto(s, as_of)
    if since is not None:
        s = s.where(F.col("run_date") >= F.lit(since).cast("date"))
    return with_arrival(normalize_statements(s), landing.file_arrivals(STATEMENT_DATASET))


def latest_fetch_per_ticker(rows: DataFrame) -> DataFrame:
    """Each ticker's latest fetch holding at least one row: ``(ticker, file_id, run_date)``."""
    fetches = rows.select("ticker", "file_id", "run_date", "landed_at").distinct()
    return pick_greatest(fetches, ["ticker"], ["run_date", "landed_at", "file_id"], ["file_id", "run_date"])


def last_fetch_per_run(rows: DataFrame) -> DataFrame:
    """Only the rows of the last-landed fetch of each ticker and run date, as a re-run replaces the day's object."""
    fetches = rows.select("ticker", "run_date", "file_id", "landed_at").distinct()
    last = pick_greatest(fetches, ["ticker", "run_date"], ["landed_at", "file_id"], ["file_id"])
    return rows.join(last, ["ticker", "run_date", "file_id"], "left_semi")


def statement_order():
    """Newest fiscal date first (NULL last), then period ascending, then fiscal year descending."""
    return [F.col("fiscal_date").desc_nulls_last(), F.col("period").asc_nulls_last(),
            F.col("fiscal_year").desc_nulls_last()]


def cut_statements(rows: DataFrame, n: int = 5) -> DataFrame:
    """At most ``n`` statements per ticker, in ``statement_order``; a fetch holds few rows, so the window is small."""
    w = Window.partitionBy("ticker").orderBy(*statement_order())
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def cut_statements_per_fetch(rows: DataFrame, n: int = 5) -> DataFrame:
    """Every fetch's rows cut to ``n`` in ``statement_order`` and stamped: what each run archived."""
    w = Window.partitionBy("file_id").orderBy(*statement_order())
    cut = rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")
    return cut.select("ticker", "run_date", *STATEMENT_VALUES)


def statement_batch(landing: Landing, universe: DataFrame, as_of=None, since=None, limit: int = 5) -> DataFrame:
    """Per universe ticker, its latest non-empty fetch in range, cut to ``limit`` and stamped."""
    rows = in_universe(statement_rows(landing, as_of, since), universe)
    latest = latest_fetch_per_ticker(rows).select("file_id")
    chosen = rows.join(latest, "file_id", "left_semi")
    return stamped(cut_statements(chosen, limit), STATEMENT_SOURCE).select(*RAW_STATEMENT_COLUMNS)


def replay_statement_loads(landing: Landing, universe: DataFrame, as_of=None, limit: int = 5) -> DataFrame:
    """The raw statement table after every fetch up to ``as_of``: per ticker, its latest non-empty fetch."""
    return statement_batch(landing, universe, as_of=as_of, limit=limit)


def run_statement_load(store, landing: Landing, universe: DataFrame, run_date: dt.date, archive=None,
                       limit: int = 5) -> int:
    """One statement load for a run date: replace each fetched ticker's rows with its new fetch."""
    store.ensure(STATEMENT_TABLE, RAW_FINANCIAL_STATEMENTS)
    batch = statement_batch(landing, universe, as_of=run_date, since=run_date, limit=limit).cache()
    n = batch.count()
    if n:
        if archive is not None:
            archive.write_statements(batch)
        target = store.read(STATEMENT_TABLE, RAW_FINANCIAL_STATEMENTS)
        store.overwrite(STATEMENT_TABLE, replace_by_key(target, batch))
    batch.unpersist()
    return n

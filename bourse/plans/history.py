"""What each daily run loaded, skipped, added and broke, for a whole history of landed days in one job.

A raw row is stamped with the run that stored it, so its run date is the date of
``_loaded_at`` (``loaded_at`` once staged).  Everything per run is grouped by that date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.cleaning import run_time
from bourse.operators import quality as Q
from bourse.operators.versions import pick_greatest
from bourse.plans import loads as L
from bourse.plans import models as M
from bourse.plans.jobs import MONTH, Storage
from bourse.schemas import FIRST_LOAD_DAYS, PROFILE_SOURCE
from bourse.sources.landing import PRICE_DATASET, PROFILE_DATASET, Landing
from bourse.sources.tables import split_by_month, with_month

SKIPPED = "dataset string, run_date date, ticker string, run_month string"


def run_of(stamp: str = "loaded_at") -> Column:
    """The run date of the run that stored a row."""
    return F.to_date(stamp).alias("run_date")


def run_dates(landing: Landing) -> DataFrame:
    """Every run date with a price or profile file: one row per day of the calendar."""
    files = landing.landed_files().where(F.col("dataset").isin(PRICE_DATASET, PROFILE_DATASET))
    return files.select("run_date").distinct()


def profile_versions(landing: Landing, universe: DataFrame) -> DataFrame:
    """The raw profile row that each run stored: one per ticker and run date with a non-empty payload."""
    fetches = L.profile_fetches(landing, universe)
    last = pick_greatest(fetches, ["ticker", "run_date"], ["landed_at", "file_id"], L.PROFILE_ATTRS)
    first = F.min("run_date").over(Window.partitionBy("ticker"))
    return last.select("ticker", *L.PROFILE_ATTRS, run_time(first).alias("_extracted_at"), run_time("run_date").alias("_loaded_at"),
                       F.lit(PROFILE_SOURCE).alias("_source")).select(*L.RAW_PROFILE_COLUMNS)


def companies_at(loads: DataFrame, versions: DataFrame) -> DataFrame:
    """Sector and size tier of each ticker as they stood after a run's profile load.

    ``loads`` holds ``ticker`` and ``run_date`` pairs and ``versions`` staged profiles of every run.  Both
    lie on one time line per ticker, at most two rows a day, on which the last version is carried on.
    """
    company = F.struct("sector", "market_cap_tier").alias("company")
    known = versions.select("ticker", run_of(), F.lit(False).alias("asked"), company)
    asked = loads.select("ticker", "run_date", F.lit(True).alias("asked"), F.lit(None).cast(known.schema["company"].dataType).alias("company"))
    line = Window.partitionBy("ticker").orderBy("run_date", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = known.union(asked).withColumn("company", F.last("company", ignorenulls=True).over(line))
    return carried.where("asked").select("ticker", "run_date", "company.*")


def facts_as_loaded(stg_prices: DataFrame, versions: DataFrame) -> DataFrame:
    """The fact as daily runs leave it: every row with its company as it stood when the row was loaded."""
    loads = stg_prices.select("ticker", run_of()).distinct()
    rows = stg_prices.withColumn("run_date", run_of())
    return rows.join(companies_at(loads, versions), ["ticker", "run_date"], "left").select(*M.FCT_COLUMNS)


def quality_by_run(storage: Storage, versions: DataFrame, runs: DataFrame, universe: DataFrame) -> DataFrame:
    """The declared checks for each run date, over just the rows that the run stored."""
    staged = M.stg_company_profiles(versions)
    models = {"stg_stock_prices": M.stg_stock_prices(storage.raw_prices()), "stg_company_profiles": staged,
              "dim_company": M.dim_company(staged), "fct_stock_prices": storage.fact()}
    return Q.quality_report_by({name: df.withColumn("run_date", run_of()) for name, df in models.items()}, universe, runs)


def replay_daily_refresh(storage: Storage, landing: Landing, universe: DataFrame) -> DataFrame:
    """Load and build every landed day from empty tables on, and return one row per run date.

    The raw tables, the company dimension, the price fact, the skipped tickers and the check
    results of each run are stored.  No day waits for the one before: what a run finds stored
    follows from the days before it.  A second replay gives the same tables.
    """
    versions = profile_versions(landing, universe).checkpoint()
    prices = L.replay_price_loads(landing, universe)
    storage.raw.overwrite(L.PRICE_TABLE, split_by_month(with_month(prices)), [MONTH], reads_target=False)
    storage.raw.overwrite(L.PROFILE_TABLE, pick_greatest(versions, ["ticker"], ["_loaded_at"], L.RAW_PROFILE_COLUMNS[1:]), reads_target=False)
    storage.marts.overwrite("dim_company", M.dim_company(M.stg_company_profiles(storage.raw_profiles())), reads_target=False)
    fact = facts_as_loaded(M.stg_stock_prices(storage.raw_prices()), M.stg_company_profiles(versions))
    storage.marts.overwrite("fct_stock_prices", split_by_month(with_month(fact)), [MONTH], reads_target=False)
    skipped = L.skipped_tickers(landing, universe, storage.raw_prices())
    storage.reports.overwrite("skipped_tickers", with_month(skipped, "run_date", "run_month"), ["run_month"], reads_target=False)
    runs = run_dates(landing)
    storage.reports.overwrite("run_checks", quality_by_run(storage, versions, runs, universe), reads_target=False)
    return run_summary(storage, landing, universe, runs)


def run_summary(storage: Storage, landing: Landing, universe: DataFrame, runs: DataFrame) -> DataFrame:
    """What each run loaded, skipped and added, from the stored tables; days that added nothing included."""
    prices = storage.raw_prices().groupBy(run_of("_loaded_at")).agg(
        F.max("trade_date").alias("latest"), F.count_distinct("ticker").alias("price_tickers_loaded"), F.count("*").alias("price_rows"))
    facts = storage.fact().groupBy(run_of()).agg(F.count("*").alias("fact_rows"), F.count_if(F.col("sector").isNull()).alias("fact_rows_without_sector"))
    profiles = L.profile_answers(landing, universe).groupBy("run_date").agg(F.count_if("answered").alias("profiles_loaded"))
    skipped = storage.reports.read("skipped_tickers", SKIPPED).groupBy("run_date").agg(
        F.count_if(F.col("dataset") == PROFILE_DATASET).alias("profiles_skipped"),
        F.count_if(F.col("dataset") == PRICE_DATASET).alias("price_tickers_skipped"))
    rows = runs
    for part in (prices, facts, profiles, skipped):
        rows = rows.join(part, "run_date", "left")
    # One row per day of the calendar, so one task can order them.
    mark = F.max("latest").over(Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1))
    counts = ["profiles_loaded", "profiles_skipped", "price_tickers_loaded", "price_tickers_skipped", "price_rows", "fact_rows", "fact_rows_without_sector"]
    return rows.select("run_date", F.coalesce(F.date_add(mark, 1), F.date_sub("run_date", FIRST_LOAD_DAYS)).alias("window_start"),
                       *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])

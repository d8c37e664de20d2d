"""Income-statement analytics: latest versions, restatements, growth and as-of valuation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.cleaning import finite_or_null
from bourse.operators.versions import pick_greatest
from bourse.session import checked_broadcast

STATEMENT_VALUE_COLUMNS = ["fiscal_date", "fiscal_year", "period", "revenue", "gross_profit",
                           "operating_income", "net_income", "eps", "ebitda"]
FETCH_ORDER = ["run_date", "landed_at", "file_id"]


def latest_versions(rows: DataFrame, keys) -> DataFrame:
    """Per key, the statement row of its latest fetch (run date, landing time, file id)."""
    order = FETCH_ORDER + ["revenue", "net_income", "eps", "ebitda", "gross_profit", "operating_income", "fiscal_date"]
    keep = [c for c in ["ticker", *STATEMENT_VALUE_COLUMNS, "file_id", "run_date"] if c not in keys]
    return pick_greatest(rows, keys, order, keep)


def latest_statements(rows: DataFrame, n: int = 5) -> DataFrame:
    """The newest ``n`` statements per ticker, each in its most recently fetched version, ranked from 1."""
    from bourse.plans.loads import statement_order

    current = latest_versions(rows, ["ticker", "fiscal_year", "period"])
    w = Window.partitionBy("ticker").orderBy(*statement_order())
    ranked = current.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("ticker", F.col("rank").cast("int").alias("rank"), *STATEMENT_VALUE_COLUMNS, "file_id")


def statement_restatements(rows: DataFrame) -> DataFrame:
    """Fiscal years whose revenue or net income changed between fetches: first and latest reported values."""
    base = rows.where(F.col("ticker").isNotNull() & F.col("fiscal_year").isNotNull())
    keys = ["ticker", "fiscal_year", "period"]
    per_fetch = pick_greatest(base, [*keys, "file_id"], ["revenue", "net_income"],
                              ["revenue", "net_income", "run_date", "landed_at"])
    order = F.struct(*FETCH_ORDER)
    agg = per_fetch.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct(F.struct("revenue", "net_income")).alias("_versions"),
        F.min(F.struct(order.alias("o"), "file_id", "revenue", "net_income")).alias("first"),
        F.max(F.struct(order.alias("o"), "file_id", "revenue", "net_income")).alias("last"),
    )
    return agg.where(F.col("_versions") > 1).select(
        *keys, F.col("fetches").cast("long").alias("fetches"),
        F.col("first.file_id").alias("first_file_id"), F.col("last.file_id").alias("last_file_id"),
        F.col("first.revenue").alias("first_revenue"), F.col("last.revenue").alias("last_revenue"),
        F.col("first.net_income").alias("first_net_income"), F.col("last.net_income").alias("last_net_income"),
    )


def _growth(cur, prior):
    return F.try_divide(cur - prior, F.when(prior != 0, F.abs(prior))) * 100


def revenue_growth(rows: DataFrame) -> DataFrame:
    """Year-over-year revenue and net income growth from the latest version of each annual statement."""
    annual = rows.where(
        (F.upper("period") == "FY") & F.col("fiscal_year").rlike(r"^-?[0-9]+$")
    ).withColumn("fy", F.col("fiscal_year").try_cast("int")).where(F.col("fy").isNotNull())
    cur = latest_versions(annual, ["ticker", "fy"])
    prior = cur.select("ticker", (F.col("fy") + 1).alias("fy"),
                       F.col("revenue").alias("prior_revenue"), F.col("net_income").alias("prior_net_income"))
    j = cur.join(prior, ["ticker", "fy"], "left")
    return j.select(
        "ticker", F.col("fy").alias("fiscal_year"),
        "revenue", "prior_revenue", _growth(F.col("revenue"), F.col("prior_revenue")).alias("revenue_growth_pct"),
        "net_income", "prior_net_income",
        _growth(F.col("net_income"), F.col("prior_net_income")).alias("net_income_growth_pct"),
    )


def valuation_ratios_asof(prices: DataFrame, rows: DataFrame) -> DataFrame:
    """Price-to-earnings per ticker and day from the annual statement known by that day.

    An as-of join without pairing every price with every statement: the
    statements become change events (for each run date, the best statement
    known so far, via a cumulative max per ticker), prices and events are
    interleaved in one per-ticker time line, and each price carries the last
    event before it.  Partitions hold one ticker's days and fetches, bounded by
    the calendar.
    """
    annual = rows.where((F.upper("period") == "FY") & F.col("fiscal_date").isNotNull())
    best = F.struct("fiscal_date", "run_date", "landed_at", "file_id", "eps", "revenue")
    upto = Window.partitionBy("ticker").orderBy("run_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    events = (
        annual.select("ticker", "run_date", best.alias("s"))
        .withColumn("known", F.max("s").over(upto))
        .groupBy("ticker", "run_date").agg(F.max("known").alias("known"))
        .select("ticker", F.col("run_date").alias("t"), F.lit(0).alias("kind"), "known",
                F.lit(None).cast("double").alias("close_price"))
    )
    daily = prices.select("ticker", F.col("trade_date").alias("t"), F.lit(1).alias("kind"),
                          F.lit(None).cast(events.schema["known"].dataType).alias("known"), "close_price")
    line = events.unionByName(daily)
    w = Window.partitionBy("ticker").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = line.withColumn("stmt", F.last("known", ignorenulls=True).over(w)).where(F.col("kind") == 1)
    eps = F.col("stmt.eps")
    return carried.select(
        "ticker", F.col("t").alias("trade_date"), "close_price",
        F.col("stmt.fiscal_date").alias("fiscal_date"), eps.alias("eps"), F.col("stmt.revenue").alias("revenue"),
        F.when(eps > 0, F.col("close_price") / eps).alias("pe_ratio"),
    )


def company_margins(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Yearly margins per company, set against the companies of its sector in the same year.

    ``rows`` are annual and other statements with their fetch's ``landed_at``; the latest fetch of a fiscal year
    counts.  Margins need revenue above 0.  Peers are all companies of the sector and year with a net
    margin, the company itself included; companies without a sector are each other's peers.
    """
    amounts = ["revenue", "gross_profit", "operating_income", "net_income"]
    annual = rows.where((F.upper("period") == "FY") & F.col("fiscal_year").isNotNull()).withColumns({c: finite_or_null(c) for c in amounts})
    latest = pick_greatest(annual, ["ticker", "fiscal_year"], ["run_date", "landed_at", "file_id", "fiscal_date", *amounts], ["fiscal_date", *amounts])
    known = latest.join(checked_broadcast(companies.select("ticker", "sector")), "ticker", "left")

    def margin(amount: str) -> Column:
        return F.when(F.col("revenue") > 0, F.col(amount) / F.col("revenue") * 100)

    known = known.withColumns({"gross_margin_pct": margin("gross_profit"), "operating_margin_pct": margin("operating_income"),
                               "net_margin_pct": margin("net_income")})
    peers = Window.partitionBy("fiscal_year", "sector")
    rank = F.rank().over(peers.orderBy(F.desc_nulls_last("net_margin_pct")))
    return known.select(
        "ticker", "fiscal_year", "fiscal_date", "sector", "revenue", "gross_margin_pct", "operating_margin_pct", "net_margin_pct",
        F.count("net_margin_pct").over(peers).alias("peers"), F.median("net_margin_pct").over(peers).alias("sector_net_margin_pct"),
        F.when(F.col("net_margin_pct").isNotNull(), rank).alias("net_margin_rank"))

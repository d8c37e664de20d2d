"""Reference SQL (DuckDB dialect) stating what each query returns, for tests.

Each ``*_SQL`` constant is one statement over the landing tables registered as
views under their own names (``price_bars``, ``profile_payloads``,
``statement_payloads``, ``landed_files``, ``watchlists``).  They share named
CTE fragments.  The price load is stated here as a recursive replay of the
run dates, one after the other, which is how the daily job behaves; the
Spark plan computes the same table set-based.

Spark's ``round`` rounds the shortest decimal form of a double half away from
zero; DuckDB's ``round`` on a double does not, so rounding goes through a
DECIMAL of the value's text (``_round``).
"""

from __future__ import annotations


def _round(x: str, n: int) -> str:
    """Spark ``round(x, n)`` in DuckDB."""
    return (f"(CASE WHEN abs({x}) >= 1e17 THEN {x} "
            f"ELSE CAST(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20)), {n}) AS DOUBLE) END)")


def _bround(x: str, n: int) -> str:
    """Spark ``bround(x, n)`` (half to even) of a finite value, NULL otherwise, in DuckDB."""
    return (f"(CASE WHEN NOT isfinite({x}) OR {x} IS NULL THEN NULL WHEN abs({x}) >= 1e17 THEN {x} "
            f"ELSE CAST(round_even(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20)), {n}) AS DOUBLE) END)")


def _with(*fragments: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(fragments) + "\n"


_RUN_TS = "(CAST(run_date AS TIMESTAMP) + INTERVAL 19 HOUR)"

UNIVERSE = """uni AS (
  SELECT DISTINCT s AS ticker FROM (SELECT unnest(symbols) AS s FROM watchlists) WHERE s IS NOT NULL)"""

ARRIVALS = """arr AS (SELECT file_id, landed_at FROM landed_files)"""

_FACTOR = "(CASE WHEN close IS NOT NULL AND NOT isnan(close) AND close <> 0 THEN adj_close / close END)"

NORMALIZED_BARS = f"""nb_adj AS (
  SELECT ticker, CAST(bar_ts AS DATE) AS trade_date,
         CASE WHEN isfinite(adj_close) THEN open * {_FACTOR} ELSE open END AS o,
         CASE WHEN isfinite(adj_close) THEN high * {_FACTOR} ELSE high END AS h,
         CASE WHEN isfinite(adj_close) THEN low * {_FACTOR} ELSE low END AS l,
         CASE WHEN isfinite(adj_close) THEN adj_close ELSE close END AS c,
         CASE WHEN volume IS NULL OR isnan(volume) THEN NULL ELSE TRY_CAST(trunc(volume) AS BIGINT) END AS volume,
         file_id, run_date
  FROM price_bars),
nb AS (
  SELECT ticker, trade_date, {_bround('o', 6)} AS open_price, {_bround('h', 6)} AS high_price,
         {_bround('l', 6)} AS low_price, {_bround('c', 6)} AS close_price, volume, file_id, run_date
  FROM nb_adj)"""

LATEST = """lb AS (
  SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume, file_id FROM (
    SELECT nb.*, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY a.landed_at DESC NULLS LAST,
           nb.file_id DESC, close_price DESC NULLS LAST, volume DESC NULLS LAST, open_price DESC NULLS LAST,
           high_price DESC NULLS LAST, low_price DESC NULLS LAST) AS rn
    FROM nb LEFT JOIN arr a USING (file_id)) WHERE rn = 1)"""


def _price_replay(per_ticker: bool) -> str:
    key = "ticker, " if per_ticker else ""
    part_by = "PARTITION BY ticker " if per_ticker else ""
    same_p = " AND p.ticker = rec.ticker" if per_ticker else ""
    same_r = " AND r.ticker = rec.ticker" if per_ticker else ""
    rec_key = "r.ticker, " if per_ticker else ""
    using = "(ticker, run_date)" if per_ticker else "(run_date)"
    return f"""pf AS (
  SELECT file_id FROM (
    SELECT file_id, row_number() OVER (PARTITION BY ticker, run_date ORDER BY landed_at, file_id) AS rn
    FROM landed_files WHERE dataset = 'stock_prices' AND ticker IN (SELECT ticker FROM uni)) WHERE rn = 1),
cand AS (SELECT DISTINCT * FROM nb WHERE file_id IN (SELECT file_id FROM pf)),
per_run AS (
  SELECT {key}run_date,
         max(CASE WHEN trade_date < run_date THEN trade_date END) AS latest_before,
         max(CASE WHEN trade_date < run_date AND trade_date >= run_date - 730 THEN trade_date END) AS latest_first
  FROM cand GROUP BY {key}run_date),
runs AS (SELECT *, row_number() OVER ({part_by}ORDER BY run_date) AS i FROM per_run),
rec AS (
  SELECT {key}i, run_date, CAST(NULL AS DATE) AS mark FROM runs WHERE i = 1
  UNION ALL
  SELECT {rec_key}r.i, r.run_date,
         CASE WHEN rec.mark IS NULL THEN p.latest_first
              ELSE greatest(rec.mark, coalesce(p.latest_before, rec.mark)) END
  FROM rec JOIN runs p ON p.i = rec.i{same_p} JOIN runs r ON r.i = rec.i + 1{same_r}),
raw_prices AS (
  SELECT c.ticker, c.trade_date, c.open_price, c.high_price, c.low_price, c.close_price, c.volume,
         (CAST(c.run_date AS TIMESTAMP) + INTERVAL 19 HOUR) AS _extracted_at,
         (CAST(c.run_date AS TIMESTAMP) + INTERVAL 19 HOUR) AS _loaded_at, 'price_feed' AS _source
  FROM cand c JOIN rec USING {using}
  WHERE c.trade_date >= coalesce(rec.mark + 1, c.run_date - 730) AND c.trade_date < c.run_date)"""


PRICE_REPLAY = _price_replay(False)
PRICE_REPLAY_PER_TICKER = _price_replay(True)

_NON_EMPTY = ("(name IS NOT NULL OR industry IS NOT NULL OR exchange IS NOT NULL OR market_capitalization IS NOT NULL "
              "OR country IS NOT NULL OR currency IS NOT NULL OR logo IS NOT NULL OR ipo IS NOT NULL OR weburl IS NOT NULL)")
_IPO = "(CASE WHEN regexp_full_match(ipo, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ipo AS DATE) END)"

NORMALIZED_PROFILES = f"""pn_all AS (
  SELECT file_id, ticker, name AS company_name, industry AS sector, exchange,
         CASE WHEN isnan(market_capitalization) THEN NULL ELSE market_capitalization END AS market_cap,
         country, currency, logo AS logo_url, {_IPO} AS ipo_date, weburl, run_date
  FROM profile_payloads)"""

PROFILE_FETCHES = f"""pn AS (
  SELECT n.*, a.landed_at FROM pn_all n LEFT JOIN arr a USING (file_id)
  WHERE n.file_id IN (SELECT file_id FROM profile_payloads WHERE {_NON_EMPTY})
    AND n.ticker IN (SELECT ticker FROM uni))"""

PROFILE_REPLAY = """raw_profiles AS (
  SELECT l.ticker, l.company_name, l.sector, l.exchange, l.market_cap, l.country, l.currency, l.logo_url,
         l.ipo_date, l.weburl,
         (CAST(f.run_date AS TIMESTAMP) + INTERVAL 19 HOUR) AS _extracted_at,
         (CAST(l.run_date AS TIMESTAMP) + INTERVAL 19 HOUR) AS _loaded_at, 'profile_feed' AS _source
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY run_date DESC, landed_at DESC NULLS LAST, file_id DESC) AS rn FROM pn) l
  JOIN (SELECT ticker, run_date, row_number() OVER (PARTITION BY ticker ORDER BY run_date, landed_at NULLS FIRST, file_id) AS rn FROM pn) f
    ON f.ticker = l.ticker AND f.rn = 1
  WHERE l.rn = 1)"""

_TIER = """(CASE WHEN {x} >= 200000 THEN 'Mega Cap' WHEN {x} >= 10000 THEN 'Large Cap' WHEN {x} >= 2000 THEN 'Mid Cap'
        WHEN {x} >= 300 THEN 'Small Cap' ELSE 'Micro Cap' END)"""


def _tier(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR isnan({x}) THEN 'Micro Cap' ELSE {_TIER.format(x=x)} END)"


STG_PRICES = f"""stg_prices AS (
  SELECT ticker, trade_date, {_round('open_price', 2)} AS open_price, {_round('high_price', 2)} AS high_price,
         {_round('low_price', 2)} AS low_price, {_round('close_price', 2)} AS close_price, volume,
         CASE WHEN open_price <> 0 THEN {_round('((close_price - open_price) / open_price) * 100', 4)} END AS daily_return_pct,
         _source AS source_system, _extracted_at AS extracted_at, _loaded_at AS loaded_at
  FROM raw_prices WHERE close_price > 0)"""

STG_PROFILES = f"""stg_profiles AS (
  SELECT ticker, company_name, sector, exchange, country, currency, ipo_date,
         {_round('market_cap', 2)} AS market_cap_millions, {_tier('market_cap')} AS market_cap_tier,
         _source AS source_system, _extracted_at AS extracted_at, _loaded_at AS loaded_at
  FROM raw_profiles WHERE ticker IS NOT NULL)"""

FACT = """fact AS (
  SELECT p.ticker, p.trade_date, c.sector, c.market_cap_tier, p.open_price, p.high_price, p.low_price,
         p.close_price, p.volume, p.daily_return_pct, p.source_system, p.extracted_at, p.loaded_at
  FROM stg_prices p LEFT JOIN stg_profiles c ON c.ticker = p.ticker)"""

_BASE = [UNIVERSE, ARRIVALS, NORMALIZED_BARS]
_PRICES = [*_BASE, PRICE_REPLAY]
_PROFILES = [UNIVERSE, ARRIVALS, NORMALIZED_PROFILES, PROFILE_FETCHES, PROFILE_REPLAY]
_FACT = [*_PRICES, NORMALIZED_PROFILES, PROFILE_FETCHES, PROFILE_REPLAY, STG_PRICES, STG_PROFILES, FACT]

FACT_DAILY = """fd AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY close_price DESC NULLS LAST,
           volume DESC NULLS LAST, open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST) AS rn
    FROM fact) WHERE rn = 1)"""

TICKER_UNIVERSE_SQL = _with(UNIVERSE) + "SELECT ticker FROM uni"

NORMALIZE_PRICES_SQL = _with(NORMALIZED_BARS) + "SELECT * FROM nb"

NORMALIZE_PROFILES_SQL = _with(NORMALIZED_PROFILES) + "SELECT * FROM pn_all"

NORMALIZE_STATEMENTS_SQL = """SELECT file_id, ticker,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS fiscal_date,
       calendar_year AS fiscal_year, period, revenue, gross_profit, operating_income, net_income, eps, ebitda, run_date
FROM statement_payloads"""

LATEST_BARS_SQL = _with(*_BASE, LATEST) + "SELECT * FROM lb"

DUPLICATE_BARS_SQL = _with(NORMALIZED_BARS) + """SELECT ticker, trade_date, count(*) AS rows, count(DISTINCT file_id) AS files,
       count(DISTINCT (open_price, high_price, low_price, close_price, volume)) AS versions,
       count(DISTINCT (open_price, high_price, low_price, close_price, volume)) > 1 AS conflicting
FROM nb GROUP BY ticker, trade_date HAVING count(*) >= 2"""

LOAD_PRICES_SQL = _with(*_PRICES) + "SELECT * FROM raw_prices"
LOAD_PRICES_PER_TICKER_MARK_SQL = _with(*_BASE, PRICE_REPLAY_PER_TICKER) + "SELECT * FROM raw_prices"
LOAD_PROFILES_SQL = _with(*_PROFILES) + "SELECT * FROM raw_profiles"
STG_STOCK_PRICES_SQL = _with(*_PRICES, STG_PRICES) + "SELECT * FROM stg_prices"
STG_COMPANY_PROFILES_SQL = _with(*_PROFILES, STG_PROFILES) + "SELECT * FROM stg_profiles"
DIM_COMPANY_SQL = STG_COMPANY_PROFILES_SQL
FCT_STOCK_PRICES_SQL = _with(*_FACT) + "SELECT * FROM fact"

CHECK_NOT_NULL_SQL = _with(*_PRICES, STG_PRICES) + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, ticker, trade_date FROM stg_prices WHERE {c} IS NULL"
    for c in ("ticker", "trade_date", "close_price", "volume", "daily_return_pct")
)
CHECK_UNIQUE_SQL = _with(*_PRICES, STG_PRICES) + """SELECT ticker, trade_date, count(*) AS n FROM stg_prices
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL GROUP BY ticker, trade_date HAVING count(*) > 1"""
CHECK_ACCEPTED_VALUES_SQL = _with(UNIVERSE) + """SELECT ticker AS value, count(*) AS n FROM price_bars
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM uni) GROUP BY ticker"""
CHECK_CLOSE_POSITIVE_SQL = _with(*_FACT) + "SELECT ticker, trade_date, close_price FROM fact WHERE close_price <= 0"
CHECK_VOLUME_POSITIVE_SQL = _with(*_FACT) + "SELECT ticker, trade_date, volume FROM fact WHERE volume <= 0"
CHECK_RETURN_BOUNDS_SQL = _with(*_FACT) + """SELECT ticker, trade_date, daily_return_pct FROM fact
WHERE daily_return_pct > 75 OR daily_return_pct < -75"""

CLOSE_TO_CLOSE_RETURNS_SQL = _with(*_FACT, FACT_DAILY) + """SELECT ticker, trade_date, close_price, prev_trade_date, prev_close,
       CAST(trade_date - prev_trade_date AS INTEGER) AS gap_days,
       CASE WHEN prev_close <> 0 THEN (close_price - prev_close) / prev_close * 100 END AS return_pct, daily_return_pct
FROM (SELECT ticker, trade_date, close_price, daily_return_pct,
             lag(trade_date) OVER w AS prev_trade_date, lag(close_price) OVER w AS prev_close
      FROM fd WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))"""

MOVING_AVERAGES_SQL = _with(*_FACT, FACT_DAILY) + """SELECT ticker, trade_date, close_price,
       CASE WHEN row_number() OVER w >= 20 THEN avg(close_price) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma_20,
       CASE WHEN row_number() OVER w >= 50 THEN avg(close_price) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS ma_50
FROM fd WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)"""

ROLLING_VOLATILITY_SQL = _with(*_FACT, FACT_DAILY) + """SELECT ticker, trade_date, vol_20, vol_20 * sqrt(252) AS vol_20_annual FROM (
  SELECT ticker, trade_date,
         CASE WHEN row_number() OVER w >= 20 THEN stddev_samp(daily_return_pct) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS vol_20
  FROM fd WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))"""

FIFTY_TWO_WEEK_RANGE_SQL = _with(*_FACT) + """SELECT ticker, last_date, last_close, high_52w, low_52w,
       CASE WHEN high_52w <> 0 THEN (high_52w - last_close) / high_52w * 100 END AS pct_below_high
FROM (SELECT f.ticker, m.last_date,
             max(CASE WHEN f.trade_date = m.last_date THEN f.close_price END) AS last_close,
             max(CASE WHEN f.trade_date > m.last_date - 365 THEN f.high_price END) AS high_52w,
             min(CASE WHEN f.trade_date > m.last_date - 365 THEN f.low_price END) AS low_52w
      FROM fact f JOIN (SELECT ticker, max(trade_date) AS last_date FROM fact GROUP BY ticker) m USING (ticker)
      GROUP BY f.ticker, m.last_date)"""

TOP_MOVERS_SQL = _with(*_FACT, FACT_DAILY) + """SELECT trade_date, direction, CAST(rnk AS INTEGER) AS rank, ticker, sector, market_cap_tier, daily_return_pct FROM (
  SELECT trade_date, 'gain' AS direction, row_number() OVER (PARTITION BY trade_date ORDER BY daily_return_pct DESC, ticker) AS rnk,
         ticker, sector, market_cap_tier, daily_return_pct FROM fd WHERE daily_return_pct > 0
  UNION ALL
  SELECT trade_date, 'loss', row_number() OVER (PARTITION BY trade_date ORDER BY daily_return_pct ASC, ticker),
         ticker, sector, market_cap_tier, daily_return_pct FROM fd WHERE daily_return_pct < 0)
WHERE rnk <= 5"""

VOLUME_LEADERS_SQL = _with(*_FACT) + """SELECT month, CAST(rnk AS INTEGER) AS rank, ticker, total_volume, days FROM (
  SELECT month, ticker, total_volume, days,
         row_number() OVER (PARTITION BY month ORDER BY total_volume DESC, ticker) AS rnk
  FROM (SELECT CAST(date_trunc('month', trade_date) AS DATE) AS month, ticker, CAST(sum(volume) AS BIGINT) AS total_volume,
               count(DISTINCT trade_date) AS days
        FROM fact GROUP BY 1, 2) WHERE total_volume IS NOT NULL)
WHERE rnk <= 10"""

SEGMENT_DAILY_SUMMARY_SQL = _with(*_FACT) + """SELECT trade_date, level, segment, count(*) AS rows, count(DISTINCT ticker) AS tickers,
       count(*) FILTER (WHERE daily_return_pct > 0) AS advancers, count(*) FILTER (WHERE daily_return_pct < 0) AS decliners,
       avg(daily_return_pct) AS avg_return_pct, CAST(sum(volume) AS BIGINT) AS total_volume
FROM (SELECT trade_date, 'sector' AS level, sector AS segment, ticker, daily_return_pct, volume FROM fact
      UNION ALL SELECT trade_date, 'tier', market_cap_tier, ticker, daily_return_pct, volume FROM fact
      UNION ALL SELECT trade_date, 'all', NULL, ticker, daily_return_pct, volume FROM fact)
GROUP BY trade_date, level, segment"""

SECTOR_CAP_WEIGHTED_RETURNS_SQL = _with(*_FACT) + """SELECT f.trade_date, f.sector, count(DISTINCT f.ticker) AS tickers,
       avg(f.daily_return_pct) AS equal_weighted_pct,
       sum(CASE WHEN d.market_cap_millions > 0 THEN f.daily_return_pct * d.market_cap_millions END)
         / sum(CASE WHEN d.market_cap_millions > 0 THEN d.market_cap_millions END) AS cap_weighted_pct
FROM fact f LEFT JOIN stg_profiles d ON d.ticker = f.ticker
WHERE f.daily_return_pct IS NOT NULL GROUP BY f.trade_date, f.sector"""

TIER_DISTRIBUTION_SQL = _with(*_PROFILES, STG_PROFILES) + """SELECT market_cap_tier, sector, count(*) AS companies,
       sum(market_cap_millions) AS total_cap_millions, median(market_cap_millions) AS median_cap_millions
FROM stg_profiles GROUP BY market_cap_tier, sector"""

HIGH_WATER_MARK_SQL = """SELECT ticker, max(CAST(bar_ts AS DATE)) AS mark FROM price_bars GROUP BY ticker
UNION ALL SELECT NULL, max(CAST(bar_ts AS DATE)) FROM price_bars"""

LOAD_WINDOW_SQL = _with(UNIVERSE) + """SELECT ticker, coalesce((SELECT max(CAST(bar_ts AS DATE)) FROM price_bars
       WHERE run_date < DATE '2024-03-11') + 1, DATE '2024-03-11' - 730) AS window_start, DATE '2024-03-11' AS window_end
FROM uni"""

OHLC_CONSISTENCY_SQL = _with(*_BASE, LATEST) + """SELECT * FROM (
  SELECT ticker, trade_date,
         coalesce(high_price < low_price, false) AS high_below_low,
         coalesce(open_price < low_price OR open_price > high_price, false) AS open_outside,
         coalesce(close_price < low_price OR close_price > high_price, false) AS close_outside,
         coalesce(open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0, false) AS non_positive
  FROM lb)
WHERE high_below_low OR open_outside OR close_outside OR non_positive"""

PRICE_GAPS_SQL = _with(*_BASE, LATEST, "days AS (SELECT DISTINCT trade_date FROM lb)",
                       "spans AS (SELECT ticker, min(trade_date) AS f, max(trade_date) AS l FROM lb "
                       "WHERE ticker IN (SELECT ticker FROM uni) GROUP BY ticker)") + """SELECT s.ticker, d.trade_date AS missing_date
FROM spans s JOIN days d ON d.trade_date > s.f AND d.trade_date < s.l
WHERE NOT EXISTS (SELECT 1 FROM lb WHERE lb.ticker = s.ticker AND lb.trade_date = d.trade_date)"""

STALE_TICKERS_SQL = _with(UNIVERSE, "as_of_day AS (SELECT max(run_date) AS d FROM price_bars)") + """SELECT u.ticker, m.last_trade_date,
       CAST((SELECT d FROM as_of_day) - m.last_trade_date AS INTEGER) AS age_days
FROM uni u LEFT JOIN (SELECT ticker, max(CAST(bar_ts AS DATE)) AS last_trade_date FROM price_bars
                      WHERE run_date <= (SELECT d FROM as_of_day) GROUP BY ticker) m USING (ticker)
WHERE m.last_trade_date IS NULL OR (SELECT d FROM as_of_day) - m.last_trade_date > 7"""

SKIP_EMPTY_PAYLOADS_SQL = _with(UNIVERSE) + """SELECT dataset, ticker, run_date, count(*) AS files FROM landed_files
WHERE ticker IN (SELECT ticker FROM uni) GROUP BY dataset, ticker, run_date HAVING max(n_records) = 0"""

LOAD_AUDIT_SUMMARY_SQL = """SELECT dataset, run_date, count(*) AS files, count(*) FILTER (WHERE n_records = 0) AS empty_files,
       CAST(sum(n_records) AS BIGINT) AS records, CAST(sum(size_bytes) AS BIGINT) AS bytes, count(DISTINCT ticker) AS tickers,
       count(*) FILTER (WHERE CAST(timezone('UTC', landed_at) AS DATE) > run_date) AS late_files,
       count(*) FILTER (WHERE seq > 1) AS rerun_files
FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY landed_at, file_id) AS seq FROM landed_files)
GROUP BY dataset, run_date"""

ARCHIVE_LIST_SQL = """SELECT object_key,
       CASE WHEN regexp_full_match(object_key, '([^/]*)/(.*)/([0-9]{4}-[0-9]{2}-[0-9]{2})[.]json')
            THEN regexp_extract(object_key, '^([^/]*)/(.*)/([0-9]{4}-[0-9]{2}-[0-9]{2})[.]json$', 1)
            ELSE regexp_extract(object_key, '^([^/]*)/([0-9]{4}-[0-9]{2}-[0-9]{2})[.]json$', 1) END AS dataset,
       CASE WHEN regexp_full_match(object_key, '([^/]*)/(.*)/([0-9]{4}-[0-9]{2}-[0-9]{2})[.]json')
            THEN regexp_extract(object_key, '^([^/]*)/(.*)/([0-9]{4}-[0-9]{2}-[0-9]{2})[.]json$', 2) END AS ticker,
       TRY_CAST(CASE WHEN regexp_full_match(object_key, '([^/]*)/(.*)/([0-9]{4}-[0-9]{2}-[0-9]{2})[.]json')
            THEN regexp_extract(object_key, '^([^/]*)/(.*)/([0-9]{4}-[0-9]{2}-[0-9]{2})[.]json$', 3)
            ELSE regexp_extract(object_key, '^([^/]*)/([0-9]{4}-[0-9]{2}-[0-9]{2})[.]json$', 2) END AS DATE) AS run_date,
       count(*) AS n_objects, max(landed_at) AS last_landed_at
FROM landed_files WHERE starts_with(object_key, 'stock_prices/') GROUP BY object_key"""

PRICE_SOURCE_SQL = _with(UNIVERSE) + """SELECT ticker, bar_ts, CAST(bar_ts AS DATE) AS trade_date, open, high, low, close, adj_close, volume,
       file_id, run_date
FROM price_bars WHERE ticker IN (SELECT ticker FROM uni)
  AND CAST(bar_ts AS DATE) >= DATE '2024-01-01' AND CAST(bar_ts AS DATE) < DATE '2024-07-01'"""

PROFILE_SOURCE_SQL = _with(UNIVERSE, ARRIVALS) + f"""SELECT ticker, file_id, name, industry, exchange, market_capitalization, country,
       currency, logo, ipo, weburl, run_date FROM (
  SELECT p.*, row_number() OVER (PARTITION BY p.ticker ORDER BY p.run_date DESC, a.landed_at DESC NULLS LAST, p.file_id DESC) AS rn
  FROM profile_payloads p LEFT JOIN arr a USING (file_id)
  WHERE p.ticker IN (SELECT ticker FROM uni) AND {_NON_EMPTY.replace('name', 'p.name')})
WHERE rn = 1"""

STATEMENT_SOURCE_SQL = _with(UNIVERSE, ARRIVALS) + """SELECT s.* FROM statement_payloads s
WHERE s.file_id IN (
  SELECT file_id FROM (
    SELECT f.ticker, f.file_id, row_number() OVER (PARTITION BY f.ticker ORDER BY f.run_date DESC, a.landed_at DESC NULLS LAST, f.file_id DESC) AS rn
    FROM (SELECT DISTINCT ticker, file_id, run_date FROM statement_payloads WHERE ticker IN (SELECT ticker FROM uni)) f
    LEFT JOIN arr a USING (file_id))
  WHERE rn = 1)"""

POINT_IN_TIME_PRICES_SQL = _with(NORMALIZED_BARS, """arr AS (SELECT file_id, landed_at FROM landed_files
  WHERE landed_at <= TIMESTAMPTZ '2024-06-28 20:00:00+00')""") + """SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume, file_id FROM (
  SELECT nb.*, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY a.landed_at DESC, nb.file_id DESC,
         close_price DESC NULLS LAST, volume DESC NULLS LAST, open_price DESC NULLS LAST, high_price DESC NULLS LAST,
         low_price DESC NULLS LAST) AS rn
  FROM nb JOIN arr a USING (file_id) WHERE nb.trade_date <= DATE '2024-06-28')
WHERE rn = 1"""

MERGE_ON_KEYS_SQL = _with(NORMALIZED_BARS, ARRIVALS,
                          LATEST.replace("lb AS", "tgt AS").replace("FROM nb LEFT", "FROM (SELECT * FROM nb WHERE run_date < DATE '2025-01-02') nb LEFT"),
                          LATEST.replace("lb AS", "bat AS").replace("FROM nb LEFT", "FROM (SELECT * FROM nb WHERE run_date >= DATE '2025-01-02') nb LEFT"),
                          ) + """SELECT * FROM tgt t WHERE NOT EXISTS (SELECT 1 FROM bat b WHERE b.ticker = t.ticker AND b.trade_date = t.trade_date)
UNION ALL SELECT * FROM bat"""

INCREMENTAL_FILTER_SQL = _with(*_BASE, LATEST) + """SELECT * FROM lb WHERE trade_date > coalesce(
  (SELECT max(trade_date) FROM lb WHERE trade_date <= DATE '2024-12-31'), DATE '0001-01-01')"""

BACKFILL_PRICES_SQL = _with(NORMALIZED_BARS, ARRIVALS,
                            LATEST.replace("lb AS", "tgt AS").replace("FROM nb LEFT", "FROM (SELECT * FROM nb WHERE run_date < DATE '2024-01-02') nb LEFT"),
                            LATEST.replace("lb AS", "bat0 AS").replace("FROM nb LEFT", "FROM (SELECT * FROM nb WHERE run_date >= DATE '2024-01-02') nb LEFT"),
                            "bat AS (SELECT * FROM bat0 WHERE trade_date >= DATE '2023-07-03')",
                            ) + """SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume FROM tgt t
WHERE t.ticker NOT IN (SELECT ticker FROM bat) OR t.trade_date < DATE '2023-07-03'
UNION ALL SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume FROM bat"""

SYNC_SCHEMA_SQL = _with(*_BASE, LATEST) + """SELECT ticker, trade_date, close_price, CAST(volume AS DOUBLE) AS volume, CAST(NULL AS DOUBLE) AS daily_return_pct
FROM lb WHERE trade_date < DATE '2024-01-01'
UNION ALL
SELECT ticker, trade_date, close_price, CAST(volume AS DOUBLE),
       CASE WHEN open_price <> 0 THEN (close_price - open_price) / open_price * 100 END
FROM lb WHERE trade_date >= DATE '2024-01-01'"""

def _nan(x: str) -> str:
    """NaN test that also holds where DuckDB folds ``isnan`` from column statistics."""
    return f"(isnan({x}) OR lower(CAST({x} AS VARCHAR)) = 'nan')"


VALIDATE_PRICE_ROWS_SQL = _with(UNIVERSE) + f"""SELECT file_id, ticker, bar_ts, run_date, problems FROM (
  SELECT file_id, ticker, bar_ts, run_date, list_filter([
    CASE WHEN {_nan('open')} OR {_nan('high')} OR {_nan('low')} OR {_nan('close')} THEN 'nan_price' END,
    CASE WHEN close IS NULL THEN 'null_close' END,
    CASE WHEN NOT {_nan('close')} AND close <= 0 THEN 'non_positive_close' END,
    CASE WHEN NOT {_nan('open')} AND open = 0 THEN 'zero_open' END,
    CASE WHEN NOT {_nan('high')} AND NOT {_nan('low')} AND high < low THEN 'high_below_low' END,
    CASE WHEN volume IS NULL OR {_nan('volume')} OR volume < 0 OR volume <> floor(volume) THEN 'bad_volume' END,
    CASE WHEN ticker NOT IN (SELECT ticker FROM uni) THEN 'not_in_universe' END,
    CASE WHEN regexp_matches(ticker, '^\\s|\\s$') THEN 'untrimmed_ticker' END], lambda x: x IS NOT NULL) AS problems
  FROM price_bars)
WHERE len(problems) > 0"""

UNIVERSE_COVERAGE_SQL = _with(UNIVERSE, f"""t AS (
  SELECT ticker FROM uni UNION SELECT ticker FROM price_bars UNION SELECT ticker FROM profile_payloads
  UNION SELECT ticker FROM statement_payloads)""") + f"""SELECT t.ticker, t.ticker IN (SELECT ticker FROM uni) AS in_universe,
       coalesce((SELECT count(DISTINCT CAST(bar_ts AS DATE)) FROM price_bars b WHERE b.ticker = t.ticker), 0) AS price_days,
       coalesce((SELECT count(*) FROM profile_payloads p WHERE p.ticker = t.ticker AND {_NON_EMPTY}), 0) AS profile_fetches,
       coalesce((SELECT count(DISTINCT file_id) FROM statement_payloads s WHERE s.ticker = t.ticker), 0) AS statement_fetches
FROM t WHERE t.ticker IS NOT NULL"""

TIER_MIGRATIONS_SQL = _with(UNIVERSE, ARRIVALS, NORMALIZED_PROFILES, PROFILE_FETCHES) + f"""SELECT ticker, file_id, change_date, from_tier, to_tier FROM (
  SELECT ticker, file_id, run_date AS change_date, {_tier('market_cap')} AS to_tier,
         lag({_tier('market_cap')}) OVER (PARTITION BY ticker ORDER BY run_date, landed_at NULLS FIRST, file_id) AS from_tier
  FROM pn)
WHERE from_tier IS NOT NULL AND from_tier <> to_tier"""

SECTOR_LABEL_CONFLICTS_SQL = _with(*_PROFILES, STG_PROFILES, """ls AS (
  SELECT s AS ticker, list_sort(list_distinct(list(sector))) AS list_sectors
  FROM (SELECT sector, unnest(symbols) AS s FROM watchlists) WHERE s IS NOT NULL GROUP BY s)""") + """SELECT d.ticker, ls.list_sectors, d.sector AS provider_sector
FROM stg_profiles d JOIN ls USING (ticker)
WHERE d.sector IS NULL OR NOT list_contains(ls.list_sectors, d.sector)"""

APPROX_TOP_TICKERS_BY_ROWS_SQL = """SELECT ticker, count(*) AS approx_rows FROM price_bars GROUP BY ticker
QUALIFY row_number() OVER (ORDER BY count(*) DESC, ticker) <= 10 OR count(*) >= 0.05 * sum(count(*)) OVER ()"""


NORMALIZED_STATEMENTS = """sn AS (
  SELECT s.file_id, s.ticker,
         CASE WHEN regexp_full_match(s.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(s.date AS DATE) END AS fiscal_date,
         s.calendar_year AS fiscal_year, s.period, s.revenue, s.gross_profit, s.operating_income, s.net_income, s.eps,
         s.ebitda, s.run_date, a.landed_at
  FROM statement_payloads s LEFT JOIN arr a USING (file_id))"""

_VERSION_ORDER = ("run_date DESC, landed_at DESC NULLS LAST, file_id DESC, revenue DESC NULLS LAST, "
                  "net_income DESC NULLS LAST, eps DESC NULLS LAST, ebitda DESC NULLS LAST, gross_profit DESC NULLS LAST, "
                  "operating_income DESC NULLS LAST, fiscal_date DESC NULLS LAST")
_CUT_ORDER = "fiscal_date DESC NULLS LAST, period ASC NULLS LAST, fiscal_year DESC NULLS LAST"
_STATEMENT_COLS = "fiscal_date, fiscal_year, period, revenue, gross_profit, operating_income, net_income, eps, ebitda"

LATEST_STATEMENTS_SQL = _with(ARRIVALS, NORMALIZED_STATEMENTS, f"""cur AS (
  SELECT * FROM sn QUALIFY row_number() OVER (PARTITION BY ticker, fiscal_year, period ORDER BY {_VERSION_ORDER}) = 1)""") + f"""SELECT ticker, CAST(rnk AS INTEGER) AS rank, {_STATEMENT_COLS}, file_id FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY {_CUT_ORDER}) AS rnk FROM cur)
WHERE rnk <= 5"""

STATEMENT_RESTATEMENTS_SQL = _with(ARRIVALS, NORMALIZED_STATEMENTS, """pf AS (
  SELECT * FROM sn WHERE ticker IS NOT NULL AND fiscal_year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, fiscal_year, period, file_id
                             ORDER BY revenue DESC NULLS LAST, net_income DESC NULLS LAST) = 1)""",
                                   """g AS (
  SELECT ticker, fiscal_year, period, count(*) AS fetches, count(DISTINCT (revenue, net_income)) AS versions
  FROM pf GROUP BY ticker, fiscal_year, period)""",
                                   """f AS (SELECT * FROM pf QUALIFY row_number() OVER (PARTITION BY ticker, fiscal_year, period
  ORDER BY run_date, landed_at NULLS FIRST, file_id) = 1)""",
                                   """l AS (SELECT * FROM pf QUALIFY row_number() OVER (PARTITION BY ticker, fiscal_year, period
  ORDER BY run_date DESC, landed_at DESC NULLS LAST, file_id DESC) = 1)""") + """SELECT g.ticker, g.fiscal_year, g.period, g.fetches, f.file_id AS first_file_id, l.file_id AS last_file_id,
       f.revenue AS first_revenue, l.revenue AS last_revenue, f.net_income AS first_net_income, l.net_income AS last_net_income
FROM g JOIN f ON f.ticker = g.ticker AND f.fiscal_year = g.fiscal_year AND f.period IS NOT DISTINCT FROM g.period
       JOIN l ON l.ticker = g.ticker AND l.fiscal_year = g.fiscal_year AND l.period IS NOT DISTINCT FROM g.period
WHERE g.versions > 1"""

REVENUE_GROWTH_SQL = _with(ARRIVALS, NORMALIZED_STATEMENTS, f"""cur AS (
  SELECT *, TRY_CAST(fiscal_year AS INTEGER) AS fy FROM sn
  WHERE upper(period) = 'FY' AND regexp_full_match(fiscal_year, '-?[0-9]+') AND TRY_CAST(fiscal_year AS INTEGER) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, TRY_CAST(fiscal_year AS INTEGER) ORDER BY {_VERSION_ORDER}) = 1)""") + """SELECT c.ticker, c.fy AS fiscal_year, c.revenue, p.revenue AS prior_revenue,
       CASE WHEN p.revenue <> 0 THEN (c.revenue - p.revenue) / abs(p.revenue) * 100 END AS revenue_growth_pct,
       c.net_income, p.net_income AS prior_net_income,
       CASE WHEN p.net_income <> 0 THEN (c.net_income - p.net_income) / abs(p.net_income) * 100 END AS net_income_growth_pct
FROM cur c LEFT JOIN cur p ON p.ticker = c.ticker AND p.fy = c.fy - 1"""

BAR_CORRECTIONS_SQL = _with(ARRIVALS, NORMALIZED_BARS, """fv AS (
  SELECT n.*, a.landed_at FROM nb n LEFT JOIN arr a USING (file_id)
  QUALIFY row_number() OVER (PARTITION BY n.ticker, n.trade_date, n.file_id ORDER BY close_price DESC NULLS LAST,
          volume DESC NULLS LAST, open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST) = 1)""",
                            """g AS (SELECT ticker, trade_date,
  count(DISTINCT (open_price, high_price, low_price, close_price, volume)) AS versions FROM fv GROUP BY 1, 2)""",
                            """f AS (SELECT * FROM fv QUALIFY row_number() OVER (PARTITION BY ticker, trade_date
  ORDER BY landed_at NULLS FIRST, file_id) = 1)""",
                            """l AS (SELECT * FROM fv QUALIFY row_number() OVER (PARTITION BY ticker, trade_date
  ORDER BY landed_at DESC NULLS LAST, file_id DESC) = 1)""") + """SELECT g.ticker, g.trade_date, f.file_id AS first_file_id, l.file_id AS last_file_id,
       f.close_price AS first_close, l.close_price AS last_close,
       CASE WHEN f.close_price <> 0 THEN (l.close_price - f.close_price) / f.close_price * 100 END AS change_pct,
       g.versions
FROM g JOIN f USING (ticker, trade_date) JOIN l USING (ticker, trade_date) WHERE g.versions > 1"""

LATE_BARS_SQL = _with(ARRIVALS, """r AS (SELECT DISTINCT ticker, bar_ts, open, high, low, close, adj_close, volume, file_id, run_date
  FROM price_bars)""", """ff AS (
  SELECT ticker, file_id FROM (SELECT DISTINCT r.ticker, r.file_id, a.landed_at FROM r LEFT JOIN arr a USING (file_id))
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY landed_at NULLS FIRST, file_id) = 1)""") + """SELECT r.ticker, CAST(r.bar_ts AS DATE) AS trade_date, r.file_id, r.run_date,
       CAST(r.run_date - CAST(r.bar_ts AS DATE) AS INTEGER) AS lag_days, a.landed_at
FROM r LEFT JOIN ff ON ff.ticker = r.ticker LEFT JOIN arr a ON a.file_id = r.file_id
WHERE r.run_date - CAST(r.bar_ts AS DATE) > 7 AND (ff.file_id IS NULL OR r.file_id <> ff.file_id)"""

SPLIT_EVENTS_SQL = _with(ARRIVALS, """cur AS (
  SELECT b.ticker, CAST(b.bar_ts AS DATE) AS trade_date, b.close, b.adj_close FROM price_bars b LEFT JOIN arr a USING (file_id)
  QUALIFY row_number() OVER (PARTITION BY b.ticker, CAST(b.bar_ts AS DATE) ORDER BY a.landed_at DESC NULLS LAST, b.file_id DESC,
          CASE WHEN isnan(b.close) THEN NULL ELSE b.close END DESC NULLS LAST, b.close DESC NULLS LAST,
          b.adj_close DESC NULLS LAST) = 1)""", """v AS (SELECT ticker, trade_date, adj_close / close AS factor FROM cur
  WHERE isfinite(close) AND isfinite(adj_close) AND close > 0)""") + """SELECT ticker, trade_date, prev_trade_date, ratio FROM (
  SELECT ticker, trade_date, lag(trade_date) OVER w AS prev_trade_date,
         CASE WHEN lag(factor) OVER w <> 0 THEN factor / lag(factor) OVER w END AS ratio
  FROM v WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))
WHERE ratio >= 1.5"""

DRAWDOWNS_SQL = _with(*_FACT, """dr AS (
  SELECT ticker, trade_date, close_price,
         max(close_price) OVER (PARTITION BY ticker ORDER BY trade_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM fact WHERE close_price > 0)""", """dd AS (SELECT *, (peak - close_price) / peak * 100 AS dd FROM dr)""",
                      """m AS (SELECT ticker, max(dd) AS mdd FROM dd GROUP BY ticker)""",
                      """t AS (SELECT dd.ticker, min(dd.trade_date) AS trough_date FROM dd JOIN m USING (ticker) WHERE dd.dd = m.mdd GROUP BY dd.ticker)""",
                      """tr AS (SELECT dd.ticker, min(dd.close_price) AS trough_close, max(dd.peak) AS trough_peak
  FROM dd JOIN m USING (ticker) JOIN t USING (ticker) WHERE dd.trade_date = t.trough_date AND dd.dd = m.mdd GROUP BY dd.ticker)""",
                      """pk AS (SELECT dd.ticker, min(dd.trade_date) AS peak_date FROM dd JOIN t USING (ticker) JOIN tr USING (ticker)
  WHERE dd.trade_date <= t.trough_date AND dd.close_price = tr.trough_peak GROUP BY dd.ticker)""") + """SELECT m.ticker, m.mdd AS max_drawdown_pct, pk.peak_date, tr.trough_peak AS peak_close, t.trough_date, tr.trough_close
FROM m JOIN t USING (ticker) JOIN tr USING (ticker) LEFT JOIN pk USING (ticker)"""

LOAD_RECONCILE_SQL = _with(*_PRICES, LATEST, """per_day AS (
  SELECT l.ticker, l.trade_date, count(r.ticker) AS n,
         count(*) FILTER (WHERE r.ticker IS NOT NULL AND r.close_price IS DISTINCT FROM l.close_price) AS stale
  FROM lb l LEFT JOIN raw_prices r ON r.ticker = l.ticker AND r.trade_date = l.trade_date
  WHERE l.ticker IN (SELECT ticker FROM uni) GROUP BY 1, 2)""") + """SELECT a.ticker, a.landed_days, coalesce(d.loaded_days, 0) AS loaded_days, a.never_loaded_days, a.stale_days FROM (
  SELECT ticker, count(*) AS landed_days, count(*) FILTER (WHERE n = 0) AS never_loaded_days,
         count(*) FILTER (WHERE stale > 0) AS stale_days FROM per_day GROUP BY ticker) a
LEFT JOIN (SELECT ticker, count(DISTINCT trade_date) AS loaded_days FROM raw_prices GROUP BY ticker) d USING (ticker)"""

_TRACKED = ["company_name", "sector", "exchange", "country", "currency", "market_cap_tier"]
PROFILE_HISTORY_SQL = _with(UNIVERSE, ARRIVALS, NORMALIZED_PROFILES, PROFILE_FETCHES, f"""ph AS (
  SELECT *, {_tier('market_cap')} AS market_cap_tier,
         row_number() OVER w AS rn, {", ".join(f"lag({c}) OVER w AS prev_{c}" for c in _TRACKED[:-1])},
         lag({_tier('market_cap')}) OVER w AS prev_market_cap_tier
  FROM pn WINDOW w AS (PARTITION BY ticker ORDER BY run_date, landed_at NULLS FIRST, file_id))""",
                            f"""fl AS (SELECT *, CASE WHEN rn = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in _TRACKED)}
  THEN 1 ELSE 0 END AS new FROM ph)""",
                            """ver AS (SELECT *, sum(new) OVER (PARTITION BY ticker ORDER BY run_date, landed_at NULLS FIRST, file_id
  ROWS UNBOUNDED PRECEDING) AS version FROM fl)""") + f"""SELECT ticker, CAST(version AS INTEGER) AS version, {", ".join(_TRACKED)}, run_date AS valid_from,
       lead(run_date) OVER (PARTITION BY ticker ORDER BY version) AS valid_to,
       lead(run_date) OVER (PARTITION BY ticker ORDER BY version) IS NULL AS is_current
FROM ver WHERE new = 1"""

ARCHIVED_OBJECTS = """objects AS (
  SELECT DISTINCT ticker, run_date, trade_date, open_price, high_price, low_price, close_price, volume FROM nb
  WHERE file_id IN (
    SELECT file_id FROM (SELECT DISTINCT n.ticker, n.run_date, n.file_id, a.landed_at FROM nb n LEFT JOIN arr a USING (file_id))
    QUALIFY row_number() OVER (PARTITION BY ticker, run_date ORDER BY landed_at DESC NULLS LAST, file_id DESC) = 1))"""

ARCHIVE_WRITE_SQL = _with(ARRIVALS, NORMALIZED_BARS, ARCHIVED_OBJECTS) + "SELECT * FROM objects"
ARCHIVE_READ_SQL = ARCHIVE_WRITE_SQL
RESTORE_FROM_ARCHIVE_SQL = _with(ARRIVALS, NORMALIZED_BARS, ARCHIVED_OBJECTS) + """SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume, run_date FROM objects
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY run_date DESC, close_price DESC NULLS LAST,
        volume DESC NULLS LAST, open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST) = 1"""

LOAD_STATEMENTS_SQL = _with(UNIVERSE, ARRIVALS, NORMALIZED_STATEMENTS, """lf AS (
  SELECT file_id FROM (SELECT DISTINCT ticker, file_id, run_date, landed_at FROM sn WHERE ticker IN (SELECT ticker FROM uni))
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY run_date DESC, landed_at DESC NULLS LAST, file_id DESC) = 1)""") + f"""SELECT ticker, {_STATEMENT_COLS},
       (CAST(run_date AS TIMESTAMP) + INTERVAL 19 HOUR) AS _extracted_at, (CAST(run_date AS TIMESTAMP) + INTERVAL 19 HOUR) AS _loaded_at,
       'statement_feed' AS _source
FROM sn WHERE file_id IN (SELECT file_id FROM lf)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY {_CUT_ORDER}) <= 5"""


def _quality_report_sql() -> str:
    tiers = "('Mega Cap', 'Large Cap', 'Mid Cap', 'Small Cap', 'Micro Cap')"
    parts = []

    def nn(model, table, col):
        parts.append(f"SELECT '{model}', 'not_null', '{col}', (SELECT count(*) FROM {table} WHERE {col} IS NULL)")

    for c in ("ticker", "trade_date", "close_price", "volume", "daily_return_pct"):
        nn("stg_stock_prices", "stg_prices", c)
    parts.append("SELECT 'stg_stock_prices', 'accepted_values', 'ticker', (SELECT count(DISTINCT ticker) FROM stg_prices "
                 "WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM uni))")
    for model in ("stg_company_profiles", "dim_company"):
        cols = ("ticker", "company_name", "market_cap_tier") if model == "stg_company_profiles" else (
            "ticker", "company_name", "sector", "market_cap_tier")
        for c in cols:
            nn(model, "stg_profiles", c)
        parts.append(f"SELECT '{model}', 'unique', 'ticker', (SELECT count(*) FROM (SELECT ticker FROM stg_profiles "
                     "WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1))")
        parts.append(f"SELECT '{model}', 'accepted_values', 'market_cap_tier', (SELECT count(DISTINCT market_cap_tier) "
                     f"FROM stg_profiles WHERE market_cap_tier IS NOT NULL AND market_cap_tier NOT IN {tiers})")
    for c in ("ticker", "trade_date", "close_price", "daily_return_pct", "sector", "market_cap_tier"):
        nn("fct_stock_prices", "fact", c)
    parts.append("SELECT 'fct_stock_prices', 'close_price_positive', 'close_price', (SELECT count(*) FROM fact WHERE close_price <= 0)")
    parts.append("SELECT 'fct_stock_prices', 'volume_positive', 'volume', (SELECT count(*) FROM fact WHERE volume <= 0)")
    parts.append("SELECT 'fct_stock_prices', 'daily_return_within_bounds', 'daily_return_pct', (SELECT count(*) FROM fact "
                 "WHERE daily_return_pct > 75 OR daily_return_pct < -75)")
    body = "\nUNION ALL ".join(parts)
    return ("SELECT model, check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed "
            f"FROM ({body}) AS r(model, check_name, column_name, failures)")


QUALITY_CHECKS = _quality_report_sql()
QUALITY_REPORT_SQL = _with(*_FACT) + QUALITY_CHECKS


def _bounded_price_replay(prefix: str, as_of: str) -> list:
    """The price replay over files with run_date <= ``as_of``, its CTEs named with ``prefix``."""
    text = _price_replay(False)
    for name in ("pf", "cand", "per_run", "runs", "rec", "raw_prices"):
        text = text.replace(f"{name} AS (", f"{prefix}{name} AS (")
    text = (text.replace("FROM landed_files WHERE dataset = 'stock_prices'",
                         f"FROM landed_files WHERE run_date <= DATE '{as_of}' AND dataset = 'stock_prices'")
            .replace("SELECT DISTINCT * FROM nb WHERE file_id IN (SELECT file_id FROM pf)",
                     f"SELECT DISTINCT * FROM nb WHERE run_date <= DATE '{as_of}' AND file_id IN (SELECT file_id FROM {prefix}pf)")
            .replace("FROM cand GROUP BY", f"FROM {prefix}cand GROUP BY")
            .replace("FROM per_run)", f"FROM {prefix}per_run)")
            .replace("FROM runs WHERE i = 1", f"FROM {prefix}runs WHERE i = 1")
            .replace("FROM rec JOIN runs p", f"FROM {prefix}rec rec JOIN {prefix}runs p")
            .replace("JOIN runs r ON", f"JOIN {prefix}runs r ON")
            .replace("FROM cand c JOIN rec USING", f"FROM {prefix}cand c JOIN {prefix}rec rec USING"))
    return [text]


def _profile_build(prefix: str, lo: str | None = None, hi: str | None = None) -> list:
    """Non-empty universe payloads in ``[lo, hi]`` and the upserted table after them, CTEs prefixed."""
    cond = "".join([f" AND n.run_date >= DATE '{lo}'" if lo else "", f" AND n.run_date <= DATE '{hi}'" if hi else ""])
    fetches = PROFILE_FETCHES.replace("pn AS (", f"{prefix}pn AS (").replace(
        "AND n.ticker IN (SELECT ticker FROM uni))", f"AND n.ticker IN (SELECT ticker FROM uni){cond})")
    replay = PROFILE_REPLAY.replace("raw_profiles AS (", f"{prefix}raw_profiles AS (").replace("FROM pn)", f"FROM {prefix}pn)")
    return [fetches, replay]


def _stg_and_fact(prefix: str, prices: str, profiles: str) -> list:
    return [
        STG_PRICES.replace("stg_prices AS (", f"{prefix}stg_prices AS (").replace("FROM raw_prices", f"FROM {prices}"),
        STG_PROFILES.replace("stg_profiles AS (", f"{prefix}stg_profiles AS (").replace("FROM raw_profiles", f"FROM {profiles}"),
        FACT.replace("fact AS (", f"{prefix}fact AS (").replace("FROM stg_prices p LEFT JOIN stg_profiles c",
                                                                 f"FROM {prefix}stg_prices p LEFT JOIN {prefix}stg_profiles c"),
    ]


_FIRST_AS_OF = "2024-12-31"
_INCREMENTAL = [
    *_FACT,
    *_bounded_price_replay("b1_", _FIRST_AS_OF),
    *_profile_build("b1_", hi=_FIRST_AS_OF),
    *_stg_and_fact("b1_", "b1_raw_prices", "b1_raw_profiles"),
    "b1_mark AS (SELECT max(trade_date) AS m FROM b1_fact)",
    """incr AS (
  SELECT * FROM b1_fact f WHERE NOT EXISTS (
    SELECT 1 FROM fact n WHERE n.trade_date > (SELECT m FROM b1_mark) AND n.ticker = f.ticker AND n.trade_date = f.trade_date)
  UNION ALL SELECT * FROM fact WHERE (SELECT m FROM b1_mark) IS NULL OR trade_date > (SELECT m FROM b1_mark))""",
]
FCT_STOCK_PRICES_INCREMENTAL_SQL = _with(*_INCREMENTAL) + "SELECT * FROM incr"

_ROW = "(sector, market_cap_tier, open_price, high_price, low_price, close_price, volume, daily_return_pct)"
FACT_REBUILD_DRIFT_SQL = _with(*_INCREMENTAL, f"""si AS (SELECT ticker, trade_date, list_sort(list({_ROW})) AS r_rows,
  list_sort(list(sector)) AS r_sector, list_sort(list(market_cap_tier)) AS r_tier,
  list_sort(list((open_price, high_price, low_price, close_price, volume, daily_return_pct))) AS r_values
  FROM incr GROUP BY 1, 2)""", f"""sr AS (SELECT ticker, trade_date, list_sort(list({_ROW})) AS r_rows,
  list_sort(list(sector)) AS r_sector, list_sort(list(market_cap_tier)) AS r_tier,
  list_sort(list((open_price, high_price, low_price, close_price, volume, daily_return_pct))) AS r_values
  FROM fact GROUP BY 1, 2)""") + """SELECT coalesce(i.ticker, r.ticker) AS ticker, coalesce(i.trade_date, r.trade_date) AS trade_date,
       i.ticker IS NOT NULL AS in_incremental, r.ticker IS NOT NULL AS in_rebuild,
       CASE WHEN i.ticker IS NOT NULL AND r.ticker IS NOT NULL THEN i.r_sector IS DISTINCT FROM r.r_sector END AS sector_differs,
       CASE WHEN i.ticker IS NOT NULL AND r.ticker IS NOT NULL THEN i.r_tier IS DISTINCT FROM r.r_tier END AS tier_differs,
       CASE WHEN i.ticker IS NOT NULL AND r.ticker IS NOT NULL THEN i.r_values IS DISTINCT FROM r.r_values END AS values_differ
FROM si i FULL OUTER JOIN sr r ON r.ticker = i.ticker AND r.trade_date = i.trade_date
WHERE i.r_rows IS DISTINCT FROM r.r_rows"""

_CUTOFF = "2025-01-02"
UPSERT_PROFILES_SQL = _with(UNIVERSE, ARRIVALS, NORMALIZED_PROFILES, *_profile_build("t_", hi="2025-01-01"),
                            *_profile_build("b_", lo=_CUTOFF), """bat AS (
  SELECT *, (CAST(run_date AS TIMESTAMP) + INTERVAL 19 HOUR) AS run_ts FROM b_pn
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY run_date DESC, landed_at DESC NULLS LAST, file_id DESC) = 1)""") + """SELECT coalesce(b.ticker, t.ticker) AS ticker,
       CASE WHEN b.ticker IS NOT NULL THEN b.company_name ELSE t.company_name END AS company_name,
       CASE WHEN b.ticker IS NOT NULL THEN b.sector ELSE t.sector END AS sector,
       CASE WHEN b.ticker IS NOT NULL THEN b.exchange ELSE t.exchange END AS exchange,
       CASE WHEN b.ticker IS NOT NULL THEN b.market_cap ELSE t.market_cap END AS market_cap,
       CASE WHEN b.ticker IS NOT NULL THEN b.country ELSE t.country END AS country,
       CASE WHEN b.ticker IS NOT NULL THEN b.currency ELSE t.currency END AS currency,
       CASE WHEN b.ticker IS NOT NULL THEN b.logo_url ELSE t.logo_url END AS logo_url,
       CASE WHEN b.ticker IS NOT NULL THEN b.ipo_date ELSE t.ipo_date END AS ipo_date,
       CASE WHEN b.ticker IS NOT NULL THEN b.weburl ELSE t.weburl END AS weburl,
       coalesce(t._extracted_at, b.run_ts) AS _extracted_at,
       CASE WHEN b.ticker IS NOT NULL THEN b.run_ts ELSE t._loaded_at END AS _loaded_at,
       coalesce(t._source, 'profile_feed') AS _source
FROM t_raw_profiles t FULL OUTER JOIN bat b ON b.ticker = t.ticker"""


def _statement_batch(name: str, cond: str) -> str:
    return f"""{name} AS (
  SELECT ticker, {_STATEMENT_COLS},
         (CAST(run_date AS TIMESTAMP) + INTERVAL 19 HOUR) AS _extracted_at, (CAST(run_date AS TIMESTAMP) + INTERVAL 19 HOUR) AS _loaded_at,
         'statement_feed' AS _source
  FROM sn WHERE file_id IN (
    SELECT file_id FROM (SELECT DISTINCT ticker, file_id, run_date, landed_at FROM sn
                         WHERE ticker IN (SELECT ticker FROM uni) AND {cond})
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY run_date DESC, landed_at DESC NULLS LAST, file_id DESC) = 1)
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY {_CUT_ORDER}) <= 5)"""


REPLACE_BY_KEY_SQL = _with(UNIVERSE, ARRIVALS, NORMALIZED_STATEMENTS,
                           _statement_batch("tgt", "run_date <= DATE '2025-01-01'"),
                           _statement_batch("bat", f"run_date >= DATE '{_CUTOFF}'")) + """SELECT * FROM tgt WHERE ticker NOT IN (SELECT ticker FROM bat)
UNION ALL SELECT * FROM bat"""

VALUATION_RATIOS_ASOF_SQL = _with(*_FACT, ARRIVALS.replace("arr AS", "arr2 AS"), NORMALIZED_STATEMENTS.replace("LEFT JOIN arr a", "LEFT JOIN arr2 a"), """px AS (
  SELECT ticker, trade_date, close_price FROM fact
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY close_price DESC NULLS LAST) = 1)""", """st AS (
  SELECT * FROM sn WHERE upper(period) = 'FY' AND fiscal_date IS NOT NULL)""", """pick AS (
  SELECT p.ticker, p.trade_date, s.fiscal_date, s.eps, s.revenue FROM px p JOIN st s ON s.ticker = p.ticker AND s.run_date <= p.trade_date
  QUALIFY row_number() OVER (PARTITION BY p.ticker, p.trade_date ORDER BY s.fiscal_date DESC, s.run_date DESC,
          s.landed_at DESC NULLS LAST, s.file_id DESC, s.eps DESC NULLS LAST, s.revenue DESC NULLS LAST) = 1)""") + """SELECT p.ticker, p.trade_date, p.close_price, k.fiscal_date, k.eps, k.revenue,
       CASE WHEN k.eps > 0 THEN p.close_price / k.eps END AS pe_ratio
FROM px p LEFT JOIN pick k ON k.ticker = p.ticker AND k.trade_date = p.trade_date"""

_MODELS = ("stg_stock_prices", "stg_company_profiles", "dim_company", "fct_stock_prices")


_STATUS = f"""qr AS ({QUALITY_CHECKS})""", """nf AS (SELECT model, count(*) FILTER (WHERE NOT passed) AS n FROM qr GROUP BY model)""", """st AS (
  SELECT 'stg_stock_prices' AS model, (SELECT n FROM nf WHERE model = 'stg_stock_prices') AS n, true AS built
  UNION ALL SELECT 'stg_company_profiles', (SELECT n FROM nf WHERE model = 'stg_company_profiles'), true
  UNION ALL SELECT 'dim_company', (SELECT n FROM nf WHERE model = 'dim_company'),
                   (SELECT n FROM nf WHERE model = 'stg_company_profiles') = 0
  UNION ALL SELECT 'fct_stock_prices', (SELECT n FROM nf WHERE model = 'fct_stock_prices'),
                   (SELECT n FROM nf WHERE model = 'stg_company_profiles') = 0 AND (SELECT n FROM nf WHERE model = 'stg_stock_prices') = 0)"""

BUILD_MARTS_SQL = _with(*_FACT, *_STATUS) + """SELECT model, CASE WHEN NOT built THEN 'skipped' WHEN n = 0 THEN 'pass' ELSE 'fail' END AS status,
       CASE WHEN built THEN CAST(n AS INTEGER) END AS failed_checks
FROM st"""

DAILY_REFRESH_SQL = _with(*_FACT, *_STATUS) + """SELECT 'load_profiles' AS step, 'success' AS status
UNION ALL SELECT 'load_prices', 'success'
UNION ALL SELECT 'build_marts', CASE WHEN (SELECT bool_and(built AND n = 0) FROM st) THEN 'success' ELSE 'failed' END"""




REFERENCE_SQL = {
    "ticker_universe": TICKER_UNIVERSE_SQL,
    "normalize_prices": NORMALIZE_PRICES_SQL,
    "normalize_profiles": NORMALIZE_PROFILES_SQL,
    "normalize_statements": NORMALIZE_STATEMENTS_SQL,
    "latest_bars": LATEST_BARS_SQL,
    "duplicate_bars": DUPLICATE_BARS_SQL,
    "load_prices": LOAD_PRICES_SQL,
    "load_prices_per_ticker_mark": LOAD_PRICES_PER_TICKER_MARK_SQL,
    "load_profiles": LOAD_PROFILES_SQL,
    "stg_stock_prices": STG_STOCK_PRICES_SQL,
    "stg_company_profiles": STG_COMPANY_PROFILES_SQL,
    "dim_company": DIM_COMPANY_SQL,
    "fct_stock_prices": FCT_STOCK_PRICES_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
    "check_close_positive": CHECK_CLOSE_POSITIVE_SQL,
    "check_volume_positive": CHECK_VOLUME_POSITIVE_SQL,
    "check_return_bounds": CHECK_RETURN_BOUNDS_SQL,
    "close_to_close_returns": CLOSE_TO_CLOSE_RETURNS_SQL,
    "moving_averages": MOVING_AVERAGES_SQL,
    "rolling_volatility": ROLLING_VOLATILITY_SQL,
    "fifty_two_week_range": FIFTY_TWO_WEEK_RANGE_SQL,
    "top_movers": TOP_MOVERS_SQL,
    "volume_leaders": VOLUME_LEADERS_SQL,
    "segment_daily_summary": SEGMENT_DAILY_SUMMARY_SQL,
    "sector_cap_weighted_returns": SECTOR_CAP_WEIGHTED_RETURNS_SQL,
    "tier_distribution": TIER_DISTRIBUTION_SQL,
    "price_source": PRICE_SOURCE_SQL,
    "profile_source": PROFILE_SOURCE_SQL,
    "statement_source": STATEMENT_SOURCE_SQL,
    "point_in_time_prices": POINT_IN_TIME_PRICES_SQL,
    "validate_price_rows": VALIDATE_PRICE_ROWS_SQL,
    "tier_migrations": TIER_MIGRATIONS_SQL,
    "sector_label_conflicts": SECTOR_LABEL_CONFLICTS_SQL,
    "approx_top_tickers_by_rows": APPROX_TOP_TICKERS_BY_ROWS_SQL,
    "latest_statements": LATEST_STATEMENTS_SQL,
    "statement_restatements": STATEMENT_RESTATEMENTS_SQL,
    "revenue_growth": REVENUE_GROWTH_SQL,
    "bar_corrections": BAR_CORRECTIONS_SQL,
    "drawdowns": DRAWDOWNS_SQL,
    "profile_history": PROFILE_HISTORY_SQL,
    "archive_write": ARCHIVE_WRITE_SQL,
    "archive_read": ARCHIVE_READ_SQL,
    "restore_from_archive": RESTORE_FROM_ARCHIVE_SQL,
    "load_statements": LOAD_STATEMENTS_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "fct_stock_prices_incremental": FCT_STOCK_PRICES_INCREMENTAL_SQL,
    "fact_rebuild_drift": FACT_REBUILD_DRIFT_SQL,
    "upsert_profiles": UPSERT_PROFILES_SQL,
    "valuation_ratios_asof": VALUATION_RATIOS_ASOF_SQL,
    "build_marts": BUILD_MARTS_SQL,
    "daily_refresh": DAILY_REFRESH_SQL,
}

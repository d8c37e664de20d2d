"""Spark schemas of the landing tables, raw tables and models."""

from pyspark.sql import types as T

_S, _D, _F, _L, _NTZ = T.StringType(), T.DateType(), T.DoubleType(), T.LongType(), T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_AUDIT = (("_extracted_at", _NTZ), ("_loaded_at", _NTZ), ("_source", _S))
MODEL_AUDIT = (("source_system", _S), ("extracted_at", _NTZ), ("loaded_at", _NTZ))

PRICE_RECORD = _struct(
    ("ticker", _S), ("trade_date", _D), ("open_price", _F), ("high_price", _F),
    ("low_price", _F), ("close_price", _F), ("volume", _L),
)
RAW_STOCK_PRICES = _struct(*[(f.name, f.dataType) for f in PRICE_RECORD.fields], *RAW_AUDIT)

PROFILE_ATTRIBUTES = (
    "company_name", "sector", "exchange", "market_cap", "country", "currency",
    "logo_url", "ipo_date", "weburl",
)
RAW_COMPANY_PROFILES = _struct(
    ("ticker", _S), ("company_name", _S), ("sector", _S), ("exchange", _S), ("market_cap", _F),
    ("country", _S), ("currency", _S), ("logo_url", _S), ("ipo_date", _D), ("weburl", _S),
    *RAW_AUDIT,
)

STATEMENT_RECORD = _struct(
    ("ticker", _S), ("fiscal_date", _D), ("fiscal_year", _S), ("period", _S), ("revenue", _F),
    ("gross_profit", _F), ("operating_income", _F), ("net_income", _F), ("eps", _F), ("ebitda", _F),
)
RAW_FINANCIAL_STATEMENTS = _struct(*[(f.name, f.dataType) for f in STATEMENT_RECORD.fields], *RAW_AUDIT)

STG_STOCK_PRICES = _struct(
    ("ticker", _S), ("trade_date", _D), ("open_price", _F), ("high_price", _F), ("low_price", _F),
    ("close_price", _F), ("volume", _L), ("daily_return_pct", _F), *MODEL_AUDIT,
)
STG_COMPANY_PROFILES = _struct(
    ("ticker", _S), ("company_name", _S), ("sector", _S), ("exchange", _S), ("country", _S),
    ("currency", _S), ("ipo_date", _D), ("market_cap_millions", _F), ("market_cap_tier", _S),
    *MODEL_AUDIT,
)
DIM_COMPANY = STG_COMPANY_PROFILES
FCT_STOCK_PRICES = _struct(
    ("ticker", _S), ("trade_date", _D), ("sector", _S), ("market_cap_tier", _S), ("open_price", _F),
    ("high_price", _F), ("low_price", _F), ("close_price", _F), ("volume", _L),
    ("daily_return_pct", _F), *MODEL_AUDIT,
)

# Archived price records: the raw price columns without the audit columns.
ARCHIVE_PRICE_RECORD = _struct(
    ("trade_date", _D), ("open_price", _F), ("high_price", _F), ("low_price", _F),
    ("close_price", _F), ("volume", _L),
)

# Longest text that the raw tables' columns are declared to hold, in characters.
TEXT_LENGTHS = {
    "stock_prices": {"ticker": 10},
    "company_profiles": {"ticker": 10, "company_name": 200, "sector": 100, "exchange": 50, "country": 50, "currency": 10,
                         "logo_url": 500, "weburl": 500},
    "financial_statements": {"ticker": 10, "fiscal_year": 4, "period": 10},
}

# Labels written into the raw tables' _source column.
PRICE_SOURCE = "price_feed"
PROFILE_SOURCE = "profile_feed"
STATEMENT_SOURCE = "statement_feed"

# Hour of the scheduled daily run; raw rows are stamped with run_date at this time.
RUN_HOUR = 19

# Days of history a first price load requests.
FIRST_LOAD_DAYS = 730


def with_field(schema: T.StructType, name: str, data_type: T.DataType) -> T.StructType:
    """A copy of ``schema`` with one more nullable field (``StructType.add`` would change it in place)."""
    return T.StructType(list(schema.fields) + [T.StructField(name, data_type, True)])

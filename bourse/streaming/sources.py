"""Streaming sources: landed price and profile files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LANDED_PRICE_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("bar_ts", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("landed_at", T.TimestampType()),
])

LANDED_PROFILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("market_capitalization", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("logo", T.StringType()),
    T.StructField("ipo", T.StringType()),
    T.StructField("weburl", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("landed_at", T.TimestampType()),
])


def landed_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet files landed under ``path``.

    Each landed file must hold whole provider files (all rows of a
    ``file_id``), which is how the feed lands them.
    """
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(path)

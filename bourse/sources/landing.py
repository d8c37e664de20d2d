"""The landing zone: provider payload tables and the manifest of landed files.

A landing zone is a folder holding one Parquet dataset per table:

``price_bars``          one row per bar in a landed price file
``profile_payloads``    one row per company-profile fetch
``statement_payloads``  one row per income statement in a fetch
``landed_files``        one row per landed object of any feed
``watchlists``          the sector lists naming the symbols to load

Reads are lazy and column-pruned; filters placed on them reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRICE_DATASET = "stock_prices"
PROFILE_DATASET = "company_profiles"
STATEMENT_DATASET = "financial_statements"

# The nine provider fields of a profile payload; a payload with all of them NULL is empty.
PROFILE_PAYLOAD_FIELDS = (
    "name", "industry", "exchange", "market_capitalization", "country", "currency",
    "logo", "ipo", "weburl",
)


@dataclass(frozen=True)
class Landing:
    """Handle on a landing-zone folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def price_bars(self) -> DataFrame:
        return self.table("price_bars")

    def profile_payloads(self) -> DataFrame:
        return self.table("profile_payloads")

    def statement_payloads(self) -> DataFrame:
        return self.table("statement_payloads")

    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    def watchlists(self) -> DataFrame:
        return self.table("watchlists")

    def file_arrivals(self, dataset: str | None = None) -> DataFrame:
        """``(file_id, landed_at)`` of landed files, optionally of one feed."""
        files = self.landed_files()
        if dataset is not None:
            files = files.where(F.col("dataset") == dataset)
        return files.select("file_id", "landed_at")


def with_arrival(rows: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Attach each row's file ``landed_at`` by ``file_id`` (NULL when the file is not in the manifest).

    The manifest has one row per file, so this never multiplies rows.  It is a
    shuffle join on ``file_id``; adaptive execution splits a file that carries a
    very large share of the rows.
    """
    return rows.join(arrivals, "file_id", "left")


def non_empty_profile(df: DataFrame) -> "F.Column":
    """True for a profile payload with at least one of its nine provider fields set."""
    cond = None
    for name in PROFILE_PAYLOAD_FIELDS:
        c = F.col(name).isNotNull()
        cond = c if cond is None else (cond | c)
    return cond

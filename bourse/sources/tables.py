"""Stored tables under a storage root: create-if-absent, append, overwrite and partition replace.

Tables are Parquet folders at ``<root>/<name>``.  Plain Parquet has no MERGE
or DELETE, so every change is computed as a DataFrame of the new contents and
written here.  A write whose input reads the whole table it replaces is staged
first, and Spark itself keeps rewritten partitions apart until all are written,
so a failed job never leaves a half-deleted table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.session import checked_broadcast


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, in any file system that Spark knows."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder that file calls reach, or None in a store that only Spark's readers know."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    scheme = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme()
    return str(p.toUri().getPath()) if scheme == "file" else None


class TableStore:
    """Parquet tables under one root folder (any Hadoop path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def exists(self, name: str) -> bool:
        return folder_exists(self.spark, self.path(name))

    def _remove_own(self, path: str) -> None:
        """Delete a staging folder this store created in the current run."""
        fs, p = self._fs_path(path)
        if fs.exists(p):
            fs.delete(p, True)

    def ensure(self, name: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
        """Create an empty table of ``schema`` unless one exists."""
        if self.exists(name):
            return
        empty = self.spark.createDataFrame([], schema)
        w = empty.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))

    def read(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        """Read a table; an absent table reads as an empty frame of ``schema`` (a StructType or DDL string)."""
        if not self.exists(name):
            if schema is None:
                raise FileNotFoundError(self.path(name))
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))

    def _stage(self, df: DataFrame, partition_by: Sequence[str]) -> str:
        staged = f"{self.root}/_staging/{uuid.uuid4().hex}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(staged)
        return staged

    def overwrite(self, name: str, df: DataFrame, partition_by: Sequence[str] = (), reads_target: bool = True) -> None:
        """Replace the whole table with ``df``.

        When ``df`` may read the table itself it is written to a staging folder
        first and copied in from there.
        """
        if not reads_target:
            w = df.write.mode("overwrite")
            if partition_by:
                w = w.partitionBy(*partition_by)
            w.parquet(self.path(name))
            return
        staged = self._stage(df, partition_by)
        copy = self.spark.read.schema(df.schema).parquet(staged) if not partition_by else self.spark.read.parquet(staged)
        w = copy.select(*df.columns).write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        self._remove_own(staged)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Rewrite only the partitions present in ``df`` (dynamic partition overwrite).

        ``df`` must hold every surviving row of each partition it touches.  It may read
        the partitions it replaces: they stay in place until all new ones are written.
        """
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )


def replace_months(store: TableStore, name: str, table: DataFrame, updated: DataFrame, since,
                   month_col: str = "trade_month") -> None:
    """Rewrite the months of a month-partitioned table from ``since`` on with ``updated``.

    ``table`` is the stored table (with its month column) and ``updated`` the
    new contents of every month from ``since`` on.
    """
    _replace(store, name, table, updated, F.col(month_col) >= F.lit(f"{since.year:04d}-{since.month:02d}"), month_col)


def patch_rows(store: TableStore, name: str, table: DataFrame, keys: DataFrame, rows: DataFrame,
               month_col: str = "trade_month") -> None:
    """Replace what a month-partitioned table holds for ``keys`` by ``rows``; only their months are rewritten.

    ``keys`` and ``rows`` have the month column, and every row has one of the keys.
    """
    months = {r[0] for r in keys.select(month_col).distinct().collect()}  # bounded by the calendar
    if months:
        touched = F.col(month_col).isin(list(months))
        kept = table.where(touched).join(checked_broadcast(keys), keys.columns, "left_anti")
        updated = kept.unionByName(rows.select(*table.columns))
        if months <= {r[0] for r in rows.select(month_col).distinct().collect()}:  # no month ends up empty
            store.replace_partitions(name, updated, [month_col])
        else:
            _replace(store, name, table, updated, touched, month_col)


def _replace(store: TableStore, name: str, table: DataFrame, updated: DataFrame, touched: Column, month_col: str) -> None:
    """Rewrite the ``touched`` months with ``updated``.

    When a month must end up empty, which a dynamic overwrite cannot do, the whole table
    is rewritten through a staging folder instead.  The month lists are bounded by the calendar.
    """
    old = {r[0] for r in table.where(touched).select(month_col).distinct().collect()}
    new = {r[0] for r in updated.select(month_col).distinct().collect()}
    if old <= new:
        store.replace_partitions(name, updated, [month_col])
        return
    kept = table.where(~touched).select(*updated.columns)
    store.overwrite(name, kept.unionByName(updated), [month_col], reads_target=True)


def with_month(df: DataFrame, date_col: str = "trade_date", name: str = "trade_month") -> DataFrame:
    """Add the ``yyyy-MM`` month of a date: the partition column of price-shaped tables."""
    return df.withColumn(name, F.date_format(date_col, "yyyy-MM"))


def split_by_month(df: DataFrame, month_col: str = "trade_month") -> DataFrame:
    """Gather each month's rows for a partitioned write, a large month over several tasks."""
    return df.hint("rebalance", F.col(month_col))


def rows_since(table: DataFrame, day, date_col: str = "trade_date", month_col: str = "trade_month") -> DataFrame:
    """Rows of a month-partitioned table dated on or after ``day``.

    The bound is stated on the partition column too, so only the months from
    ``day`` on are listed and read; a filter on the date alone reads them all.
    """
    month = f"{day.year:04d}-{day.month:02d}"
    return table.where((F.col(month_col) >= F.lit(month)) & (F.col(date_col) >= F.lit(day)))


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model by name without storing it (a temporary view)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)

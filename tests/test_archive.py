"""The JSON archive: round trips in both layouts, same-day rewrites, exact ticker text."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from bourse.sources.archive import STATEMENT_RECORD, Archive, _dealt

D = dt.date
SCHEMA = ("ticker string, run_date date, trade_date date, open_price double, high_price double, low_price double, "
          "close_price double, volume bigint")


def _records(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


ROWS = [
    (" abc", D(2024, 1, 2), D(2024, 1, 1), 1.0, None, 0.5, 1.2, 10),
    ("ABC1D.B", D(2024, 1, 2), D(2024, 1, 1), None, None, None, None, None),
    ("abc1d ", D(2024, 1, 3), D(2024, 1, 2), 2.0, 3.0, 1.0, 2.5, 5),
    ("abc1d ", D(2024, 1, 3), D(2023, 12, 29), 2.0, 3.0, 1.0, 2.4, 7),
]


@pytest.mark.parametrize("layout", ["lines", "document"])
def test_round_trip_keeps_nulls_and_ticker_text(spark, tmp_path, layout):
    archive = Archive(spark, str(tmp_path / "archive"), layout)
    archive.write_prices(_records(spark, ROWS))
    assert _sorted(archive.read("stock_prices")) == _sorted(_records(spark, ROWS))


@pytest.mark.parametrize("layout", ["lines", "document"])
def test_rewrite_replaces_only_that_object(spark, tmp_path, layout):
    archive = Archive(spark, str(tmp_path / "archive"), layout)
    archive.write_prices(_records(spark, ROWS))
    again = [(" abc", D(2024, 1, 2), D(2024, 1, 1), 9.0, 9.0, 9.0, 9.0, 9)]
    archive.write_prices(_records(spark, again))
    got = _sorted(archive.read("stock_prices"))
    assert got == _sorted(_records(spark, again + ROWS[1:]))


def test_document_layout_is_an_indented_array(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"), "document")
    archive.write_prices(_records(spark, ROWS[:1]))
    files = [p for p in (tmp_path / "archive").rglob("part-*")]
    text = files[0].read_text()
    assert text.lstrip().startswith("[") and "\n  " in text and '"high_price" : null' in text


def test_empty_documents_give_no_rows(spark, tmp_path):
    root = tmp_path / "archive" / "dataset=stock_prices"
    for i, body in enumerate(["[]", "{}", "[ ]"]):
        folder = root / f"ticker=T{i}" / "run_date=2024-01-02"
        folder.mkdir(parents=True)
        (folder / "part-0.json").write_text(body)
    assert Archive(spark, str(tmp_path / "archive"), "document").read("stock_prices").count() == 0


def test_listing_parses_keys(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"), "lines")
    archive.write_prices(_records(spark, ROWS))
    listed = {(r["ticker"], r["run_date"]) for r in archive.list("stock_prices").collect()}
    assert listed == {(" abc", D(2024, 1, 2)), ("ABC1D.B", D(2024, 1, 2)), ("abc1d ", D(2024, 1, 3))}


def test_an_object_is_one_file_and_a_rewritten_one_is_listed_once(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"), "lines")
    archive.write_prices(_records(spark, ROWS))
    made = [p for p in (tmp_path / "archive" / "dataset=stock_prices").rglob("*")]
    assert (sum(p.is_file() for p in made), sum(p.is_dir() for p in made)) == (3, 3)  # three objects of three tickers
    archive.write_prices(_records(spark, ROWS[:1]))
    assert archive.list("stock_prices").count() == 3


def test_one_archive_may_mix_layouts(spark, tmp_path):
    root = tmp_path / "archive" / "dataset=stock_prices"
    record = '"trade_date": "2024-01-01", "close_price": '
    bodies = {
        "A": "[\n  {\n    " + record + "1.0\n  },\n  {\n    " + record + "2.0\n  }\n]",
        "B": "{\n  " + record + "3.0\n}",
        "C": "{" + record + "4.0}\n{" + record + "5.0}\n{" + record + "6.0}\n",
        "D": "{" + record + "7.0}",
    }
    for ticker, body in bodies.items():
        folder = root / f"ticker={ticker}" / "run_date=2024-01-02"
        folder.mkdir(parents=True)
        (folder / "part-0.json").write_text(body)
    got = Archive(spark, str(tmp_path / "archive")).read("stock_prices")
    assert sorted((r.ticker, r.close_price) for r in got.collect()) == [
        ("A", 1.0), ("A", 2.0), ("B", 3.0), ("C", 4.0), ("C", 5.0), ("C", 6.0), ("D", 7.0)]


def test_a_large_month_is_written_by_several_tasks(spark, tmp_path):
    from bourse.sources.tables import split_by_month

    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        df = spark.range(0, 200_000, 1, 8).selectExpr("id", "'2024-01' trade_month", "rand(1) x")
        split_by_month(df).write.partitionBy("trade_month").parquet(str(tmp_path / "t"))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(list((tmp_path / "t").rglob("part-*"))) > 1
    assert spark.read.parquet(str(tmp_path / "t")).count() == 200_000


@pytest.mark.parametrize("layout", ["lines", "document"])
def test_line_separators_inside_records_lose_nothing(spark, tmp_path, layout):
    archive = Archive(spark, str(tmp_path / "archive"), layout)
    rows = [("AAA", D(2024, 1, 2), f"20{n}{mark}") for n, mark in ((21, "\u2028"), (22, "\u0085"), (23, "\n"))]
    made = spark.createDataFrame(rows, "ticker string, run_date date, fiscal_year string")
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in STATEMENT_RECORD.fields if f.name != "fiscal_year"]
    archive.write_statements(made.select("*", *nulls))
    assert sorted(r.fiscal_year for r in archive.read("financial_statements").collect()) == [r[2] for r in rows]


def test_many_objects_are_written_and_read_quickly(spark, tmp_path):
    made = spark.range(6_000).selectExpr(
        "concat('T', id % 40, '/%é') ticker", "date_add(date '2020-01-01', int(id / 40)) run_date", "date '2019-12-31' trade_date",
        "1.0D open_price", "2.0D high_price", "1.0D low_price", "id + 0.5D close_price", "id volume").localCheckpoint()
    started = time.monotonic()
    for layout in ("lines", "document"):
        archive = Archive(spark, str(tmp_path / layout), layout)
        archive.write_prices(made)
        assert archive.read("stock_prices").exceptAll(made).isEmpty()
        assert archive.read("stock_prices").count() == 6_000
    assert time.monotonic() - started < 30


def test_small_objects_are_dealt_over_all_tasks(spark):
    rows = spark.range(400).select(F.col("id").cast("string").alias("ticker"), F.lit(D(2024, 1, 2)).alias("run_date"), F.lit("{}").alias("value"))
    grouped = rows.groupBy("ticker", "run_date").agg(F.max("value").alias("value"))
    tasks = _dealt(grouped).select("ticker", F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    assert len(tasks) >= spark.sparkContext.defaultParallelism

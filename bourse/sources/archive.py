"""The JSON archive of normalised feed records, one object per dataset, ticker and run date.

Objects live under ``<root>/dataset=<feed>/ticker=<symbol>/``: as a file
``part-run_date=<date>.json`` from the first write, and in a folder ``run_date=<date>/``,
which replaces that file, from later ones.  These use dynamic partition overwrite, so
re-archiving a ticker's day replaces that object only; other tickers and days stay.  A
folder for every small object would double the time and disk that it takes.  NULL fields are
written as ``null``.  Two layouts are supported:

``lines``     JSON Lines, one record a line;
``document``  one indented JSON array per object, as a provider archive keeps it.

Reading takes the record schema, so types never depend on inference, and
ticker and run date come from the object's key.

In a mounted folder, tasks create and read the objects with plain file calls: Spark's
own writers start several processes per file there, and its readers list every
object on the driver, both of which take far longer than the data.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.schemas import ARCHIVE_PRICE_RECORD, RAW_COMPANY_PROFILES, RAW_FINANCIAL_STATEMENTS
from bourse.sources.landing import PRICE_DATASET, PROFILE_DATASET, STATEMENT_DATASET
from bourse.sources.tables import folder_exists, mounted_path

KEY_COLUMNS = ("ticker", "run_date")
_KEY_SCHEMA = [T.StructField("ticker", T.StringType(), True), T.StructField("run_date", T.DateType(), True)]

PROFILE_RECORD = T.StructType([f for f in RAW_COMPANY_PROFILES.fields if f.name not in ("ticker", "_extracted_at", "_loaded_at", "_source")])
STATEMENT_RECORD = T.StructType([f for f in RAW_FINANCIAL_STATEMENTS.fields if f.name not in ("ticker", "_extracted_at", "_loaded_at", "_source")])
RECORDS = {PRICE_DATASET: ARCHIVE_PRICE_RECORD, PROFILE_DATASET: PROFILE_RECORD, STATEMENT_DATASET: STATEMENT_RECORD}

READ_CHARS = 4_000_000
_JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def _tasks(df: DataFrame) -> int:
    """Tasks that write or read an archive: the session's shuffle partitions, kept as set.

    Every object is its own file, so the work is bound by the number of files and not
    by the bytes from which adaptive execution would take its number of tasks.
    """
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return max(int(conf or 1), df.sparkSession.sparkContext.defaultParallelism)


def _dealt(rows: DataFrame) -> DataFrame:
    """Rows spread over all tasks, those of a ticker's year together, so that tasks seldom meet in a folder.

    They go by a hash.  Rows that are grouped by the key itself count as dealt by
    it, so Spark would leave them in the few tasks that their bytes ask for.
    """
    return rows.repartition(_tasks(rows), F.xxhash64("ticker", F.year("run_date")))


@lru_cache(maxsize=65_536)
def _key_folder(name: str, value: str | None) -> str:
    """The folder of one key value, spelt as in any partitioned table."""
    text = re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value or "")
    return f"{name}={text or '__HIVE_DEFAULT_PARTITION__'}"


def _object_writer(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that writes rows of ticker, run date and text, sorted by key, as one file per key below ``folder``.

    A file appears under its name only when whole, so a repeated task leaves the same objects.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        written, own = 0, f".{uuid.uuid4().hex}"
        for ticker, objects in groupby(rows, itemgetter(0)):
            place = f"{folder}/{_key_folder('ticker', ticker)}"
            os.makedirs(place, exist_ok=True)
            for run_date, texts in groupby(objects, itemgetter(1)):
                with open(f"{place}/{own}", "wb") as out:
                    out.write("".join(f"{text}\n" for _, _, text in texts).encode())
                os.replace(f"{place}/{own}", f"{place}/part-{_key_folder('run_date', run_date)}.json")
                written += 1
        yield pa.record_batch([pa.array([written])], ["objects"])

    return run


def write_archive(records: DataFrame, path: str, fields: Sequence[str], layout: str = "lines") -> None:
    """Write records (with ``ticker`` and ``run_date``) as one JSON object per ticker and run date.

    A new archive appears under its path when all its objects are written; in an
    existing one only the objects at hand are replaced.
    """
    rows = records.select(*KEY_COLUMNS, *fields)
    if layout == "lines":
        texts = rows.select(*KEY_COLUMNS, F.to_json(F.struct(*fields), _JSON_OPTIONS).alias("value"))
    elif layout == "document":
        # An object is one landed payload, so its array is bounded by the
        # provider's response size (at most a first load's history).
        texts = rows.groupBy(*KEY_COLUMNS).agg(
            F.to_json(F.array_sort(F.collect_list(F.struct(*fields))), {**_JSON_OPTIONS, "pretty": "true"}).alias("value")
        )
    else:
        raise ValueError("layout must be 'lines' or 'document'")
    spark = records.sparkSession
    texts = _dealt(texts).sortWithinPartitions(*KEY_COLUMNS, "value")
    new, folder = not folder_exists(spark, path), mounted_path(spark, path)
    if new and folder:
        unfinished = f"{os.path.dirname(folder)}/_unfinished-{uuid.uuid4().hex}"
        os.makedirs(unfinished)
        keyed = texts.select("ticker", F.col("run_date").cast("string"), "value")
        keyed.mapInArrow(_object_writer(unfinished), "objects long").agg(F.sum("objects")).collect()
        os.rename(unfinished, folder)
        return
    writer = texts.write.format("text")
    if not new:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*KEY_COLUMNS).save(path)


def _key_value(folder: str) -> str | None:
    """The key value that a folder's name stands for."""
    text = re.sub("%([0-9A-Fa-f]{2})", lambda m: chr(int(m[1], 16)), folder.partition("=")[2])
    return None if text == "__HIVE_DEFAULT_PARTITION__" else text


def _object_reader(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that reads every object of the ticker folders named in its rows, some megabytes of text at a time."""

    def visible(place: str) -> list[str]:
        return sorted(name for name in os.listdir(place) if name[0] not in "._")

    def objects(ticker: str) -> Iterator[tuple[str, str]]:
        names = visible(f"{folder}/{ticker}")
        rewritten = {name for name in names if not name.startswith("part-")}
        for name in names:
            run_date = name.removeprefix("part-").removesuffix(".json")
            if name in rewritten:
                yield from ((run_date, f"{folder}/{ticker}/{name}/{part}") for part in visible(f"{folder}/{ticker}/{name}"))
            elif run_date not in rewritten:
                yield run_date, f"{folder}/{ticker}/{name}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: tuple[list, ...] = ([], [], [])
        size = 0
        for ticker in (name for batch in batches for name in batch.column(0).to_pylist()):
            for run_date, path in objects(ticker):
                with open(path, "rb") as file:
                    text = file.read().decode(errors="replace")
                for column, value in zip(columns, (_key_value(ticker), _key_value(run_date), text), strict=True):
                    column.append(value)
                size += len(text)
                if size > READ_CHARS:
                    yield pa.record_batch([pa.array(c, pa.string()) for c in columns], [*KEY_COLUMNS, "value"])
                    columns, size = ([], [], []), 0
        yield pa.record_batch([pa.array(c, pa.string()) for c in columns], [*KEY_COLUMNS, "value"])

    return run


def _object_texts(spark: SparkSession, path: str) -> DataFrame:
    """Every archived object as one row: ``ticker``, ``run_date`` and its whole text as ``value``."""
    folder = mounted_path(spark, path)
    if folder is None:
        schema = T.StructType([T.StructField("value", T.StringType(), True), *_KEY_SCHEMA])
        return spark.read.schema(schema).text(path, wholetext=True).select(*KEY_COLUMNS, "value")
    tickers = spark.createDataFrame([(name,) for name in sorted(os.listdir(folder)) if name.startswith("ticker=")], "folder string")
    texts = tickers.repartition(_tasks(tickers)).mapInArrow(_object_reader(folder), "ticker string, run_date string, value string")
    return texts.withColumn("run_date", F.col("run_date").cast("date"))


def read_archive(spark: SparkSession, path: str, record: T.StructType) -> DataFrame:
    """Read archived objects back into typed rows with ``ticker`` and ``run_date`` from their keys.

    Each object shows its own layout: an indented array, one indented object, or
    JSON Lines (whose first line is a whole object), so one archive may mix them.
    An empty array gives no rows, and an empty object (``{}``) is dropped too.
    """
    objects = _object_texts(spark, path)
    lines = F.split(F.trim(F.regexp_replace("value", r"^\s+", "")), r"\r?\n")
    by_line = F.element_at(lines, 1).rlike(r"(?s)^\{.*\}\s*$")  # other line separators may stand inside a record
    texts = objects.select(*KEY_COLUMNS, F.explode(F.when(by_line, lines).otherwise(F.array("value"))).alias("json"))
    records = texts.select(*KEY_COLUMNS, F.explode(F.from_json("json", T.ArrayType(record), _JSON_OPTIONS)).alias("r"))
    rows = records.select(*KEY_COLUMNS, "r.*")
    any_field = reduce(lambda a, b: a | b, [F.col(f.name).isNotNull() for f in record.fields])
    return rows.where(any_field)


class Archive:
    """An archive root holding one folder per feed."""

    def __init__(self, spark: SparkSession, root: str, layout: str = "lines"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout

    def dataset_path(self, dataset: str) -> str:
        return f"{self.root}/dataset={dataset}"

    def write(self, dataset: str, records: DataFrame) -> None:
        write_archive(records, self.dataset_path(dataset), [f.name for f in RECORDS[dataset].fields], self.layout)

    def read(self, dataset: str) -> DataFrame:
        return read_archive(self.spark, self.dataset_path(dataset), RECORDS[dataset])

    def write_prices(self, batch: DataFrame) -> None:
        """Archive price records (normalised, no audit columns), exact repeats once."""
        fields = [f.name for f in ARCHIVE_PRICE_RECORD.fields]
        self.write(PRICE_DATASET, batch.select(*KEY_COLUMNS, *fields).dropDuplicates())

    def write_profiles(self, batch: DataFrame) -> None:
        self.write(PROFILE_DATASET, batch)

    def write_statements(self, batch: DataFrame) -> None:
        stamped = batch if "run_date" in batch.columns else batch.withColumn("run_date", F.to_date("_loaded_at"))
        self.write(STATEMENT_DATASET, stamped)

    def list(self, prefix: str = "") -> DataFrame:
        """Archived object files (path, size, modification time) below a feed prefix, without reading them."""
        path = self.root if not prefix else f"{self.root}/dataset={prefix.strip('/')}"
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "part-*")
            .load(path)
            .select("path", "length", "modificationTime")
        )
        pattern = r"dataset=([^/]*)/ticker=([^/]*)/(?:part-)?run_date=(\d{4}-\d{2}-\d{2})[/.]"
        listed = files.select(
            F.regexp_extract("path", pattern, 1).alias("dataset"),
            F.regexp_extract("path", pattern, 2).alias("ticker"),
            F.try_to_date(F.regexp_extract("path", pattern, 3), "yyyy-MM-dd").alias("run_date"),
            "path", "length", "modificationTime", F.col("path").contains("/part-run_date=").alias("first"),
        )
        rewritten = listed.where(~F.col("first")).select("dataset", *KEY_COLUMNS, F.lit(True).alias("first")).distinct()
        return listed.join(rewritten, ["dataset", *KEY_COLUMNS, "first"], "left_anti").select(
            "dataset", *KEY_COLUMNS, "path", "length", "modificationTime")

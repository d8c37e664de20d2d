"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.session import shared_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    Later steps start from the written rows, so a lost executor costs a
    re-read and not a re-run of everything before.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sampled_texts(df: DataFrame, column: str, n: int) -> list[str]:
    """The ``n`` distinct texts with the smallest hashes, sorted.

    Only hashes are ordered, so the driver receives no more texts than asked for.
    """
    hashed = df.select(F.xxhash64(column).alias("hash"), F.col(column).alias("text")).where("text is not null")
    drawn = hashed.select("hash").distinct().orderBy("hash").limit(n)
    rows = hashed.join(F.broadcast(drawn), "hash").groupBy("hash").agg(F.min("text").alias("text"))
    return sorted(r.text for r in rows.collect())

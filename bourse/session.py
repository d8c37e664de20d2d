"""Session helpers: building a session, shared work folders and checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows above which a "small" side (ticker universe, company dimension, a
# per-run-date mark table) is no longer broadcast but joined with a shuffle.
BROADCAST_ROW_LIMIT = 2_000_000
# Rows that one task sorts at a time, where a job sets its number of tasks by its input.
TASK_ROWS = 250_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "bourse") -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs may write to: the session's checkpoint directory.

    On a cluster this must be set (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``) to a folder every executor can reach.
    Only a local-mode session without one gets a fresh private folder, which
    is then also registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors before running jobs that write"
        )
    folder = tempfile.mkdtemp(prefix="bourse-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one job's tables."""
    root = shared_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def tasks_for(df: DataFrame) -> int:
    """Tasks over which to deal the rows of a stored table, so that a task's share stays the same as the table grows."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // TASK_ROWS))


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it is proven small: a row count below ``limit``.

    The count runs one cheap job over the (small) side.  Above the limit the
    frame is returned unchanged and the join falls back to a shuffle join,
    which adaptive execution may still convert at run time.  A frame already
    proven small (see ``proven_small``) is broadcast without counting again.
    """
    if getattr(df, "_bourse_rows", None) is not None:
        return F.broadcast(df) if df._bourse_rows <= limit else df
    n = df.count()
    return proven_small(df, n) if n <= limit else df


def proven_small(df: DataFrame, rows: int) -> DataFrame:
    """Mark ``df`` as holding at most ``rows`` rows, so joins may broadcast it without a count.

    Use it only where the bound is proven: by a count, or because the rows are
    keyed by something bounded (one row per run date, per universe ticker).
    """
    out = F.broadcast(df) if rows <= BROADCAST_ROW_LIMIT else df
    out._bourse_rows = rows
    return out


def rows_bound(df: DataFrame) -> int | None:
    """The proven row bound of a frame marked by ``proven_small``, if any."""
    return getattr(df, "_bourse_rows", None)

"""Session-level helpers: checkpoint folder, run folders and bounded driver reads."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``.
    Only a local-mode session without either gets a fresh temporary folder; a
    cluster session without a shared folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pointscore-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    base = spark.conf.get("pointscore.output.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a table that must be small, failing instead of flooding the driver."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what}: more than {max_rows} rows; refusing to collect")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint only when the table is proven to hold at most max_rows rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def reliable_checkpoint(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise a frame into the shared checkpoint folder, cutting its lineage."""
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def stored_rows(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write a frame of many rows to the shared checkpoint folder as Parquet and read it from there.

    Like ``reliable_checkpoint`` it cuts the lineage, but later passes read only the columns that they need.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """For writing rows of many columns: keeps the code that Spark generates for them in methods that the JVM compiles.

    HotSpot only interprets methods over 8000 bytes of bytecode, which one method for a whole stage soon has with
    some expressions for each of 50 columns. Beyond the limit set here Spark generates smaller methods instead.
    """
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, str(min(int(before), 8000)))
    try:
        yield
    finally:
        spark.conf.set(limit, before)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def tasks_for(spark: SparkSession, rows: int, rows_per_task: int = 1_000_000) -> int:
    """Tasks for a step that holds its rows in memory: one for each shuffle partition, more if the rows are many."""
    return max(shuffle_partitions(spark), -(-rows // rows_per_task))


def _size_mb(text: str) -> float:
    """A JVM memory setting such as '16g' or '512m' in megabytes."""
    text = text.strip().lower()
    units = {"k": 1 / 1024, "m": 1.0, "g": 1024.0, "t": 1024.0 * 1024.0}
    if text and text[-1] == "b":
        text = text[:-1]
    if text and text[-1] in units:
        return float(text[:-1]) * units[text[-1]]
    return float(text) / (1024.0 * 1024.0)


def task_memory_budget_mb(spark: SparkSession, share: float = 0.5, lo: int = 256, hi: int = 2048) -> int:
    """A per-task working-memory budget: ``share`` of an executor's heap per core, clamped.

    In local mode the driver's heap is shared by all cores; on a cluster each
    executor's heap by its cores. Used for per-task buffers that Spark's memory
    manager does not track, such as tree-node statistics.
    """
    conf = spark.sparkContext.getConf()
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        heap, cores = conf.get("spark.driver.memory", "1g"), sc.defaultParallelism
    else:
        heap, cores = conf.get("spark.executor.memory", "1g"), int(conf.get("spark.executor.cores", "1"))
    per_core = _size_mb(heap) / max(1, cores)
    return int(min(hi, max(lo, per_core * share)))

"""A persistent, versioned table of current isolates, merged from feed messages.

The state lies in buckets by a hash of isolate_id. Each merge reads the buckets that
its messages touch, reduces them together with the messages (see ``feed.reduce_state``)
and writes them to a new folder; a small file per version names the folder of every
bucket, so untouched ones stay where they are. That file appears whole and only if the version is
new, so of two merges at once one fails and neither hides the other. A merge that
dies before its commit leaves an unreferenced folder that readers ignore.
Deletions stay as tombstones so that a replayed older upsert cannot bring a record back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscore import preset
from pointscore.operators.feed import batch_state, message_state, pack_results, reduce_state, unpack_results
from pointscore.session import shuffle_partitions, wide_rows


def _log_path(target: str) -> str:
    return f"{target.rstrip('/')}/_commits"


def latest_version(spark: SparkSession, target: str) -> tuple[int, str | None]:
    """(version, first folder that it names) of the newest commit; (0, None) for a new target."""
    log = spark._jvm.org.apache.hadoop.fs.Path(_log_path(target))
    files = log.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(log):
        return 0, None
    names = [status.getPath().getName() for status in files.listStatus(log)]
    version = max((int(name) for name in names if name.isdigit()), default=0)
    if not version:
        return 0, None
    folder = spark.read.text(f"{_log_path(target)}/{version:06d}").collect()[0][0]
    return version, f"{target.rstrip('/')}/{folder}"


def committed_folders(spark: SparkSession, target: str) -> list[str]:
    """The folders of all commits, for tables that grow by one folder with each."""
    if latest_version(spark, target)[0] == 0:
        return []
    return [f"{target.rstrip('/')}/{row[0]}" for row in spark.read.text(_log_path(target)).collect()]


def commit_version(spark: SparkSession, target: str, version: int, folder: str) -> None:
    """Name ``folder`` (or several, one a line) as the state of ``version``; fails if another merge has committed that version."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    draft = hadoop.Path(f"{_log_path(target)}/.draft-{uuid.uuid4().hex}")
    out = draft.getFileSystem(conf).create(draft, False)
    out.write(bytearray(folder.encode()))
    out.close()
    final = hadoop.Path(f"{_log_path(target)}/{version:06d}")
    whole = final.getFileSystem(conf).makeQualified(final)
    keep_existing = spark._sc._gateway.new_array(hadoop.Options.Rename, 0)
    hadoop.FileContext.getFileContext(whole.toUri(), conf).rename(draft, whole, keep_existing)


def read_target(spark: SparkSession, target: str) -> DataFrame | None:
    folders = [f for f in current_folders(spark, target) if f]
    return spark.read.parquet(*folders) if folders else None


def current_folders(spark: SparkSession, target: str) -> list[str | None]:
    """The folders of the newest state: an empty table with its columns, then one per bucket, None for an empty one."""
    version, _ = latest_version(spark, target)
    if not version:
        return []
    lines = spark.read.text(f"{_log_path(target)}/{version:06d}", wholetext=True).collect()[0][0].split("\n")
    return [f"{target.rstrip('/')}/{line}" if line else None for line in lines]


def merge_into_target(spark: SparkSession, target: str, feed: DataFrame,
                      isolates: DataFrame | None = None, buckets: int | None = None) -> int:
    """Merge feed messages (and, on first use, the batch extract) into the target.

    Only buckets with isolates that the messages mention are read and written again. ``buckets``
    counts for a new target; by default it has one for each shuffle partition, so that a task of
    the merge writes one file. Returns the new version number. Re-applying messages that were
    already merged leaves the state unchanged.
    """
    version, folders = latest_version(spark, target)[0], current_folders(spark, target)
    buckets = len(folders) - 1 if folders else buckets or shuffle_partitions(spark)
    bucket = F.pmod(F.hash("isolate_id"), F.lit(buckets)).alias("bucket")
    parts = message_state(feed)
    if isolates is not None:
        parts = batch_state(isolates).unionByName(parts)
    if folders:
        mentioned = sorted(row[0] for row in parts.select(bucket).distinct().collect())
        kept = [f for f in (folders[0], *(folders[b + 1] for b in mentioned)) if f]
        parts = spark.read.parquet(*kept).unionByName(parts)
    new_version = version + 1
    name = f"state-{new_version:06d}-{uuid.uuid4().hex}"
    state = f"{target.rstrip('/')}/{name}"
    if not folders:
        parts.limit(0).write.parquet(f"{state}/columns")
    results = [c for c, kind in parts.dtypes if kind == "string" and c not in (*preset.METADATA_COLUMNS, "source")]
    # put in order of the buckets while test results are still packed, so that no wide rows are sorted
    merged = reduce_state(pack_results(parts, results) if results else parts).withColumn("bucket", bucket).sortWithinPartitions("bucket")
    merged = (unpack_results(merged, results) if results else merged).select(*[f"`{c}`" for c in parts.columns], "bucket")
    with wide_rows(spark):
        merged.write.partitionBy("bucket").parquet(f"{state}/buckets")
    lines = [f.removeprefix(f"{target.rstrip('/')}/") if f else "" for f in folders] or [f"{name}/columns", *[""] * buckets]
    for written in _written_buckets(spark, f"{state}/buckets"):
        lines[written + 1] = f"{name}/buckets/bucket={written}"
    commit_version(spark, target, new_version, "\n".join(lines))
    return new_version


def _written_buckets(spark: SparkSession, folder: str) -> list[int]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    names = [status.getPath().getName() for status in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]
    return [int(name.removeprefix("bucket=")) for name in names if name.startswith("bucket=")]

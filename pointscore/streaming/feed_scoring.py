"""Score feed messages as they arrive, once per message, across restarts.

The stream keeps upsert messages, drops redelivered copies by feed_id with
streaming deduplication (state in the checkpoint), scores each record with a
fixed card and appends to a Parquet folder through the file sink, whose commit
log makes the output exactly-once: a restarted query resumes from its
checkpoint without losing or repeating rows. No watermark is used, because a
message must never be dropped for lateness; the deduplication state therefore
holds every feed_id seen, in RocksDB on the executors' disks rather than in their heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pointscore.operators.feed import UPSERT
from pointscore.operators.scorecard import Scorecard, score_with_card
from pointscore.sources.tables import read_feed_stream

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
OUTPUT_COLUMNS = ("feed_id", "isolate_id", "received_at", "raw_score", "risk_score", "risk_tier")


def scored_messages(messages: DataFrame, card: Scorecard) -> DataFrame:
    """Upsert messages, one per feed_id, with raw score, shifted score and tier."""
    upserts = messages.where(F.col("op") == F.lit(UPSERT)).dropDuplicates(["feed_id"])
    return score_with_card(upserts, card).select(*OUTPUT_COLUMNS)


def start_feed_scoring(spark: SparkSession, feed_path: str, card: Scorecard, output_path: str,
                       checkpoint_path: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start the scoring stream into ``output_path`` (Parquet, append)."""
    stream = read_feed_stream(spark, feed_path, max_files_per_trigger)
    writer = (
        scored_messages(stream, card).writeStream.format("parquet")
        .option("path", output_path).option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    spark.conf.set(provider, ROCKSDB)
    try:
        return writer.start()  # the query keeps the settings that it starts with
    finally:
        spark.conf.set(provider, before) if before else spark.conf.unset(provider)


def run_feed_scoring(spark: SparkSession, feed_path: str, card: Scorecard, output_path: str,
                     checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available, stop, and return the output table."""
    query = start_feed_scoring(spark, feed_path, card, output_path, checkpoint_path, True, max_files_per_trigger)
    query.awaitTermination()
    return spark.read.parquet(output_path)

"""Reports that follow the feed: daily screening tables and outbreak alerts.

The stream hands every new file of messages to a history once (see ``operators.history``). If it stops
between taking in a delivery and noting its progress, it takes that delivery in again, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from pointscore.operators.history import add_delivery, begin_history, read_changes
from pointscore.sources.tables import read_feed_stream


def follow_feed(spark: SparkSession, folder: str, isolates: DataFrame, feed_path: str, prepare: Callable[[DataFrame], DataFrame],
                values: Sequence[str], at: Column, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all messages not yet seen, then return every change of the history in ``folder``.

    ``prepare`` adds the columns ``values`` to the extract and to messages alike.
    """
    begin_history(spark, f"{folder}/history", prepare(isolates), values, at)

    def take_in(messages: DataFrame, _: int) -> None:
        add_delivery(messages.sparkSession, f"{folder}/history", prepare(messages), values, at)

    stream = read_feed_stream(spark, feed_path, max_files_per_trigger).writeStream.foreachBatch(take_in)
    stream.option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start().awaitTermination()
    return read_changes(spark, f"{folder}/history")

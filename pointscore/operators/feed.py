"""Current isolate records from the batch extract and the message feed.

The winning version of every isolate is chosen by ONE aggregate,
the greatest (received_at, feed_id, record) of each isolate_id. The aggregate
combines partially on the map side, so an isolate with a huge number of
messages or copies never lands whole in one task, and the result is the same
for any message order, batching or replay (max is associative and idempotent).
Batch records carry a NULL ordering key, so any feed message beats them.

Whole records are shuffled with their test results as one short text (``pack_results``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscore import preset

MESSAGE_COLUMNS = ("feed_id", "isolate_id", "op", "received_at")
DELETE = "delete"
UPSERT = "upsert"


def record_columns(df: DataFrame) -> list[str]:
    """Record columns of a feed or extract: everything but the message columns."""
    return [c for c in df.columns if c not in MESSAGE_COLUMNS]


def batch_state(isolates: DataFrame) -> DataFrame:
    """The extract in state layout: source 'batch', no feed id, not deleted."""
    rec = record_columns(isolates)
    return isolates.select(
        "isolate_id", F.lit("batch").alias("source"), F.lit(None).cast("bigint").alias("last_feed_id"),
        F.lit(None).cast("timestamp").alias("received_at"), F.lit(False).alias("deleted"),
        *[F.col(f"`{c}`") for c in rec],
    )


def message_state(feed: DataFrame) -> DataFrame:
    """Feed messages in state layout; messages without an op are ignored."""
    rec = record_columns(feed)
    return feed.where(F.col("op").isNotNull()).select(
        "isolate_id", F.lit("feed").alias("source"), F.col("feed_id").alias("last_feed_id"),
        F.col("received_at"), (F.col("op") == F.lit(DELETE)).alias("deleted"),
        *[F.col(f"`{c}`") for c in rec],
    )


def pack_results(df: DataFrame, results: Sequence[str]) -> DataFrame:
    """The named text columns as ``letters``, one for each column: a valid result, '-' for NULL or '?' for a text in ``others``."""
    letters, others = [], []
    for place, name in enumerate(results):
        cell = F.col(f"`{name}`")
        valid = cell.isin(*preset.VALID_RESULTS)
        letters.append(F.when(cell.isNull(), "-").when(valid, cell).otherwise("?"))
        others.append(F.when(~valid, F.struct(F.lit(place).alias("place"), cell.alias("text"))))
    rest = [F.col(f"`{c}`") for c in df.columns if c not in set(results)]
    text = F.concat(*letters)
    return df.select(*rest, text.alias("letters"), F.when(F.contains(text, F.lit("?")), F.array_compact(F.array(*others))).alias("others"))


def unpack_results(df: DataFrame, results: Sequence[str]) -> DataFrame:
    """The columns that ``pack_results`` packed, every text as it was."""
    letters = F.split("letters", F.lit(""))  # once for a row; a substring would be looked for from its start for each column

    def cell(place: int):
        letter = letters[place]
        other = F.filter("others", lambda o: o["place"] == place)[0]["text"]
        return F.when(letter == "?", other).when(letter != "-", letter)

    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in ("letters", "others")], *[cell(i).alias(c) for i, c in enumerate(results)])


def reduce_state(state: DataFrame) -> DataFrame:
    """Keep, per isolate_id, the version with the greatest (received_at, feed id)."""
    order = ["received_at", "last_feed_id"]
    rest = [c for c in state.columns if c not in ("isolate_id", *order)]
    win = F.max(F.struct(*order, *[F.col(f"`{c}`") for c in rest]))
    return state.groupBy("isolate_id").agg(win.alias("_v")).select("isolate_id", *[F.col(f"_v.`{c}`") for c in state.columns if c != "isolate_id"])


def current_state(isolates: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Merged state of batch records and feed messages, deletions kept as tombstones."""
    parts = message_state(feed)
    if isolates is not None:
        parts = batch_state(isolates).unionByName(parts)
    return reduce_state(parts)


def live(state: DataFrame) -> DataFrame:
    return state.where(~F.col("deleted"))


def feed_current_records(feed: DataFrame) -> DataFrame:
    """Current version of every isolate the feed mentions; withdrawn isolates dropped."""
    record = ("date", "patient", "age", "gender", "ward", "mo")
    state = live(current_state(None, feed.select(*MESSAGE_COLUMNS, *record)))
    return state.select("isolate_id", F.col("last_feed_id").alias("feed_id"), "received_at", *record)


def current_isolates(isolates: DataFrame, feed: DataFrame) -> DataFrame:
    """Current isolate records (record layout plus source and last_feed_id)."""
    return live(current_state(isolates, feed)).drop("deleted", "received_at")

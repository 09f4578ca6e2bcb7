"""Counts of current isolates through time, kept up to date from deliveries of feed messages.

A history folder keeps two things per delivery: narrow versions of its isolates (the columns that are
counted, not the test results) and changes of counts. A change says at what time how many current
isolates gained or lost some values. Adding up all changes until a time gives the counts that held then.

A delivery is joined with the kept versions of the isolates that it mentions, and only the difference
that it makes to their changes is written. So a replaced or withdrawn record leaves the counts again, a
late delivery also corrects earlier times, and a delivery that is taken in twice changes nothing. The
second and later deliveries never read the messages or test results of earlier ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointscore import preset
from pointscore.operators import screening
from pointscore.operators.feed import batch_state, message_state
from pointscore.operators.target import commit_version, committed_folders, latest_version
from pointscore.session import reliable_checkpoint


def utc_day(time: str = "received_at") -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def begin_history(spark: SparkSession, folder: str, isolates: DataFrame, values: Sequence[str], at: Column) -> None:
    """Start a history with the extract, whose isolates are current before any message; does nothing if it exists."""
    if latest_version(spark, folder)[0] == 0:
        _take_in(spark, folder, batch_state(isolates.select("isolate_id", *values)), None, values, at)


def add_delivery(spark: SparkSession, folder: str, messages: DataFrame, values: Sequence[str], at: Column) -> None:
    """Take in feed messages in any order; ``at`` is the time that their changes are counted under, such as their day."""
    times = messages.select(at.alias("at")).distinct()
    _take_in(spark, folder, message_state(messages.select("feed_id", "isolate_id", "op", "received_at", *values)), times, values, at)


def _take_in(spark: SparkSession, folder: str, state: DataFrame, times: DataFrame | None, values: Sequence[str], at: Column) -> None:
    new = reliable_checkpoint(spark, _last_of_each_time(state.select("isolate_id", at.alias("at"), "received_at", "last_feed_id", "deleted", *values)))
    version, parts = latest_version(spark, folder)[0], committed_folders(spark, folder)
    changes = count_changes(new, values)
    if parts:
        kept = spark.read.parquet(*(f"{p}/versions" for p in parts)).join(new.select("isolate_id").distinct(), "isolate_id", "left_semi")
        kept = reliable_checkpoint(spark, _last_of_each_time(kept))
        before = count_changes(kept, values).withColumn("n", -F.col("n"))
        changes = count_changes(_last_of_each_time(kept.unionByName(new)), values).unionByName(before)
        changes = changes.groupBy("at", *values).agg(F.sum("n").alias("n")).where("n <> 0")
    if times is not None:  # a time without any change still appears, with a count of nothing
        changes = changes.unionByName(times.withColumn("n", F.lit(0).cast("long")), allowMissingColumns=True)
    part = f"delivery-{version + 1:06d}-{uuid.uuid4().hex}"
    new.write.parquet(f"{folder.rstrip('/')}/{part}/versions")
    changes.write.parquet(f"{folder.rstrip('/')}/{part}/changes")
    commit_version(spark, folder, version + 1, part)


def _last_of_each_time(versions: DataFrame) -> DataFrame:
    """The version of each isolate that holds at the end of each time; copies of a message count once."""
    rest = [c for c in versions.columns if c not in ("isolate_id", "at", "received_at", "last_feed_id")]
    last = F.max(F.struct("received_at", "last_feed_id", *rest)).alias("last")
    return versions.groupBy("isolate_id", "at").agg(last).select("isolate_id", "at", "last.*")


def count_changes(versions: DataFrame, values: Sequence[str]) -> DataFrame:
    """at, the values and n: how many more isolates have these values from that time on (fewer if negative)."""
    held = F.when(~F.col("deleted"), F.struct(*values))
    before = F.lag(held).over(Window.partitionBy("isolate_id").orderBy(F.col("at").asc_nulls_first()))
    steps = versions.select("at", held.alias("now"), before.alias("before")).where(~F.col("now").eqNullSafe(F.col("before")))
    one = F.lit(1).cast("long")
    both = F.inline(F.array(F.struct(F.col("now").alias("held"), one.alias("step")), F.struct(F.col("before").alias("held"), (-one).alias("step"))))
    return steps.select("at", both).where("held is not null").select("at", "held.*", "step").groupBy("at", *values).agg(
        F.sum("step").alias("n")).where("n <> 0")


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """All changes of a history; those of one time and value may stand in several rows."""
    return spark.read.parquet(*(f"{p}/changes" for p in committed_folders(spark, folder)))


def daily_screening(changes: DataFrame) -> DataFrame:
    """The screening table at the end of each day with a delivery.

    ``changes`` needs the screened columns and MDR. Days are few, so their totals are added up in one task.
    """
    totals = screening.level_totals(changes, copies="n", by=["at"])
    until = Window.orderBy(F.col("at").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    running = totals.select("at", *(F.sum(c).over(until).alias(c) for c in totals.columns if c != "at")).where("at is not null")
    return screening.risk_factor_report(screening.cells_from_totals(running, by=["at"]), by=["at"]).withColumnRenamed("at", "day")


def alert_history(changes: DataFrame, min_cases: int = preset.ALERT_MIN_CASES, limit: float = preset.ALERT_LIMIT) -> DataFrame:
    """Months whose resistant isolates were an alert at some time: since when, and whether they still are.

    ``changes`` needs ward, mo and month (of the sample) of resistant isolates. The rules are those of
    ``surveillance.resistance_alerts``. ``raised_at`` is NULL where the alert stood before any message.
    """
    known = changes.where("ward is not null and mo is not null and month is not null")
    ahead = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(12)), lambda k: F.add_months("month", k))).alias("ahead", "month")
    steps = known.select("at", "ward", "mo", "n", ahead).where(F.year("month") > F.lit(preset.FIRST_YEAR)).groupBy("ward", "mo", "month", "at").agg(
        F.sum(F.when(F.col("ahead") == 0, F.col("n")).otherwise(0)).alias("own"), F.sum(F.when(F.col("ahead") > 0, F.col("n")).otherwise(0)).alias("past"))
    until = Window.partitionBy("ward", "mo", "month").orderBy(F.col("at").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    held = steps.select("ward", "mo", "month", "at", F.sum("own").over(until).alias("n_mdr"), (F.sum("past").over(until) / F.lit(12.0)).alias("expected"))
    alert = (F.col("n_mdr") >= F.lit(min_cases)) & (F.col("n_mdr") > F.col("expected") + F.lit(float(limit)) * F.sqrt("expected"))
    found = held.withColumn("alert", alert).groupBy("ward", "mo", "month").agg(
        F.bool_or("alert").alias("ever"), F.bool_or(F.col("alert") & F.col("at").isNull()).alias("from_start"),
        F.min(F.when(F.col("alert"), F.col("at"))).alias("first"), F.max(F.struct("at", "alert", "n_mdr", "expected")).alias("last"))
    return found.where("ever").select("ward", "mo", "month", F.when(~F.col("from_start"), F.col("first")).alias("raised_at"),
                                      F.col("last.alert").alias("standing"), "last.n_mdr", "last.expected")

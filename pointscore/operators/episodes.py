"""What came before an isolate, and which isolates belong together in time.

Isolates are first counted per day, so that a patient or ward with very many of them is a row per day of
the calendar when its days are put in order. No pairs of isolates are made.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointscore import preset
from pointscore.operators.surveillance import known_date


def prior_resistance(labelled: DataFrame, days: int = preset.PRIOR_DAYS) -> DataFrame:
    """Per isolate the patient's latest isolate of an earlier day, at most ``days`` before: id, distance, MDR.

    Of several isolates of that day the greatest isolate_id counts. Isolates without one have nulls,
    and so have those without a patient or date. Copies of an isolate are one.
    """
    isolates = labelled.select("isolate_id", "patient", "date", "MDR").distinct()
    latest = isolates.where("patient is not null and date is not null").groupBy("patient", "date").agg(
        F.max(F.struct("isolate_id", "MDR")).alias("latest"))
    before = Window.partitionBy("patient").orderBy("date")
    prior = latest.select("patient", "date", F.lag("latest").over(before).alias("prior"), F.datediff("date", F.lag("date").over(before)).alias("days_since"))
    return isolates.join(prior.where(F.col("days_since") <= days), ["patient", "date"], "left").select(
        "isolate_id", F.col("prior.isolate_id").alias("prior_isolate_id"), "days_since", F.col("prior.MDR").alias("prior_MDR"))


def _first_dates(dates: DataFrame, keys: Sequence[str], longest_gap: int) -> DataFrame:
    """Adds first_date to distinct (keys, date) rows: where the dates start that follow each other within ``longest_gap`` days."""
    order = Window.partitionBy(*keys).orderBy("date")
    starts = F.coalesce(F.datediff("date", F.lag("date").over(order)) > longest_gap, F.lit(True))
    marked = dates.withColumn("start", F.when(starts, F.col("date")))
    return marked.withColumn("first_date", F.max("start").over(order)).drop("start")


def _known(*cols: str) -> Column:
    """No null among the columns and the date."""
    known = known_date().isNotNull()
    for c in cols:
        known &= F.col(c).isNotNull()
    return known


def infection_episodes(current: DataFrame, gap_days: int = preset.EPISODE_GAP_DAYS, tasks: int | None = None) -> DataFrame:
    """Isolates of one patient and species whose dates are less than ``gap_days`` apart, as one row per episode.

    ``current`` holds patient, mo, date and MDR, one row per isolate. Isolates without a patient,
    species or known date are left out. ``tasks`` share the isolates and
    then the patients, so that with more of them each holds fewer rows.
    """
    keys = ["patient", "mo"]
    known = current.where(_known(*keys))
    if tasks:
        known = known.repartition(tasks, *keys, "date")
    per_day = known.groupBy(*keys, "date").agg(F.count("*").alias("n"), F.max("MDR").alias("MDR"))
    if tasks:
        per_day = per_day.repartition(tasks, *keys)
    return _first_dates(per_day, keys, gap_days - 1).groupBy(*keys, "first_date").agg(
        F.max("date").alias("last_date"), F.sum("n").alias("n_isolates"), F.max("MDR").alias("MDR"))


def ward_clusters(current: DataFrame, days: int = preset.CLUSTER_DAYS) -> DataFrame:
    """Resistant isolates of one ward, species and pattern that follow each other within ``days``, in several patients.

    ``current`` holds ward, mo, pattern, date, patient and MDR, one row per isolate. A cluster counts
    isolates without a patient, but needs two known patients. Isolates without a ward, species or
    known date are left out.
    """
    keys = ["ward", "mo", "pattern"]
    cases = current.where(_known("ward", "mo") & (F.col("MDR") == 1)).groupBy(*keys, "date", "patient").agg(F.count("*").alias("n"))
    starts = _first_dates(cases.select(*keys, "date").distinct(), keys, days)
    patients = cases.join(starts, [*keys, "date"]).groupBy(*keys, "first_date", "patient").agg(F.max("date").alias("last_date"), F.sum("n").alias("n"))
    return patients.groupBy(*keys, "first_date").agg(
        F.max("last_date").alias("last_date"), F.sum("n").alias("n_isolates"), F.count("patient").alias("n_patients")).where("n_patients > 1").select(
        *keys, "first_date", "last_date", "n_isolates", "n_patients")

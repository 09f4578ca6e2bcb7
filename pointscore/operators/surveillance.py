"""Surveillance reports on resistant isolates: antibiograms, possible outbreaks, repeated patients, drugs that fail together."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from operator import and_, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointscore import preset
from pointscore.operators.closed_sets import closed_sets, packed
from pointscore.operators.features import result_columns
from pointscore.session import reliable_checkpoint

#: A task adds up drug pairs for about so many wards and species before it hands them on.
MAX_HELD_SPECIES = 2_000


def known_date(col: str = "date") -> Column:
    """The sample date, NULL where the export wrote its placeholder."""
    return F.when(F.col(col) != F.lit(preset.PLACEHOLDER_DATE).cast("date"), F.col(col))


def _complete(*cols: Column) -> Column:
    return reduce(and_, [c.isNotNull() for c in cols])


def patient_repeat_profile(labelled: DataFrame) -> DataFrame:
    """Per patient with several isolates: their number, first and last sample year, outcome %.

    Copies of an isolate count once. A patient with very many isolates is summed up in each task
    before the second shuffle.
    """
    isolates = labelled.where(F.col("patient").isNotNull()).select(
        "patient", "isolate_id", F.year(known_date()).alias("year"), "MDR").distinct()
    per = isolates.groupBy("patient").agg(
        F.count(F.lit(1)).alias("n_isolates"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        (F.sum("MDR") * F.lit(100.0) / F.count(F.lit(1))).alias("mdr_pct"))
    return per.where(F.col("n_isolates") > 1)


def result_letters(drugs: Sequence[str]) -> Column:
    """The results of an isolate as one text: a letter per drug, '-' where it has no valid result."""
    valid = F.create_map(*[F.lit(text) for result in preset.VALID_RESULTS for text in (result, result)])
    # one rule for all cells; a rule for each drug makes so much generated code that the JVM doesn't compile it
    return F.array_join(F.transform(F.array(*[F.col(f"`{d}`") for d in drugs]), lambda cell: F.try_element_at(valid, cell)), "", "-")


def first_isolates(isolates: DataFrame, drugs: Sequence[str], *more: str) -> DataFrame:
    """year, mo, result letters and further columns of the first isolate of each patient, species and year.

    The earliest date counts, then the lowest isolate_id, tested or not. Rows without a patient,
    species or date are left out.
    """
    first = F.min(F.struct("date", "isolate_id", result_letters(drugs).alias("letters"), *more)).alias("first")
    return isolates.where(_complete(F.col("patient"), F.col("mo"), known_date())).groupBy(
        "patient", "mo", F.year("date").alias("year")).agg(first).select("year", "mo", "first.letters", *(f"first.{c}" for c in more))


def antibiogram(isolates: DataFrame, min_tested: int = preset.ANTIBIOGRAM_MIN_TESTED) -> DataFrame:
    """Per year, species and drug: patients tested and the percentage susceptible.

    Only first isolates count; ``reportable`` marks rows of at least ``min_tested`` patients.
    """
    drugs = result_columns(isolates)
    place = F.explode(F.sequence(F.lit(1), F.lit(len(drugs)))).alias("place")
    cells = first_isolates(isolates, drugs).select("year", "mo", "letters", place).select(
        "year", "mo", "place", F.substring("letters", F.col("place"), F.lit(1)).alias("cell")).where("cell <> '-'")
    counts = cells.groupBy("year", "mo", "place").agg(
        F.count(F.lit(1)).alias("n_tested"), F.count_if(F.col("cell") == F.lit("S")).alias("n_susceptible"))
    return counts.select(
        "year", "mo", F.element_at(F.array(*map(F.lit, drugs)), F.col("place")).alias("drug"), "n_tested",
        (F.col("n_susceptible") * F.lit(100.0) / F.col("n_tested")).alias("pct_susceptible"),
        (F.col("n_tested") >= F.lit(min_tested)).alias("reportable"))


def empirical_coverage(isolates: DataFrame, min_tested: int = preset.ANTIBIOGRAM_MIN_TESTED) -> DataFrame:
    """Per ward and regimen (a drug or a pair): the share of infections that it would cover before results are known.

    An infection is covered if the isolate is susceptible to one of the drugs; isolates tested for both
    count. Each species weighs as much as its first isolates in the ward; those with fewer than
    ``min_tested`` tested isolates there are left out, and ``pct_known`` tells what share the others have.
    """
    drugs = sorted(result_columns(isolates))
    names = F.array(*map(F.lit, drugs))
    parts = first_isolates(isolates, drugs, "ward").where("ward is not null").select("ward", "mo", "letters").mapInArrow(
        _pair_counts(len(drugs)), "ward string, mo string, a int, b int, n_tested long, n_covered long")
    counts = parts.groupBy("ward", "mo", "a", "b").agg(F.sum("n_tested").alias("n_tested"), F.sum("n_covered").alias("n_covered"))
    everyone = F.col("a") == 0
    counts = counts.withColumn("of_species", F.max(F.when(everyone, F.col("n_tested"))).over(Window.partitionBy("ward", "mo")))
    shares = counts.where(everyone | (F.col("n_tested") >= F.lit(min_tested))).groupBy("ward", "a", "b").agg(
        F.sum(F.col("of_species") * F.try_divide("n_covered", "n_tested")).alias("covered"), F.sum("of_species").alias("known"))
    shares = shares.withColumn("in_ward", F.max(F.when(everyone, F.col("known"))).over(Window.partitionBy("ward"))).where(~everyone)
    regimen = F.when(F.col("a") == F.col("b"), names[F.col("a") - 1]).otherwise(F.concat_ws("+", names[F.col("a") - 1], names[F.col("b") - 1]))
    return shares.select("ward", regimen.alias("regimen"), (F.col("covered") * 100.0 / F.col("known")).alias("pct_covered"),
                         (F.col("known") * 100.0 / F.col("in_ward")).alias("pct_known"))


def _pair_counts(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts ward, mo and result letters of isolates, for each task: how many are tested for drugs a and b, and how many susceptible to one.

    Drugs have numbers from 1, single ones are a = b, and a = b = 0 counts all isolates. Counts of one
    ward and species may stand in several rows, so that a task holds only so many at once.
    """
    a, b = np.triu_indices(size + 1)
    a, b = (x[(a > 0) | (b == 0)] for x in (a, b))

    def rows(sums: dict) -> Iterator[pa.RecordBatch]:
        for (ward, mo), (tested, missed) in sums.items():
            seen = tested[a, b] > 0
            at, n = (a[seen], b[seen]), int(seen.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array([ward] * n, pa.string()), pa.array([mo] * n, pa.string()), *(pa.array(x.astype(np.int32)) for x in at),
                 pa.array(tested[at]), pa.array(tested[at] - missed[at])], ["ward", "mo", "a", "b", "n_tested", "n_covered"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            letters = np.frombuffer("".join(batch["letters"].to_pylist()).encode(), np.uint8).reshape(batch.num_rows, size)
            tested = np.column_stack([np.ones(len(letters)), letters != ord("-")]).astype(np.float32)
            missed = tested * np.column_stack([np.ones(len(letters)), letters != ord("S")]).astype(np.float32)
            ward, mo = (batch[c].dictionary_encode() for c in ("ward", "mo"))
            group = ward.indices.to_numpy().astype(np.int64) * len(mo.dictionary) + mo.indices.to_numpy()
            order = np.argsort(group, kind="stable")
            for of in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
                held = sums.setdefault((ward[of[0]].as_py(), mo[of[0]].as_py()), np.zeros((2, size + 1, size + 1), np.int64))
                for total, flags in zip(held, (tested[of], missed[of])):
                    total += (flags.T @ flags).astype(np.int64)
            if len(sums) > MAX_HELD_SPECIES:
                yield from rows(sums)
                sums = {}
        yield from rows(sums)

    return count


def corrected_results(isolates: DataFrame, feed: DataFrame) -> DataFrame:
    """Test results that a message changed from one valid interpretation to another, one row per message and drug.

    Each upsert is compared with the version of the isolate directly before it, the extract's record first.
    A correction that is taken back later stays listed. Only isolates that the feed mentions are compared.
    """
    drugs = result_columns(isolates)
    letters = result_letters(drugs).alias("letters")
    messages = feed.where("op is not null").select("isolate_id", "received_at", "feed_id", F.when(F.col("op") == "upsert", letters).alias("letters")).distinct()
    # only the letters are sent to the join, not a text per drug
    batch = isolates.select("isolate_id", F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("long").alias("feed_id"), letters).join(
        messages.select("isolate_id").distinct(), "isolate_id", "left_semi").distinct()
    in_order = Window.partitionBy("isolate_id").orderBy(F.col("received_at").asc_nulls_first(), F.col("feed_id").asc_nulls_first())
    steps = batch.unionByName(messages).withColumn("before", F.lag("letters").over(in_order)).where("feed_id is not null and letters <> before")
    cell = lambda text: F.substring(text, F.col("place"), F.lit(1))
    return steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(drugs)))).alias("place")).select(
        "feed_id", F.element_at(F.array(*map(F.lit, drugs)), F.col("place")).alias("drug"), "isolate_id", "received_at",
        cell("before").alias("old_result"), cell("letters").alias("new_result")).where("old_result <> new_result and old_result <> '-' and new_result <> '-'")


def resistance_alerts(current: DataFrame, min_cases: int = preset.ALERT_MIN_CASES,
                      limit: float = preset.ALERT_LIMIT) -> DataFrame:
    """Per ward, species and month with resistant isolates: their number and the mean of the year before.

    ``current`` needs ward, mo, date and MDR, one row per isolate. A month is an alert when it has
    ``min_cases`` or more and exceeds the expected number by ``limit`` of its square roots. The first
    year of sampling only serves as the past of the next.
    """
    month = F.trunc("date", "month")
    counts = current.where((F.col("MDR") == 1) & _complete(F.col("ward"), F.col("mo"), F.col("date"))).groupBy(
        "ward", "mo", month.alias("month")).agg(F.count(F.lit(1)).alias("n_mdr"))
    year_before = Window.partitionBy("ward", "mo").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-12, -1)
    expected = F.coalesce(F.sum("n_mdr").over(year_before), F.lit(0)) / F.lit(12.0)
    above = F.col("expected") + F.lit(float(limit)) * F.sqrt("expected")
    return counts.withColumn("expected", expected).where(F.year("month") > F.lit(preset.FIRST_YEAR)).withColumn(
        "alert", (F.col("n_mdr") >= F.lit(min_cases)) & (F.col("n_mdr") > above))


def resistance_pattern(classes: Mapping[str, str], columns: Sequence[str]) -> Column:
    """The classes with a resistant result, in alphabetical order, joined by '+'."""
    by_class = {name: [c for c in columns if classes.get(c) == name] for name in sorted(set(classes.values()))}
    resistant = {name: reduce(or_, [F.col(f"`{c}`").eqNullSafe(F.lit(preset.RESISTANT)) for c in drugs]) for name, drugs in by_class.items() if drugs}
    return F.concat_ws("+", *(F.when(found, F.lit(name)) for name, found in resistant.items()))


def co_resistance_patterns(isolates: DataFrame, min_share: float = preset.PATTERN_MIN_SHARE) -> DataFrame:
    """Sets of two or more drugs that fail together in at least ``min_share`` of all isolates.

    Copies of an isolate count once. A set is left out if another drug fails in all of its isolates
    as well: the larger set says the same.
    """
    drugs = sorted(result_columns(isolates))
    spark, failing = isolates.sparkSession, packed([F.col(f"`{d}`") == preset.RESISTANT for d in drugs])
    rows = isolates.select("isolate_id", *failing).distinct().drop("isolate_id")
    rows = reliable_checkpoint(spark, rows.repartition(2 * spark.sparkContext.defaultParallelism))  # few bytes, but much to count
    n = rows.count()
    found = [("+".join(drugs[i] for i in places), len(places), count, count * 100.0 / n)
             for places, count in closed_sets(rows, len(drugs), math.ceil(min_share * n)) if len(places) > 1]
    names, kinds = ("drugs", "n_drugs", "n_isolates", "pct"), (pa.string(), pa.int32(), pa.int64(), pa.float64())
    return spark.createDataFrame(pa.table([pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)], names))

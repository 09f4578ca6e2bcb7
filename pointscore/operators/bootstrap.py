"""Intervals from resampled patients.

A patient's isolates are alike, so whole patients are drawn. How often a patient is in a draw follows a
Poisson distribution with mean one and is computed from a hash of patient and draw: every task can do so
for its own patients, and the draws don't depend on where rows lie. Each task sums up all draws of its
patients in one pass and sends one row per draw.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointscore import preset

#: Chance of at most 0, 1, ... occurrences at a mean of one; more than 19 have none in double precision.
POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])
UNITS_AT_ONCE = 2000


def occurrences(units: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """How often each unit, given by a 64-bit hash, occurs in each draw."""
    x = units.view(np.uint64)[:, None] + (np.arange(1, draws + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(1_000_003)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    chance = (x >> np.uint64(11)).astype(np.float64) / (1 << 53)
    return np.searchsorted(POISSON, chance, side="right")


def resampled_sums(units: DataFrame, values: Sequence[str], draws: int, seed: int) -> DataFrame:
    """(draw, sums): the sums of ``values`` over the units (one row per 64-bit hash ``unit``) of each draw."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((draws, len(values)))
        for b in batches:
            hashes, table = b["unit"].to_numpy(), np.column_stack([b[v].to_numpy() for v in values])
            for at in range(0, len(hashes), UNITS_AT_ONCE):
                some = slice(at, at + UNITS_AT_ONCE)
                sums += occurrences(hashes[some], draws, seed).T @ table[some]
        yield pa.RecordBatch.from_pydict({"draw": pa.array(np.arange(draws), pa.int32()), **{v: pa.array(sums[:, k]) for k, v in enumerate(values)}})

    columns = ", ".join(f"{v} double" for v in values)
    partial = units.select("unit", *(F.col(v).cast("double").alias(v) for v in values)).mapInArrow(draw, f"draw int, {columns}")
    return partial.groupBy("draw").agg(*(F.sum(v).alias(v) for v in values))


def bootstrap_intervals(rows: DataFrame, metrics: dict[str, tuple[Column, Column]], draws: int = preset.BOOTSTRAP_DRAWS,
                        seed: int = preset.BOOTSTRAP_SEED) -> DataFrame:
    """metric, estimate, ci_lo and ci_hi: means with the 2.5th and 97.5th percentiles over the draws.

    ``rows`` holds patient, isolate_id and n, the number of equal rows. Each metric is a condition for the
    rows that count and their value. A row without a patient is a patient of its own, each copy
    too. A metric without rows has nulls.
    """
    own = F.when(F.col("patient").isNull(), F.sequence(F.lit(1).cast("long"), F.col("n"))).otherwise(F.array(F.lit(0).cast("long")))
    single = rows.withColumn("copy", F.explode(own)).withColumn("n", F.when(F.col("patient").isNull(), 1).otherwise(F.col("n")))
    unit = F.when(F.col("patient").isNull(), F.xxhash64("isolate_id", "fold", "copy")).otherwise(F.xxhash64("patient"))
    names = {m: (f"rows_{k}", f"sum_{k}") for k, m in enumerate(metrics)}
    sums = [e for m, (counts, value) in metrics.items() for e in (
        F.sum(F.when(counts, F.col("n")).otherwise(0)).alias(names[m][0]), F.sum(F.when(counts, value * F.col("n")).otherwise(0.0)).alias(names[m][1]))]
    units = single.groupBy(unit.alias("unit")).agg(*sums)
    columns = [c for pair in names.values() for c in pair]
    drawn = resampled_sums(units, columns, draws, seed)
    every = units.agg(*(F.sum(c).alias(c) for c in columns))
    rate = lambda m: F.try_divide(names[m][1], names[m][0])
    long = lambda df, column: df.select(F.inline(F.array(*(F.struct(F.lit(m).alias("metric"), rate(m).cast("double").alias(column)) for m in names))))
    limits = long(drawn, "value").groupBy("metric").agg(F.percentile("value", F.array(F.lit(0.025), F.lit(0.975))).alias("ci"))
    return long(every, "estimate").join(limits, "metric").select("metric", "estimate", F.get("ci", F.lit(0)).alias("ci_lo"), F.get("ci", F.lit(1)).alias("ci_hi"))

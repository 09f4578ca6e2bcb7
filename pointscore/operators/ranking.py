"""Ordered running totals over distinct values, without a single-task global window.

A window ordered over a whole table runs in one task. Here the distinct values
are first cut into ordered ranges by approximate quantiles; each range is
windowed on its own, and the exclusive prefix of the range totals (one row per
range) is added back. With ``buckets=1`` this is a plain window, which is right
when the number of distinct values has a known small bound (integer scores).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_expr(key: Column, cuts: Sequence[float]) -> Column:
    if not cuts:
        return F.lit(0)
    arr = F.array(*[F.lit(float(c)) for c in cuts])
    return F.size(F.filter(arr, lambda c: c < key.cast("double")))


def ordered_running_totals(df: DataFrame, key: str, sums: Sequence[str], descending: bool = False,
                           buckets: int = 1, with_next: bool = False, with_index: bool = False) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sum of c in key order) for each c in ``sums``.

    ``df`` must hold one row per distinct key. ``with_next`` adds ``next_<c>``:
    the value of c on the following row (NULL on the last). ``with_index`` adds
    ``idx``, the 1-based position in key order.
    """
    order_key = (-F.col(key)) if descending else F.col(key)
    base = df.withColumn("_k", order_key.cast("double"))
    cols = list(sums) + (["_one"] if with_index else [])
    if with_index:
        base = base.withColumn("_one", F.lit(1).cast("bigint"))
    if buckets <= 1:
        w = Window.orderBy("_k")
        out = base
        for c in cols:
            out = out.withColumn(f"cum_{c}", F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        if with_next:
            for c in sums:
                out = out.withColumn(f"next_{c}", F.lead(c).over(w))
    else:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = base.agg(F.percentile_approx("_k", probs, 10000).alias("q")).collect()[0]["q"] or []
        cuts = sorted(set(float(x) for x in cuts))
        bucketed = base.withColumn("_b", _bucket_expr(F.col("_k"), cuts))
        per = bucketed.groupBy("_b").agg(
            *[F.sum(c).alias(f"tot_{c}") for c in cols],
            *([F.min_by(F.struct(*[F.col(c) for c in sums]), F.col("_k")).alias("_first")] if with_next else []),
        )
        wb = Window.orderBy("_b")
        offsets = per.select(
            "_b",
            *[F.coalesce(F.sum(f"tot_{c}").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"off_{c}")
              for c in cols],
            *([F.lead("_first").over(wb).alias("_next_first")] if with_next else []),
        )
        joined = bucketed.join(F.broadcast(offsets), "_b")
        w = Window.partitionBy("_b").orderBy("_k")
        out = joined
        for c in cols:
            out = out.withColumn(
                f"cum_{c}", F.col(f"off_{c}") + F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0))
            )
        if with_next:
            for c in sums:
                out = out.withColumn(f"next_{c}", F.coalesce(F.lead(c).over(w), F.col("_next_first")[c]))
        out = out.drop("_b", *[f"off_{c}" for c in cols], *(["_next_first"] if with_next else []))
    if with_index:
        out = out.withColumnRenamed("cum__one", "idx").drop("_one")
    return out.drop("_k")

"""Cross-validation of the points score against a random forest.

Folds: isolates are ordered by a seeded hash inside hash buckets; bucket totals
(one row per bucket) give each isolate its global offset within its class, and
copy j of an isolate with offset o goes to fold (o + j) mod k. Fold sizes within
a class then differ by at most one, independent of partitioning and file order.
Only if a bucket is crowded, copies of an isolate (equal isolate_id) are first
collapsed with their count, so a heavily repeated record cannot overload one task.

Both models train on aggregated cells (fold, inputs, label) -> count: the score
model on at most k x |scores| x 2 rows, the forest on the distinct input
combinations. Metrics are computed from the same weighted cells.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointscore import preset
from pointscore.operators.ranking import ordered_running_totals
from pointscore.operators.scorecard import fit_weighted_logistic
from pointscore.session import reliable_checkpoint, shuffle_partitions, task_memory_budget_mb

COPY_CHUNK = 100_000
#: Each bucket of isolates is ordered in so many parts: tasks then get like shares of them.
BUCKET_PARTS = 16
#: A part of more rows than this and than a bucket's share holds an isolate with very many copies.
CROWDED_ROWS = 100_000
#: The cells of all folds for which a forest's fit gets one more task. Each task sends the statistics of
#: nearly all nodes, so few tasks are best; the fits of all folds run at once and share the cores.
CELLS_PER_TASK = 500_000


# ---------------------------------------------------------------- folds


def fold_groups(df: DataFrame, label: str = "MDR", payload: Sequence[str] = (), seed: int = preset.FOLD_SEED,
                buckets: int | None = None, id_col: str = "isolate_id") -> DataFrame:
    """Isolates with label, payload, copy count ``c`` and class offset ``o``.

    ``df`` is read twice, first for the bucket totals alone. Copies of an isolate are rows of their
    own (``c`` is 1) unless they crowd a bucket.
    """
    buckets = buckets or shuffle_partitions(df.sparkSession)
    h = F.xxhash64(F.lit(int(seed)), F.col(id_col))
    # Buckets are ranges of the hash, so the order over all of them is the same for any number of buckets.
    top = F.shiftright("_h", 32) + F.lit(1 << 31)
    g = df.select(id_col, label, *payload).withColumn("_h", h).withColumn("_bk", F.shiftright(top * F.lit(int(buckets) * BUCKET_PARTS), 32))
    totals = reliable_checkpoint(df.sparkSession, g.groupBy(label, "_bk").agg(F.count(F.lit(1)).alias("_t")))
    most, rows = totals.agg(F.max("_t"), F.sum("_t")).first()
    if (most or 0) > max(CROWDED_ROWS, (rows or 0) // buckets):
        g = g.groupBy(*g.columns).agg(F.count(F.lit(1)).alias("c"))
    else:
        g = g.withColumn("c", F.lit(1).cast("bigint"))
    within = Window.partitionBy(label, "_bk").orderBy("_h", id_col, *payload).rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("_local", F.sum("c").over(within) - F.col("c"))
    before = Window.partitionBy(label).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(label, "_bk", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    # offsets holds a row per class and part of a bucket, whatever the number of isolates.
    return (
        g.join(F.broadcast(offsets), [label, "_bk"])
        .withColumn("o", F.col("_off") + F.col("_local"))
        .drop("_h", "_bk", "_local", "_off")
    )


def fold_cells(groups: DataFrame, k: int = preset.FOLDS) -> DataFrame:
    """Per row of ``fold_groups`` and fold: ``n`` = how many of its copies land in that fold."""
    first = F.col("_first")  # the first copies, at most k, each start a fold
    return (
        groups.withColumn("_first", F.explode(F.sequence(F.lit(0), F.least(F.col("c"), F.lit(k)).cast("int") - 1)))
        .withColumn("fold", F.pmod(F.col("o") + first, F.lit(k)).cast("int"))
        .withColumn("n", (F.lit(1) + F.floor((F.col("c") - F.lit(1) - first) / F.lit(k))).cast("bigint"))
        .drop("c", "o", "_first")
    )


def expand_copies(cells: DataFrame, count_col: str = "n", chunk: int = COPY_CHUNK) -> DataFrame:
    """One row per counted copy; large counts are expanded in bounded chunks."""
    cnt = F.col(count_col)
    chunks = F.sequence(F.lit(0), ((cnt - F.lit(1)) / F.lit(chunk)).cast("bigint"))
    with_chunk = cells.withColumn("_chunk", F.explode(chunks))
    size = F.least(F.lit(chunk), cnt - F.col("_chunk") * F.lit(chunk)).cast("int")
    return (
        with_chunk.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), size)))
        .drop("_chunk", "_copy", count_col)
    )


def stratified_folds(df: DataFrame, label: str = "MDR", k: int = preset.FOLDS, seed: int = preset.FOLD_SEED,
                     buckets: int | None = None, payload: Sequence[str] = ()) -> DataFrame:
    """One row per input row: isolate_id, label, payload and fold in 0..k-1."""
    cells = fold_cells(fold_groups(df, label, payload, seed, buckets), k)
    return expand_copies(cells).select("isolate_id", label, *payload, F.col("fold").cast("int"))


# ---------------------------------------------------------------- metrics


def value_counts(df: DataFrame, value: str, label: str = "MDR", weight: str | None = None) -> DataFrame:
    """Per distinct value: positive and negative (weighted) counts."""
    w = F.col(weight) if weight else F.lit(1)
    y = F.col(label)
    return df.groupBy(F.col(value).alias("v")).agg(
        F.sum(F.when(y == 1, w).otherwise(F.lit(0))).cast("bigint").alias("pos"),
        F.sum(F.when(y == 0, w).otherwise(F.lit(0))).cast("bigint").alias("neg"),
    )


def auc_from_counts(counts: DataFrame, buckets: int = 1) -> DataFrame:
    """One row (n_pos, n_neg, auc); ties count one half; NULL with a single class."""
    run = ordered_running_totals(counts, "v", ["neg"], buckets=buckets)
    below = F.col("cum_neg") - F.col("neg")
    agg = run.agg(
        F.sum("pos").cast("bigint").alias("n_pos"),
        F.sum("neg").cast("bigint").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (below.cast("double") + F.col("neg").cast("double") / 2.0)).alias("_s"),
    )
    auc = F.when((F.col("n_pos") == 0) | (F.col("n_neg") == 0), F.lit(None).cast("double")).otherwise(
        F.col("_s") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))
    )
    return agg.select(F.coalesce("n_pos", F.lit(0)).alias("n_pos"), F.coalesce("n_neg", F.lit(0)).alias("n_neg"),
                      auc.alias("auc"))


def roc_auc(df: DataFrame, value: str, label: str = "MDR", weight: str | None = None, buckets: int = 1) -> DataFrame:
    return auc_from_counts(value_counts(df, value, label, weight), buckets)


def roc_curve_from_counts(counts: DataFrame, buckets: int = 1) -> DataFrame:
    """ROC points by descending threshold, collinear interior points dropped, (0, 0) first."""
    spark = counts.sparkSession
    tot = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).collect()[0]
    P, N = float(tot["P"] or 0), float(tot["N"] or 0)
    run = ordered_running_totals(counts, "v", ["pos", "neg"], descending=True, buckets=buckets,
                                 with_next=True, with_index=True)
    same_step = (F.col("neg") == F.col("next_neg")) & (F.col("pos") == F.col("next_pos"))
    kept = run.where((F.col("idx") == 1) | F.col("next_neg").isNull() | ~same_step)
    numbered = ordered_running_totals(kept.select("v", "cum_pos", "cum_neg"), "v", [], descending=True,
                                      buckets=buckets, with_index=True)

    def rate(c: str, total: float) -> Column:
        return F.lit(None).cast("double") if P == 0 or N == 0 else F.col(c).cast("double") / F.lit(total)

    points = numbered.select(
        (F.col("idx") + F.lit(1)).cast("int").alias("position"),
        F.col("v").cast("double").alias("threshold"),
        rate("cum_neg", N).alias("fpr"),
        rate("cum_pos", P).alias("tpr"),
    )
    origin_rate = "CAST(NULL AS DOUBLE)" if P == 0 or N == 0 else "CAST(0.0 AS DOUBLE)"
    origin = spark.sql(f"SELECT 1 AS position, CAST(NULL AS DOUBLE) AS threshold, {origin_rate} AS fpr, {origin_rate} AS tpr")
    return origin.unionByName(points)


def roc_curve(df: DataFrame, value: str, label: str = "MDR", weight: str | None = None, buckets: int = 1) -> DataFrame:
    return roc_curve_from_counts(value_counts(df, value, label, weight), buckets)


def brier_score(df: DataFrame, prob: str = "prob", label: str = "MDR", weight: str | None = None) -> DataFrame:
    w = F.col(weight) if weight else F.lit(1)
    err = F.pow(F.col(prob) - F.col(label).cast("double"), 2)
    return df.agg(F.sum(w).cast("bigint").alias("n"), (F.sum(err * w) / F.sum(w)).alias("brier"))


def calibration_bin(prob: Column, bins: int = preset.CALIBRATION_BINS) -> Column:
    """Number of interior edges i/bins (as computed in doubles) strictly below prob."""
    edges = [i * (1.0 / bins) if bins != 10 else i * 0.1 for i in range(1, bins)]
    terms = [F.when(prob > F.lit(e), F.lit(1)).otherwise(F.lit(0)) for e in edges]
    out = F.lit(0)
    for t in terms:
        out = out + t
    return out.cast("int")


def calibration_curve(df: DataFrame, prob: str = "prob", label: str = "MDR", weight: str | None = None,
                      bins: int = preset.CALIBRATION_BINS) -> DataFrame:
    """Per non-empty bin: n, mean prediction, observed positive rate."""
    w = F.col(weight) if weight else F.lit(1)
    return (
        df.groupBy(calibration_bin(F.col(prob), bins).alias("bin"))
        .agg(
            F.sum(w).cast("bigint").alias("n"),
            (F.sum(F.col(prob) * w) / F.sum(w)).alias("mean_pred"),
            (F.sum(F.col(label).cast("double") * w) / F.sum(w)).alias("frac_pos"),
        )
    )


# ---------------------------------------------------------------- score model


def fit_score_models(cells: DataFrame, k: int = preset.FOLDS, label: str = "MDR", score: str = "risk_score",
                     C: float = preset.LOGISTIC_C, max_iter: int = preset.SCORE_MODEL_MAX_ITER) -> dict[int, tuple]:
    """Per fold f: (a, b) of an unweighted L2 logistic model of the score, fit on the other folds.

    ``cells`` holds (fold, score, label, n); every fit sees at most |scores| x 2 rows.
    """
    cells = cells.groupBy("fold", score, label).agg(F.sum("n").alias("n")).persist()
    try:
        def fit(f: int):
            train = cells.where(F.col("fold") != F.lit(f)).groupBy(score, label).agg(
                F.sum("n").cast("double").alias("_w"))
            coefs, intercept = fit_weighted_logistic(train, [score], label, "_w", C, max_iter)
            return f, (intercept, coefs[0])

        with ThreadPoolExecutor(max_workers=k) as pool:
            return dict(pool.map(fit, range(k)))
    finally:
        cells.unpersist()


def fold_probability(models: dict[int, tuple], score: Column, fold: Column) -> Column:
    expr = None
    for f, (a, b) in sorted(models.items()):
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) + F.lit(b) * score.cast("double"))))
        expr = F.when(fold == F.lit(f), p) if expr is None else expr.when(fold == F.lit(f), p)
    return expr


# ---------------------------------------------------------------- forest


def forest_class_weights(train: DataFrame, label: str = "MDR") -> Column:
    rows = train.groupBy(label).agg(F.sum("n").alias("n")).collect()
    counts = {int(r[0]): float(r[1]) for r in rows}
    total = sum(counts.values())
    expr = F.lit(1.0)
    for cls, size in counts.items():
        expr = F.when(F.col(label) == F.lit(cls), F.lit(total / (2.0 * size))).otherwise(expr)
    return expr


def forest_tasks(cells: int, most: int) -> int:
    """Tasks of one forest's fit over so many cells."""
    return min(most, 1 + cells // CELLS_PER_TASK)


def fit_forests(cells: DataFrame, feature_cols: Sequence[str], k: int = preset.FOLDS, label: str = "MDR",
                trees: int = preset.FOREST_TREES, max_depth: int = 12, max_bins: int = 128,
                seed: int = preset.FOREST_SEED, parallel: int | None = None,
                max_memory_mb: int | None = None) -> DataFrame:
    """Out-of-fold forest probabilities per (fold, inputs) cell.

    ``cells`` holds (fold, feature columns, label, n). For each fold, a forest is
    trained on the other folds' cells, weighted by count x balanced class weight
    of that training set (Gini, bootstrap, sqrt features per split), and scores
    the fold's own cells. The k fits run as concurrent Spark jobs. The cells are
    put in a fixed order, so that the random draws don't depend on how they were
    computed, and like cells, which reach the same nodes, follow each other. They
    are merged and ordered once, with a count for each fold to leave out.
    Returns the cells with ``prob``. ``max_memory_mb`` bounds the node statistics one task aggregates per pass (default: half the heap per core, see
    ``task_memory_budget_mb``); a larger budget splits more nodes per pass over
    the data without changing the trees.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="_x", handleInvalid="keep")
    max_memory_mb = max_memory_mb or task_memory_budget_mb(cells.sparkSession)
    tasks = forest_tasks(cells.count(), shuffle_partitions(cells.sparkSession))

    order = [*feature_cols, label]
    of_fold = [F.sum(F.when(F.col("fold") == F.lit(f), F.col("n")).otherwise(F.lit(0))).alias(f"_n{f}") for f in range(k)]
    merged = cells.repartition(tasks, *order).groupBy(*order).agg(F.sum("n").alias("_all"), *of_fold).sortWithinPartitions(*order)
    merged = assembler.transform(merged.withColumn(label, F.col(label).cast("double"))).drop(*feature_cols).persist()

    def one(f: int) -> DataFrame:
        train = merged.select("_x", label, (F.col("_all") - F.col(f"_n{f}")).alias("n")).where("n > 0")
        data = train.withColumn("_w", F.col("n").cast("double") * forest_class_weights(train, label))
        model = RandomForestClassifier(
            featuresCol="_x", labelCol=label, weightCol="_w", numTrees=trees, impurity="gini",
            featureSubsetStrategy="sqrt", bootstrap=True, maxDepth=max_depth, maxBins=max_bins,
            seed=seed + f, minInstancesPerNode=1, cacheNodeIds=True, maxMemoryInMB=max_memory_mb,
            checkpointInterval=-1,  # a level per step: too few to be worth writing every cell's nodes
        ).fit(data)
        test = assembler.transform(cells.where(F.col("fold") == F.lit(f)))
        scored = model.transform(test).withColumn("prob", vector_to_array("probability")[1])
        return scored.drop("_x", "rawPrediction", "probability", "prediction")

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel or k)) as pool:
            return reduce(DataFrame.unionByName, pool.map(one, range(k)))
    finally:
        merged.unpersist()


def decision_curve(cells: DataFrame, model: str, label: str = "MDR", prob: str = "prob", weight: str = "n") -> DataFrame:
    """Net benefit of treating everyone at or above each risk threshold from 1 to 99 percent.

    The cells are counted by the highest threshold that their probability reaches; what follows has
    at most 100 rows.
    """
    p, w, y = F.col(prob), F.col(weight), F.col(label)
    near = F.floor(p * 100)
    reached = F.when(p >= (near + 1) / 100.0, near + 1).when(p < near / 100.0, near - 1).otherwise(near)
    counts = cells.groupBy(F.least(reached, F.lit(99)).cast("int").alias("reached")).agg(
        F.sum(w * y).alias("pos"), F.sum(w * (1 - y)).alias("neg"))
    at = Window.orderBy(F.desc("threshold_pct"))
    every = cells.sparkSession.range(100).select(F.col("id").cast("int").alias("threshold_pct"))
    sums = every.join(counts, F.col("threshold_pct") == F.col("reached"), "left").select(
        "threshold_pct", *[F.coalesce(F.sum(c).over(at), F.lit(0)).cast("bigint").alias(o) for c, o in (("pos", "tp"), ("neg", "fp"))])
    whole = Window.partitionBy()  # the row of threshold 0 counts everyone
    sums = sums.withColumn("_p", F.max("tp").over(whole)).withColumn("_n", F.max("fp").over(whole))
    t = F.col("threshold_pct") / 100.0

    def benefit(tp: str, fp: str) -> Column:
        n = F.col("_p") + F.col("_n")
        return F.try_divide(F.col(tp), n) - F.try_divide(F.col(fp), n) * t / (1 - t)

    return sums.where("threshold_pct > 0").select(F.lit(model).alias("model"), "threshold_pct", "tp", "fp",
                                                  benefit("tp", "fp").alias("net_benefit"), benefit("_p", "_n").alias("treat_all"))

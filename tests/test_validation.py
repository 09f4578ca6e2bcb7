"""Folds, metrics, curves and the forest."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointscore.operators import reports, validation

SMALL = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]


@pytest.fixture()
def small(spark):
    return spark.createDataFrame(SMALL, "MDR int, prob double")


@pytest.mark.parametrize("buckets", [1, 3])
def test_auc_and_brier(small, buckets):
    auc = validation.roc_auc(small, "prob", buckets=buckets).collect()[0]
    assert (auc["n_pos"], auc["n_neg"]) == (2, 2) and auc["auc"] == pytest.approx(0.75)
    assert validation.brier_score(small).collect()[0]["brier"] == pytest.approx(0.158125)


def test_calibration_bins(small):
    got = sorted((r["bin"], r["mean_pred"], r["frac_pos"]) for r in validation.calibration_curve(small).collect())
    assert [(b, pytest.approx(m), pytest.approx(f)) for b, m, f in got] == [
        (0, pytest.approx(0.1), pytest.approx(0.0)), (3, pytest.approx(0.375), pytest.approx(0.5)),
        (7, pytest.approx(0.8), pytest.approx(1.0))]


@pytest.mark.parametrize("buckets", [1, 3])
def test_roc_points(small, buckets):
    got = [(r["fpr"], r["tpr"]) for r in validation.roc_curve(small, "prob", buckets=buckets).orderBy("position").collect()]
    assert got == [(0.0, 0.0), (0.0, 0.5), (0.5, 0.5), (0.5, 1.0), (1.0, 1.0)]


def test_roc_drops_collinear_points(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.1)], "MDR int, prob double")
    got = [(r["threshold"], r["tpr"]) for r in validation.roc_curve(df, "prob").orderBy("position").collect()]
    assert got == [(None, 0.0), (0.9, 1 / 3), (0.7, 1.0), (0.1, 1.0)]


def test_auc_ties_and_single_class(spark):
    tied = spark.createDataFrame([(0, 0.5), (1, 0.5), (1, 0.5)], "MDR int, prob double")
    assert validation.roc_auc(tied, "prob").collect()[0]["auc"] == 0.5
    one = spark.createDataFrame([(1, 0.2), (1, 0.5)], "MDR int, prob double")
    assert validation.roc_auc(one, "prob").collect()[0]["auc"] is None


def test_bucketed_auc_matches_plain(spark):
    rng = np.random.default_rng(7)
    y = rng.integers(0, 2, 3000)
    p = np.round(rng.random(3000) * 0.6 + 0.3 * y, 3)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, p)], "MDR int, prob double")
    plain = validation.roc_auc(df, "prob").collect()[0]["auc"]
    assert validation.roc_auc(df, "prob", buckets=7).collect()[0]["auc"] == pytest.approx(plain, abs=1e-12)
    a = [tuple(r) for r in validation.roc_curve(df, "prob").orderBy("position").collect()]
    b = [tuple(r) for r in validation.roc_curve(df, "prob", buckets=7).orderBy("position").collect()]
    assert a == b


def _fold_sizes(folds):
    return {(r["MDR"], r["fold"]): r["count"] for r in folds.groupBy("MDR", "fold").count().collect()}


def test_folds_balanced_and_partition_independent(spark):
    # Made-up rows: 997 isolates, one of them copied 400 times.
    rows = [(i, int(i % 7 < 3)) for i in range(997)] + [(5, 1)] * 400
    df = spark.createDataFrame(rows, "isolate_id long, MDR int")
    a = validation.stratified_folds(df, buckets=4)
    sizes = _fold_sizes(a)
    for cls in (0, 1):
        per = [sizes.get((cls, f), 0) for f in range(5)]
        assert max(per) - min(per) <= 1
    assert a.count() == len(rows)
    b = validation.stratified_folds(df.repartition(13), buckets=4)
    key = ["isolate_id", "MDR", "fold"]
    assert a.select(key).exceptAll(b.select(key)).count() == 0


def test_histogram_matches_numpy(spark):
    scores = [0, 0, 1, 3, 3, 4, 7, 7, 7, 10]
    df = spark.createDataFrame([(s, "T") for s in scores] + [(5, "C")], "risk_score int, risk_tier string")
    got = {(r["risk_tier"], r["bin"]): r["n"] for r in reports.score_histogram(df, ["T", "C"], 15).collect()}
    counts, _ = np.histogram(scores, bins=15, range=(0, 10))
    assert [got[("T", i + 1)] for i in range(15)] == list(counts)
    assert sum(got[("C", i + 1)] for i in range(15)) == 1


def test_spearman_and_trend_on_constant_column(spark):
    df = spark.createDataFrame([(30, 4), (40, 4), (50, 4)], "age int, risk_score int")
    r = reports.spearman(df).collect()[0]
    assert r["rho"] is None and r["p"] is None
    one_age = spark.createDataFrame([(30, 1), (30, 4)], "age int, risk_score int")
    t = reports.linear_trend(one_age).collect()[0]
    assert t["slope"] is None and t["intercept"] is None


def test_spearman_matches_rank_formula(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 30, 400)
    y = (x // 3 + rng.integers(0, 5, 400)).astype(int)
    df = spark.createDataFrame([(int(a), int(b)) for a, b in zip(x, y)], "age int, risk_score int")
    r = reports.spearman(df).collect()[0]

    def mid(v):
        order = np.argsort(v, kind="mergesort")
        ranks = np.empty(len(v))
        vals = v[order]
        i = 0
        while i < len(v):
            j = i
            while j + 1 < len(v) and vals[j + 1] == vals[i]:
                j += 1
            ranks[order[i:j + 1]] = (i + j) / 2 + 1
            i = j + 1
        return ranks

    rho = np.corrcoef(mid(x), mid(y))[0, 1]
    assert r["rho"] == pytest.approx(rho, abs=1e-12)
    assert 0 <= r["p"] < 1e-10


def test_forest_finds_signal_and_not_noise(spark, data_root):
    import os

    from pointscore.operators import features as fx
    from pointscore.plans import jobs
    from pointscore.plans import workflow as wf

    tables_dir = os.path.join(data_root, "sf0.01")
    lab = jobs.labelled(spark, tables_dir).withColumn("risk_score", F.lit(0))
    spec = fx.matrix_spec(lab)
    cells = wf.fold_input_cells(lab, spec, 5, 42, 8)
    forest = wf.validate_forest(cells, spec)
    auc = validation.roc_auc(forest, "prob", weight="n", buckets=8).collect()[0]["auc"]
    assert auc > 0.6
    assert forest.agg(F.min("prob"), F.max("prob")).collect()[0][0] >= 0.0
    shuffled = lab.withColumn("MDR", (F.xxhash64("isolate_id", F.lit(11)) % 1000 < 611).cast("int"))
    cells_s = wf.fold_input_cells(shuffled, spec, 5, 42, 8)
    auc_s = validation.roc_auc(wf.validate_forest(cells_s, spec), "prob", weight="n").collect()[0]["auc"]
    assert abs(auc_s - 0.5) < 0.02


def test_folds_do_not_depend_on_the_number_of_buckets(spark):
    rows = [(i, i % 3 == 0) for i in range(400)] + [(7, False)] * 3
    df = spark.createDataFrame([(i, int(m)) for i, m in rows], "isolate_id bigint, MDR int")
    folds = [sorted(map(tuple, validation.stratified_folds(df, buckets=n).select("isolate_id", "MDR", "fold").collect()))
             for n in (1, 4, 16, 37)]
    assert all(f == folds[0] for f in folds)


def test_fold_cells_count_copies_in_each_fold(spark):
    groups = spark.createDataFrame([(1, 1, 3), (2, 7, 4), (3, 5, 0)], "isolate_id long, c long, o long")
    got = sorted(map(tuple, validation.fold_cells(groups, 5).select("isolate_id", "fold", "n").collect()))
    assert got == [(1, 3, 1), (2, 0, 2), (2, 1, 1), (2, 2, 1), (2, 3, 1), (2, 4, 2), *((3, f, 1) for f in range(5))]


def test_forest_input_cells_do_not_grow_with_isolates(spark):
    from pointscore.operators import features as fx
    from pointscore.plans import workflow as wf

    rows = spark.range(3000).selectExpr("id isolate_id", "cast(id % 2 as int) MDR", "0 risk_score", "'A' mo", "'ICU' ward", "'M' gender", "cast(50 + id % 3 as int) age", "2010 year")
    cells = wf.fold_input_cells(rows, fx.matrix_spec(rows), 5, 42, 8)
    assert cells.count() == 5 * 6 and cells.agg(F.sum("n")).first()[0] == 3000


def test_forest_does_not_depend_on_the_order_of_its_cells(spark):
    rng = np.random.default_rng(5)
    rows = [(f, float(x), float(y), int(rng.random() < 0.2 + 0.1 * x), 1 + int(x)) for f in range(2) for x in range(6) for y in range(9)]
    cells = spark.createDataFrame(rows, "fold int, x double, y double, MDR int, n int")
    back = spark.createDataFrame(rows[::-1], cells.schema).repartition(5)
    first, second = (sorted(map(tuple, validation.fit_forests(df, ["x", "y"], k=2, trees=5, max_depth=4).collect())) for df in (cells, back))
    assert first == second


def test_few_tasks_send_node_statistics():
    assert validation.forest_tasks(1_000, 200) == 1
    assert validation.forest_tasks(1_500_000, 200) == 4
    assert validation.forest_tasks(10**9, 8) == 8


def test_isolates_are_shuffled_once_for_their_folds(spark):
    df = spark.range(2000).selectExpr("id isolate_id", "cast(id % 2 as int) MDR", "id % 7 risk_score")
    plan = validation.fold_groups(df, payload=["risk_score"])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(MDR" in plan and "hashpartitioning(isolate_id" not in plan


def test_crowded_buckets_give_the_same_folds(spark, monkeypatch):
    # made-up rows: one isolate is copied 3,000 times
    df = spark.range(900).union(spark.range(3000).selectExpr("17L")).selectExpr("id isolate_id", "cast(id % 3 = 0 as int) MDR")
    folds = lambda: sorted(map(tuple, validation.stratified_folds(df, buckets=4).collect()))
    plain = folds()
    monkeypatch.setattr(validation, "CROWDED_ROWS", 100)
    assert validation.fold_groups(df, buckets=4).count() == 900
    assert folds() == plain


def test_forest_cells_are_merged_once_for_all_folds(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            read.add(b.num_rows)
            yield b

    rows = [(f, float(x), int((x + f) % 3 == 0), 1 + x) for f in range(3) for x in range(20)]
    cells = spark.createDataFrame(rows, "fold int, x double, MDR int, n int")
    out = validation.fit_forests(cells.mapInArrow(counted, cells.schema), ["x"], k=3, trees=2, max_depth=3)
    assert out.count() == len(rows) and read.value <= len(rows) * (2 + 3)


def test_weighted_levels_equal_those_of_rows(spark):
    from pointscore.operators import features as fx

    rows = spark.createDataFrame([(m,) for m in "aaabbbccd"] + [(None,)], "mo string")
    counted = rows.groupBy("mo").agg(F.count("*").alias("n_rows"))
    assert fx.top_levels(counted, "mo", 3, "n_rows").collect() == fx.top_levels(rows, "mo", 3).collect()

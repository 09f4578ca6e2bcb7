"""Cards against each other and the forest, recalibration and bootstrap intervals, against plain formulas."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointscore import preset
from pointscore.operators import bootstrap, card_comparison, reports, surveillance, validation
from pointscore.operators import scorecard as sc
from pointscore.plans import jobs
from pointscore.sources import tables
from tests.helpers import assert_rows_match


def test_comparison_equals_scoring_with_each_card(spark, small_dir):
    got = jobs.card_tier_comparison(spark, small_dir).collect()
    expected = []
    for card in sc.load_cards(tables.read_scorecards(spark, small_dir)):
        scored = sc.score_with_card(jobs.labelled(spark, small_dir), card).persist()
        auc = validation.roc_auc(scored, "risk_score").first()["auc"]
        expected += [(card.card_id, card.card_name, r["risk_tier"], r["n"], r["mdr_pct"], auc) for r in reports.tier_profile(scored, card.tier_names).collect()]
        scored.unpersist()
    assert_rows_match(got, expected)
    assert [(r["card_id"], r["risk_tier"]) for r in got] == [(e[0], e[2]) for e in expected]


def delong(card, rival, y):
    """Places from all pairs of a positive and a negative row."""
    place = lambda v: (np.array([np.mean((v[y == 0] < x) + (v[y == 0] == x) / 2) for x in v[y == 1]]),
                       np.array([np.mean((v[y == 1] > x) + (v[y == 1] == x) / 2) for x in v[y == 0]]))
    (cp, cn), (rp, rn) = place(card), place(rival)
    se = math.sqrt(np.var(rp - cp, ddof=1) / len(rp) + np.var(rn - cn, ddof=1) / len(rn))
    diff = rp.mean() - cp.mean()
    return cp.mean(), rp.mean(), diff, se, math.erfc(abs(diff) / se / math.sqrt(2)) if se >= 1e-12 else None


@pytest.mark.parametrize("buckets", [1, 5])
def test_auc_difference_equals_all_pairs(spark, buckets):
    rng = np.random.default_rng(4)
    y = rng.integers(0, 2, 300)
    card, prob = rng.integers(0, 6, 300) + 2 * y, np.round(rng.random(300) + 0.4 * y, 2)
    cells = spark.createDataFrame([(int(c), float(p), int(m), 1) for c, p, m in zip(card, prob, y)], "risk_score int, prob double, MDR int, n long")
    got = card_comparison.auc_difference(card_comparison.model_rival(cells, "forest", buckets)).collect()
    assert_rows_match(got, [("forest", *delong(card, prob, y))])
    same = cells.withColumn("prob", F.col("risk_score") * 2.0)
    got = card_comparison.auc_difference(card_comparison.model_rival(same, "same", buckets)).first()
    assert got["diff"] == 0 and got["se"] < 1e-12 and got["p"] is None
    single = cells.where("MDR = 1").unionByName(cells.where("MDR = 0").limit(1))
    assert tuple(card_comparison.auc_difference(card_comparison.model_rival(single, "x", buckets)).first()) == ("x", None, None, None, None, None)


def test_cards_are_tested_on_the_isolates(spark, small_dir):
    cards = tables.read_scorecards(spark, small_dir)
    every = sc.load_cards(cards)
    got = card_comparison.auc_difference(card_comparison.card_rivals(jobs.pattern_cells(spark, small_dir), cards, every[0].card_id)).collect()
    rows = jobs.labelled(spark, small_dir)
    for k, card in enumerate(every):
        rows = rows.withColumn(f"s{k}", card.risk_score_expr(card.raw_score_expr(jobs.fx.record_indicator_exprs())))
    found = rows.select("MDR", *(f"s{k}" for k in range(len(every)))).toPandas().to_numpy()
    assert_rows_match(got, [(str(c.card_id), *delong(found[:, 1], found[:, k + 1], found[:, 0])) for k, c in enumerate(every) if k], abs_tol=1e-9)


def pooled(rates, sizes):
    """Neighbours that fall are pooled until none do."""
    blocks = []
    for r, n in zip(rates, sizes):
        blocks.append([r * n, n, 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return [s / n for s, n, k in blocks for _ in range(k)]


def test_recalibrated_risk_never_falls(spark):
    rng = np.random.default_rng(8)
    n = rng.integers(1, 50, 40)
    positive = rng.binomial(n, np.linspace(0.2, 0.7, 40))
    cells = [(s, m, int(k)) for s, (p, a) in enumerate(zip(positive, n)) for m, k in ((1, p), (0, a - p)) if k]
    got = card_comparison.recalibrated_risk(spark.createDataFrame(cells, "risk_score int, MDR int, n long")).collect()
    assert_rows_match(got, [(s, int(a), p / a, r) for s, (p, a, r) in enumerate(zip(positive, n, pooled(positive / n, n)))])
    assert card_comparison.recalibrated_risk(spark.createDataFrame([], "risk_score int, MDR int, n long")).count() == 0


def test_intervals_allow_for_repeated_patients(spark):
    rng = np.random.default_rng(6)
    rows = [(f"p{k}" if k % 5 else None, 1000 * k + j, 0, int(rng.integers(1, 3)), float(rng.random() < 0.2 + 0.6 * (k % 2))) for k in range(300) for j in range(1 + 9 * (k % 3 == 0))]
    df = spark.createDataFrame(rows, "patient string, isolate_id long, fold int, n long, value double")
    metrics = {"all": (F.lit(True), F.col("value")), "none": (F.lit(False), F.col("value"))}
    got = {r["metric"]: r for r in bootstrap.bootstrap_intervals(df, metrics).collect()}
    size, mean = sum(r[3] for r in rows), sum(r[3] * r[4] for r in rows) / sum(r[3] for r in rows)
    units = {}
    for patient, isolate, _, n, v in rows:
        for unit in ([patient] if patient else [(isolate, c) for c in range(n)]):
            units[unit] = units.get(unit, 0) + (n if patient else 1) * (v - mean)
    se = math.sqrt(sum(u * u for u in units.values())) / size
    assert got["all"]["estimate"] == pytest.approx(mean)
    assert abs(got["all"]["ci_lo"] - (mean - 1.96 * se)) < 0.4 * se and abs(got["all"]["ci_hi"] - (mean + 1.96 * se)) < 0.4 * se
    assert tuple(got["none"])[1:] == (None, None, None)
    again = {r["metric"]: r for r in bootstrap.bootstrap_intervals(df.repartition(7), metrics).collect()}
    assert again["all"]["ci_lo"] == pytest.approx(got["all"]["ci_lo"], abs=1e-12)


def test_patients_occur_once_on_average():
    found = bootstrap.occurrences(np.random.default_rng(1).integers(-2**63, 2**63 - 1, 3000), 200, 42)
    assert abs(found.mean() - 1) < 0.01 and abs(found.var() - 1) < 0.02


def test_drugs_that_fail_together_equal_all_sets(spark):
    rng = np.random.default_rng(3)
    drugs = sorted(preset.DRUG_COLUMNS[:8])
    cells = [["R" if (k % 3 == 0 and j < 4) or rng.random() < 0.3 else rng.choice(["S", "r", " R", ""]) for j in range(8)] for k in range(200)]
    cells = [[*c[:-1], c[0]] for c in cells]  # the last drug fails with the first
    rows = [(k, *map(str, c)) for k, c in enumerate(cells)] + [(0, *map(str, cells[0]))] * 50
    df = spark.createDataFrame(rows, "isolate_id long, " + ", ".join(f"{d} string" for d in drugs))
    sets = np.array([[c == "R" for c in row] for row in cells])
    support = {m: int(sets[:, [j for j in range(8) if m >> j & 1]].all(1).sum()) for m in range(1, 256)}
    expected = [("+".join(d for j, d in enumerate(drugs) if m >> j & 1), m.bit_count(), n, n / 2.0) for m, n in support.items()
                if m.bit_count() > 1 and n >= 20 and all(support[m | 1 << j] < n for j in range(8) if not m >> j & 1)]
    assert_rows_match(surveillance.co_resistance_patterns(df, 0.1).collect(), expected)


def test_many_drugs_that_always_fail_together_are_one_set(spark):
    """Their subsets, 2^70 here, are never listed."""
    drugs = [f"D{i:02d}" for i in range(70)]
    rows = [(i, *["R"] * 70) for i in range(3)] + [(3, "R", "R", *["S"] * 68), (4, *["S"] * 69, "R")]
    df = spark.createDataFrame(rows, ["isolate_id", *drugs])
    assert_rows_match(surveillance.co_resistance_patterns(df, 0.4).collect(), [("+".join(drugs), 70, 3, 60.0), ("D00+D01", 2, 4, 80.0)])

"""Logistic fit, points, tiers and saved cards."""

import numpy as np
from pyspark.sql import functions as F

from pointscore import preset
from pointscore.operators import features as fx
from pointscore.operators import scorecard as sc

COEFS = "Feature string, Coef double"


def test_points_round_half_even_and_clip(spark):
    coefs = spark.createDataFrame(
        [("a", 0.0), ("b", 1.0), ("c", 2.5), ("d", 3.5), ("e", -2.5), ("f", 9.0), ("g", -9.0)], COEFS)
    got = {r["Feature"]: r["Points"] for r in sc.coefficient_points(coefs).collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "d": 4, "e": -2, "f": 5, "g": -3}


def test_points_from_published_coefficients(spark):
    # Coefficients and points of a published card.
    rows = [("gram_neg", 4.743004, 5), ("age_75plus", 0.124859, 2), ("age_60plus", 0.055324, 1),
            ("male", -0.145911, -3), ("era_mid", -0.185213, -3), ("ward_Clinical", -0.359161, -3),
            ("ward_ICU", -0.369172, -3), ("era_recent", -0.636880, -3)]
    coefs = spark.createDataFrame([r[:2] for r in rows], COEFS)
    got = {r["Feature"]: r["Points"] for r in sc.coefficient_points(coefs).collect()}
    assert got == {r[0]: r[2] for r in rows}


def test_all_zero_coefficients_give_zero_points(spark):
    coefs = spark.createDataFrame([("a", 0.0), ("b", 0.0)], COEFS)
    assert {r["Points"] for r in sc.coefficient_points(coefs).collect()} == {0}


def test_tier_cuts_interpolate(spark):
    scores = spark.createDataFrame([(s,) for s in [0, 1, 2, 10]], "risk_score int")
    tiers = sc.fitted_tiers(scores)
    assert np.allclose([t.lo for t in tiers], [0.0, 0.9, 1.95, 7.12], rtol=0, atol=1e-12)
    assert tiers[-1].hi == 11.0


def test_equal_cuts_leave_tier_empty(spark):
    scores = spark.createDataFrame([(s,) for s in [0, 0, 0, 1, 5, 5]], "risk_score int")
    tiers = (sc.Tier("Low", 0, 0), sc.Tier("Moderate", 0, 2), sc.Tier("High", 2, 5), sc.Tier("Critical", 5, 6))
    out = sc.assign_tier(scores, tiers).groupBy("risk_tier").count().collect()
    assert {r[0]: r[1] for r in out} == {"Moderate": 4, "Critical": 2}


def test_score_below_first_tier_is_low(spark):
    card = sc.Scorecard(factors=(sc.Factor("male", "Male", 1),), score_offset=0,
                        tiers=(sc.Tier("Low", 0, 2), sc.Tier("High", 2, 3)))
    df = spark.createDataFrame([(-5,), (2,), (10,), (None,)], "s int")
    got = [r[0] for r in df.select(card.tier_expr(F.col("s"))).collect()]
    assert got == ["Low", "High", "High", None]


def _newton(cells, C=1.0):
    """Independent IRLS solution of the balanced, penalised objective on the cells."""
    X = np.array([[1.0] + [float(r[f]) for f in preset.INDICATORS] for r in cells])
    y = np.array([float(r["MDR"]) for r in cells])
    n = np.array([float(r["n"]) for r in cells])
    pos, neg = n[y == 1].sum(), n[y == 0].sum()
    w = n * np.where(y == 1, (pos + neg) / (2 * pos), (pos + neg) / (2 * neg))
    beta = np.zeros(X.shape[1])
    reg = np.eye(X.shape[1]) / C
    reg[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ beta))
        grad = X.T @ (w * (p - y)) + reg @ beta
        hess = X.T @ (X * (w * p * (1 - p))[:, None]) + reg
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return beta


def test_fit_matches_independent_solution(spark, small_dir):
    from pointscore.plans import jobs

    lab = fx.indicator_features(jobs.labelled(spark, small_dir))
    cells = sc.indicator_cells(lab).collect()
    expected = _newton(cells)
    got = {r["Feature"]: r for r in sc.logistic_coefficients(sc.indicator_cells(lab)).collect()}
    for i, f in enumerate(preset.INDICATORS):
        assert np.isclose(got[f]["Coef"], expected[i + 1], rtol=1e-4, atol=1e-6), (f, got[f]["Coef"], expected[i + 1])
    assert np.isclose(got["male"]["intercept"], expected[0], rtol=1e-4, atol=1e-6)


def test_separated_indicator_stays_finite(spark):
    rows = [(1, 1, 30), (0, 1, 20), (0, 0, 25)]
    cells = spark.createDataFrame(
        [tuple([g] + [0] * 7 + [y, n]) for g, y, n in rows],
        ", ".join(f"{f} int" for f in ["gram_neg", *[x for x in preset.INDICATORS if x != "gram_neg"]])
        + ", MDR int, n long")
    coef = {r["Feature"]: r["Coef"] for r in sc.logistic_coefficients(cells).collect()}
    assert np.isfinite(coef["gram_neg"]) and coef["gram_neg"] > 0


def test_saved_card_round_trip_reproduces_tiers(spark, small_dir, scratch):
    from pointscore.plans import jobs

    lab = jobs.labelled(spark, small_dir)
    fit = sc.fit_scorecard(fx.indicator_features(lab))
    assert fit.card.score_min == 0 and fit.card.score_offset <= 0
    back = sc.save_scorecard(spark, fit.card, f"{scratch}/card")
    assert back == fit.card
    a = sc.score_with_card(lab, fit.card).select("isolate_id", "risk_score", "risk_tier")
    b = sc.score_with_card(lab, back).select("isolate_id", "risk_score", "risk_tier")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.agg(F.min("risk_score")).collect()[0][0] == 0


def test_missing_factor_scores_zero(spark):
    card = sc.Scorecard(factors=(sc.Factor("male", "Male", 2),), score_offset=-1, tiers=(sc.Tier("Low", 0, 99),))
    df = spark.createDataFrame([(1, "M", 80, "ICU", "B_ESCHR_COLI", None)],
                               "isolate_id long, gender string, age int, ward string, mo string, date date")
    row = sc.score_with_card(df, card).collect()[0]
    assert (row["raw_score"], row["risk_score"], row["risk_tier"]) == (2, 3, "Low")

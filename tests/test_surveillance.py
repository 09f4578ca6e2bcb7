"""Surveillance reports, trend test, decision curve and cell models against hand-worked and brute-force figures."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from pointscore import preset
from pointscore.operators import cell_models, reports, surveillance, validation
from pointscore.operators import features as fx
from pointscore.operators import scorecard as sc
from pointscore.plans import jobs
from tests.helpers import assert_rows_match

D = dt.date
UNKNOWN = D(1900, 1, 1)


def test_repeated_patients(spark):
    rows = [("a", 1, D(2010, 1, 1), 1), ("a", 1, D(2010, 1, 1), 1), ("a", 2, UNKNOWN, 0), ("a", 3, D(2012, 5, 1), 0),
            ("b", 4, D(2010, 1, 1), 1), ("b", 4, D(2010, 1, 1), 1),  # one isolate, delivered twice
            ("A", 5, None, 1), ("A", 6, UNKNOWN, 1), (None, 7, D(2010, 1, 1), 1), (None, 8, D(2010, 1, 1), 1)]
    df = spark.createDataFrame(rows, "patient string, isolate_id long, date date, MDR int")
    assert_rows_match(surveillance.patient_repeat_profile(df).collect(),
                      [("a", 3, 2010, 2012, 100 / 3), ("A", 2, None, None, 100.0)])


def test_antibiogram_counts_first_isolates(spark):
    rows = [(1, D(2010, 3, 1), "p", "X", "S", None), (1, D(2010, 3, 1), "p", "X", "S", None),
            (2, D(2010, 2, 1), "p", "X", "R", "r"), (3, D(2010, 2, 1), "p", "X", "S", "S"),  # isolate 2 is the first
            (4, D(2011, 2, 1), "p", "X", "S", "I"), (5, D(2010, 2, 1), "q", "X", "S", " S"),
            (6, UNKNOWN, "q", "X", "S", "S"), (7, D(2010, 2, 1), None, "X", "S", "S"), (8, D(2010, 2, 1), "q", None, "S", "S")]
    df = spark.createDataFrame(rows, "isolate_id long, date date, patient string, mo string, PEN string, OXA string")
    assert_rows_match(surveillance.antibiogram(df, min_tested=2).collect(), [
        (2010, "X", "PEN", 2, 50.0, True), (2011, "X", "PEN", 1, 100.0, False), (2011, "X", "OXA", 1, 0.0, False)])


def test_alerts_compare_with_the_year_before(spark):
    case = lambda day, n, ward="ICU", mdr=1: [(ward, "X", day, mdr)] * n
    rows = (case(D(2002, 6, 9), 12) + case(D(2003, 5, 31), 4) + case(D(2003, 6, 1), 5) + case(D(2003, 7, 1), 3)
            + case(D(2003, 7, 2), 9, mdr=0) + case(D(2010, 1, 1), 2) + case(D(2010, 1, 1), 3, "Clinical") + case(D(2010, 1, 1), 9, None))
    df = spark.createDataFrame(rows, "ward string, mo string, date date, MDR int")
    assert_rows_match(surveillance.resistance_alerts(df).collect(), [
        ("ICU", "X", D(2003, 5, 1), 4, 1.0, False), ("ICU", "X", D(2003, 6, 1), 5, 16 / 12, True),
        ("ICU", "X", D(2003, 7, 1), 3, 9 / 12, False), ("ICU", "X", D(2010, 1, 1), 2, 0.0, False),
        ("Clinical", "X", D(2010, 1, 1), 3, 0.0, True)])


def test_trend_per_tier(spark):
    low = [(2010, 0), (2010, 0), (2011, 0), (2011, 1), (2012, 1), (2012, 1)]
    rows = [("Low", D(y, 1, 1), y, m) for y, m in low] + [("Low", UNKNOWN, 1900, 1), ("Low", None, None, 1)]
    rows += [("Moderate", D(2010, 1, 1), 2010, 0), ("Moderate", D(2010, 1, 1), 2010, 1), ("High", D(2010, 1, 1), 2010, 1), ("High", D(2011, 1, 1), 2011, 1)]
    df = spark.createDataFrame(rows, "risk_tier string, date date, year int, MDR int")
    chi2 = 6 * np.corrcoef(*zip(*low))[0, 1] ** 2
    assert_rows_match(reports.tier_trend_test(df, ["Low", "Moderate", "High", "Critical"]).collect(), [
        ("Low", 6, 50.0, chi2, math.erfc(math.sqrt(chi2 / 2))), ("Moderate", 2, None, None, 1.0),
        ("High", 2, 0.0, None, 1.0), ("Critical", 0, None, None, 1.0)])


def test_decision_curve_counts_every_threshold(spark):
    cells = [(0.29, 1, 3), (0.29, 0, 1), (0.07, 0, 5), (1.0, 1, 2), (0.0, 0, 4), (0.574999, 0, 2), (0.58, 1, 1)]
    got = validation.decision_curve(spark.createDataFrame(cells, "prob double, MDR int, n long"), "score").collect()
    expected = []
    for k in range(1, 100):
        t = k / 100
        tp, fp = (sum(n for p, y, n in cells if y == c and p >= t) for c in (1, 0))
        expected.append(("score", k, tp, fp, tp / 18 - fp / 18 * t / (1 - t), 6 / 18 - 12 / 18 * t / (1 - t)))
    assert_rows_match(got, expected)


def test_adjusted_odds_ratios_match_a_fit_on_rows(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 2, (600, 2))
    y = (rng.random(600) < 1 / (1 + np.exp(-(x @ [1.0, -0.5] - 0.2)))).astype(int)
    patient = [None if k == 0 else f"p{k}" for k in rng.integers(0, 90, 600)]
    df = spark.createDataFrame([(p, int(a), int(b), 0, int(m)) for p, (a, b), m in zip(patient, x, y)],
                               "patient string, male int, gram_neg int, era_mid int, MDR int")
    design, beta = np.column_stack([np.ones(600), x]), np.zeros(3)
    for _ in range(50):
        q = 1 / (1 + np.exp(-design @ beta))
        bread = np.linalg.inv((design.T * (q * (1 - q))) @ design)
        beta = beta + bread @ design.T @ (y - q)
    scores = defaultdict(lambda: np.zeros(3))
    for i, p in enumerate(patient):
        scores[p or i] += (y[i] - q[i]) * design[i]
    se = np.sqrt(np.diag(bread @ sum(np.outer(u, u) for u in scores.values()) @ bread))
    expected = [(f, preset.FEATURE_LABELS[f], *(math.exp(b + k * 1.96 * s) for k in (0, -1, 1)), math.erfc(abs(b) / s / math.sqrt(2)))
                for f, b, s in zip(("male", "gram_neg"), beta[1:], se[1:])]
    expected.append(("era_mid", preset.FEATURE_LABELS["era_mid"], None, None, None, None))
    assert_rows_match(cell_models.adjusted_odds_ratios(df, ("male", "gram_neg", "era_mid")).collect(), expected, rel=1e-7)


def test_yearly_cards_equal_a_card_fitted_to_the_same_years(spark, small_dir):
    rows = fx.indicator_features(jobs.labelled(spark, small_dir)).persist()
    got = {r["year"]: r for r in cell_models.temporal_validation(rows).collect()}
    assert sorted(got) == list(range(2003, 2018))
    past, now = rows.where("year between 2002 and 2012"), rows.where("year = 2013")
    card = sc.fit_scorecard(past).card
    for part, name in ((past, "train"), (now, "test")):
        auc = validation.roc_auc(sc.score_with_card(part, card), "raw_score").collect()[0]["auc"]
        assert got[2013][f"auc_{name}"] == pytest.approx(auc, abs=1e-12)
        assert got[2013][f"n_{name}"] == part.count()
    rows.unpersist()


def test_a_single_outcome_has_no_yearly_auc(spark):
    rows = [(2005, 1, 1), (2006, 0, 1), (2007, 0, 0), (2008, 1, 1), (2019, 1, 0)]
    got = cell_models.temporal_validation(spark.createDataFrame(rows, "year int, male int, MDR int"), ("male",)).collect()
    assert [(r["year"], r["auc_train"] is None, r["auc_test"] is None) for r in got] == [
        (2006, True, True), (2007, True, True), (2008, False, True)]


def test_alerts_and_refits_use_the_current_records(spark, small_dir):
    """Labels made before the merge equal those of the merged records."""
    got = jobs.current_labelled(spark, small_dir, ["ward"]).select("isolate_id", "ward", "MDR")
    merged = jobs.feedops.current_isolates(jobs.isolates(spark, small_dir), jobs.feed(spark, small_dir))
    want = fx.mdr_flag(merged.drop("source", "last_feed_id"), jobs.classes(spark, small_dir)).select("isolate_id", "ward", "MDR")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_corrections_compare_with_the_version_before(spark):
    at = [dt.datetime(2018, 1, day) for day in range(1, 9)]
    isolates = spark.createDataFrame([(1, "R", "S"), (1, "R", "S"), (2, "R", None), (3, "S", "S")], "isolate_id long, PEN string, OXA string")
    feed = spark.createDataFrame([
        (10, 1, "upsert", at[0], "S", "S"), (10, 1, "upsert", at[0], "S", "S"), (11, 1, "upsert", at[1], "R", "I"),  # taken back
        (12, 1, None, at[2], "S", "S"), (13, 1, "upsert", at[3], "r", "I"), (14, 1, "upsert", at[4], "S", "I"),  # 'r' is no result
        (20, 2, "upsert", at[0], "R", "S"), (21, 2, "delete", at[1], "S", "S"), (22, 2, "upsert", at[2], "S", "R"),  # nothing before 22
        (31, 4, "upsert", at[0], "I", "S"), (30, 4, "upsert", at[0], "S", "S")], "feed_id long, isolate_id long, op string, received_at timestamp, PEN string, OXA string")
    assert_rows_match(surveillance.corrected_results(isolates, feed).collect(), [
        (10, "PEN", 1, at[0], "R", "S"), (11, "PEN", 1, at[1], "S", "R"), (11, "OXA", 1, at[1], "S", "I"), (31, "PEN", 4, at[0], "S", "I")])


def test_coverage_weighs_species_by_their_isolates(spark):
    rows = [(i, D(2010, 1, 1), f"p{i}", "ICU", "X", "S" if i < 3 else "R", "S" if i == 3 else "R") for i in range(4)]
    rows += [(i, D(2010, 1, 1), f"p{i}", "ICU", "Y", "S", "S" if i < 6 else None) for i in range(4, 10)] + [(10, D(2010, 1, 1), "p", "ICU", "Z", "S", "S")]
    df = spark.createDataFrame(rows, "isolate_id long, date date, patient string, ward string, mo string, PEN string, OXA string")
    assert_rows_match(surveillance.empirical_coverage(df, min_tested=2).collect(), [
        ("ICU", "PEN", 100 * (4 * 0.75 + 6) / 10, 1000 / 11), ("ICU", "OXA", 100 * (4 * 0.25 + 6) / 10, 1000 / 11), ("ICU", "OXA+PEN", 100.0, 1000 / 11)])


def test_coverage_makes_no_row_per_isolate_and_pair(spark, small_dir):
    found = surveillance.empirical_coverage(jobs.isolates(spark, small_dir))
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_coverage_adds_up_what_a_task_hands_on_in_parts(spark, monkeypatch):
    rows = [(i, D(2010, 1, 1), f"p{i}", "ICU", f"X{i % 7}", "S" if i % 2 else "R") for i in range(70)]
    df = spark.createDataFrame(rows, "isolate_id long, date date, patient string, ward string, mo string, PEN string")
    monkeypatch.setattr(surveillance, "MAX_HELD_SPECIES", 1)
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        assert_rows_match(surveillance.empirical_coverage(df, min_tested=10).collect(), [("ICU", "PEN", 50.0, 100.0)])
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)


def test_corrections_send_letters_to_the_join(spark, small_dir):
    found = surveillance.corrected_results(jobs.isolates(spark, small_dir), jobs.feed(spark, small_dir))
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    extract = plan[next(i for i, line in enumerate(plan) if "Join LeftSemi" in line) + 1]
    assert "AS letters" in extract


def test_result_letters_look_at_each_cell_once(spark, small_dir):
    isolates = jobs.isolates(spark, small_dir)
    plan = isolates.select(surveillance.result_letters(fx.result_columns(isolates)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Project") == 1


def test_only_valid_results_have_a_letter(spark):
    texts = ["R", "S", "I", None, "", "r", " R", "-", "RS", "é"]  # made up for the test
    df = spark.createDataFrame([(text, "R") for text in texts], "`A.B` string, PEN string")
    assert [r[0] for r in df.select(surveillance.result_letters(["A.B", "PEN"])).collect()] == ["RR", "SR", "IR", *["-R"] * 7]
    assert spark.range(1).select(surveillance.result_letters([])).collect()[0][0] == ""

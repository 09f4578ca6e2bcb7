"""Odds ratios, chi-square tests and the screening table against published figures."""

from pointscore.operators import screening

# Contingency tables recovered from a published screening table: (Variable, Category, a, b, c, d)
# followed by the published MDR_pct, OR, CI_lo, CI_hi and p (None where not computed).
PUBLISHED = [
    ("Ward", "ICU", 565, 81, 1199, 155, 87.5, 0.90, 0.68, 1.20, 0.5266),
    ("Ward", "Clinical", 1090, 144, 674, 92, 88.3, 1.03, 0.78, 1.37, 0.8740),
    ("Ward", "Outpatient", 109, 11, 1655, 225, 90.8, 1.35, 0.71, 2.54, 0.4375),
    ("Age group", "Paediatric (<18)", 3, 0, 1761, 236, 100.0, None, None, None, 1.0),
    ("Age group", "Young adult (18–40)", 41, 7, 1723, 229, 85.4, None, None, None, 0.7050),
    ("Age group", "Middle-aged (40–60)", 331, 51, 1433, 185, 86.6, None, None, None, 0.3389),
    ("Age group", "Older adult (60–75)", 571, 82, 1193, 154, 87.4, None, None, None, 0.5111),
    ("Age group", "Elderly (75+)", 808, 96, 956, 140, 89.4, None, None, None, 0.1566),
    ("Gram stain", "Gram-negative", 616, 0, 1148, 236, 100.0, None, None, None, 0.0),
    ("Gram stain", "Gram-positive", 765, 155, 999, 81, 83.2, 0.40, 0.30, 0.53, 0.0),
    ("Gram stain", "Other/Unknown", 383, 81, 1381, 155, 82.5, 0.53, 0.40, 0.71, 0.0),
    ("Era", "Early (2002–06)", 630, 69, 1134, 167, 90.1, None, None, None, 0.0591),
    ("Era", "Mid (2007–11)", 511, 58, 1253, 178, 89.8, None, None, None, 0.1843),
    ("Era", "Recent (2012–17)", 623, 109, 1141, 127, 85.1, None, None, None, 0.0015),
]
CELLS = "Variable string, Category string, a long, b long, c long, d long"


def test_report_reproduces_published_table(spark):
    cells = spark.createDataFrame([r[:6] for r in PUBLISHED], CELLS)
    got = screening.risk_factor_report(cells).collect()
    assert [(r["Variable"], r["Category"]) for r in got] == [r[:2] for r in PUBLISHED]
    for row, pub in zip(got, PUBLISHED):
        assert row["n"] == pub[2] + pub[3]
        assert (row["MDR_pct"], row["OR"], row["CI_lo"], row["CI_hi"], row["p"]) == pub[6:], row


def test_odds_ratio_zero_cells(spark):
    cells = spark.createDataFrame([("V", "x", 0, 5, 5, 5), ("V", "y", 5, 0, 5, 5), ("V", "z", 5, 5, 5, 0)], CELLS)
    got = {r["Category"]: (r["OR"], r["CI_lo"], r["CI_hi"]) for r in screening.odds_ratio(cells).collect()}
    assert got == {"x": (0.0, 0.0, None), "y": (None, None, None), "z": (0.0, 0.0, None)}


def test_chi_square_empty_level_gives_p_one(spark):
    cells = spark.createDataFrame([("V", "empty", 0, 0, 10, 5)], CELLS)
    row = screening.chi_square_yates(cells).collect()[0]
    assert row["chi2"] is None and row["p"] == 1.0


def test_null_levels_count_in_the_rest(spark):
    df = spark.createDataFrame(
        [("ICU", None, "Gram-negative", None, 1), (None, None, "Gram-negative", None, 0),
         ("ICU", None, "Other/Unknown", None, 0)],
        "ward string, age_group string, gram string, era string, MDR int")
    cells = {(r["Variable"], r["Category"]): tuple(r[2:]) for r in screening.contingency_cells(df).collect()}
    assert cells[("Ward", "ICU")] == (1, 1, 0, 1)
    assert cells[("Ward", "Clinical")] == (0, 0, 1, 2)
    assert cells[("Age group", "Elderly (75+)")] == (0, 0, 1, 2)
    assert len(cells) == 14


def test_report_plan_scans_isolates_once(spark, small_dir):
    from pointscore.plans import jobs

    cells = jobs.contingency_cells(spark, small_dir)
    plan = cells._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1

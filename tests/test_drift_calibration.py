"""Species screen, tier drift by year and tier calibration against brute-force Python."""

import math
from collections import Counter, defaultdict

from tests.helpers import assert_rows_match
from pointscore.operators import reports, screening
from pointscore.operators import scorecard as sc

CARD = sc.Scorecard(factors=(sc.Factor("male", "Male", 1),), score_offset=0,
                    tiers=(sc.Tier("Low", 0, 2), sc.Tier("Moderate", 2, 4), sc.Tier("High", 4, 6)))


def _yates_p(a, b, c, d):
    n = a + b + c + d
    margins = (a + b) * (c + d) * (a + c) * (b + d)
    if margins == 0:
        return 1.0
    excess = max(abs(a * d - b * c) - n / 2.0, 0.0)
    return math.erfc(math.sqrt(n * excess * excess / margins / 2.0))


def test_species_screen_matches_brute_force(spark):
    # Species codes with ties at the cut, a NULL code and repeated rows.
    rows = ([("A", 1)] * 6 + [("A", 0)] * 2 + [("B", 1)] * 2 + [("B", 0)] * 3
            + [("C", 1)] * 3 + [("C", 0)] * 2 + [("D", 0)] * 2 + [(None, 1)] * 4)
    df = spark.createDataFrame(rows, "mo string, MDR int")
    got = screening.species_screen(df, k=2).collect()
    counts = Counter(m for m, _ in rows if m is not None)
    top = sorted(counts, key=lambda m: (-counts[m], m))[:2]
    assert [r["Category"] for r in got] == top == ["A", "B"]
    for r in got:
        a = sum(1 for m, y in rows if m == r["Category"] and y == 1)
        b = sum(1 for m, y in rows if m == r["Category"] and y == 0)
        c = sum(1 for m, y in rows if m != r["Category"] and y == 1)
        d = sum(1 for m, y in rows if m != r["Category"] and y == 0)
        assert r["Variable"] == "Species"
        assert r["n"] == a + b
        assert r["MDR_pct"] == round(100.0 * a / (a + b), 1)
        assert r["OR"] == round(a * d / (b * c), 2)
        assert math.isclose(r["p"], round(_yates_p(a, b, c, d), 4), abs_tol=1e-12)


def test_tier_drift_by_year_matches_brute_force(spark):
    rows = [
        (2010, "Low", 1), (2010, "Low", 0), (2010, "High", 1), (2010, "High", 1),
        (2011, "Moderate", 0), (2011, "Moderate", 1), (2011, "Moderate", 1),
        (None, "Low", 1), (None, "High", 0),
    ]
    df = spark.createDataFrame(rows, "year int, risk_tier string, MDR int")
    got = reports.tier_drift_by_year(df, CARD.tier_names).collect()
    expected = []
    for year in (2010, 2011, None):
        in_year = [r for r in rows if r[0] == year]
        for tier in CARD.tier_names:
            cell = [r[2] for r in in_year if r[1] == tier]
            rate = 100.0 * sum(cell) / len(cell) if cell else None
            expected.append((year, tier, len(cell), 100.0 * len(cell) / len(in_year), rate))
    assert_rows_match([tuple(r) for r in got], expected, ordered=True)


def test_calibration_by_tier_matches_brute_force(spark):
    # (risk_score, MDR, copies, predicted probability); score 7 is past the last tier.
    cells = [(0, 1, 3, 0.6), (1, 0, 2, 0.4), (2, 1, 5, 0.7), (3, 0, 1, 0.5), (7, 1, 4, 0.9), (5, 0, 2, 0.8)]
    df = spark.createDataFrame(cells, "risk_score int, MDR int, n long, prob double")
    got = reports.calibration_by_tier(df, CARD).collect()
    tier_of = {0: "Low", 1: "Low", 2: "Moderate", 3: "Moderate", 5: "High", 7: "High"}
    sums = defaultdict(lambda: [0.0, 0.0, 0.0])
    for s, y, n, p in cells:
        acc = sums[tier_of[s]]
        acc[0] += n
        acc[1] += n * p
        acc[2] += n * y
    expected = [(t, int(sums[t][0]), sums[t][1] / sums[t][0], sums[t][2] / sums[t][0],
                 sums[t][1] / sums[t][0] - sums[t][2] / sums[t][0]) for t in CARD.tier_names]
    assert_rows_match([tuple(r) for r in got], expected, ordered=True)


def test_calibration_by_tier_empty_tier(spark):
    df = spark.createDataFrame([(0, 1, 2, 0.5)], "risk_score int, MDR int, n long, prob double")
    got = {r["risk_tier"]: r for r in reports.calibration_by_tier(df, CARD).collect()}
    assert got["High"]["n"] == 0 and got["High"]["mean_predicted"] is None and got["High"]["gap"] is None
    assert got["Low"]["observed_rate"] == 1.0

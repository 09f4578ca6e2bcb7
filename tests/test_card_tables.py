"""Small tables made from coefficients and cards, and the CSV reports, against hand-worked rows."""

import glob

from pointscore.operators import features as fx
from pointscore.operators import reports
from pointscore.operators import scorecard as sc
from pointscore.sources.sinks import write_report_csv
from tests.helpers import assert_rows_match

CARD = sc.Scorecard(
    factors=(sc.Factor("male", "Male gender", -1), sc.Factor("gram_neg", "Gram-negative organism", 4), sc.Factor("era_mid", "Mid", 0)),
    score_offset=-1, tiers=(sc.Tier("Low", 0, 2), sc.Tier("Moderate", 2, 3.5), sc.Tier("High", 3.5, 5), sc.Tier("Critical", 5, 6)))


def test_result_columns_keep_their_order(spark):
    df = spark.createDataFrame([], "isolate_id long, date date, RIF string, mo string, year int, AMC string")
    assert_rows_match(fx.select_result_columns(spark, df).collect(), [(1, "RIF"), (2, "AMC")], ordered=True)


def test_points_labels_and_ranks(spark):
    coefs = spark.createDataFrame([("male", -0.2), ("gram_neg", 1.3), ("era_mid", 0.5), ("other", 0.0), ("age_60plus", 0.5)],
                                  "Feature string, Coef double")
    points = sc.coefficient_points(coefs)  # over 0.2: -1, 6.5 capped at 5, 2.5 to the even 2
    assert_rows_match(points.collect(), [("male", -0.2, -1), ("gram_neg", 1.3, 5), ("era_mid", 0.5, 2), ("other", 0.0, 0), ("age_60plus", 0.5, 2)])
    ranked = sc.rank_coefficients(sc.label_features(coefs)).collect()
    assert [tuple(r) for r in ranked] == [
        (1, "gram_neg", "Gram-negative organism", 1.3, "Risk factor"), (2, "age_60plus", "Age 60–74 years", 0.5, "Risk factor"),
        (3, "era_mid", "Isolation 2007–2011", 0.5, "Risk factor"), (4, "other", None, 0.0, "Protective"),
        (5, "male", "Male gender", -0.2, "Protective")]


def test_bedside_table(spark):
    scored = spark.createDataFrame([(0,), (5,), (1,)], "risk_score int")
    assert [tuple(r) for r in reports.scorecard_table(scored, CARD).collect()] == [
        (1, "Gram-negative organism", "+4"), (2, "Mid", "0"), (3, "Male gender", "-1"), (4, "TOTAL SCORE", "0–5"),
        (5, "Low Risk", "< 2 pts"), (6, "Moderate Risk", "2–4 pts"), (7, "High Risk", "4–5 pts"), (8, "Critical Risk", "≥ 5 pts")]


def test_raw_and_shifted_scores(spark):
    rows = [("M", "B_ESCHR_COLI"), ("M", None), (None, "B_ESCHR_COLI"), ("F", "B_STPHY_AURS")]
    df = spark.createDataFrame([(g, m, 40, "ICU") for g, m in rows], "gender string, mo string, age int, ward string").selectExpr(
        "*", "date'2010-01-01' as date")
    got = sc.score_with_card(df, CARD).select("raw_score", "risk_score", "risk_tier").collect()
    assert [tuple(r) for r in got] == [(3, 4, "High"), (-1, 0, "Low"), (4, 5, "Critical"), (0, 1, "Low")]


def test_trend_line_passes_through_exact_points(spark):
    df = spark.createDataFrame([(10, 1), (20, 3), (30, 5), (None, 9)], "age int, risk_score int")
    assert_rows_match(reports.trend_line(df, points=5).collect(), [(0, 10.0, 1.0), (1, 15.0, 2.0), (2, 20.0, 3.0), (3, 25.0, 4.0), (4, 30.0, 5.0)])


def test_report_csv_is_one_ordered_file(spark, scratch):
    df = spark.createDataFrame([("b", 2.5), ("a, c", None), ("z", 1.0)], "name string, value double").repartition(3)
    write_report_csv(df, f"{scratch}/report", ["name"])
    (part,) = glob.glob(f"{scratch}/report/part-*.csv")
    assert open(part, encoding="utf-8").read().splitlines() == ["name,value", '"a, c",', "b,2.5", "z,1.0"]

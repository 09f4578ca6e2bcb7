"""Prior isolates, infection episodes and ward clusters on hand-worked rows."""

import datetime as dt

from pointscore.operators import episodes
from pointscore.session import shuffle_partitions, tasks_for
from tests.helpers import assert_rows_match

DAY0 = dt.date(2010, 1, 1)


def day(n):
    return None if n is None else DAY0 + dt.timedelta(days=n)


def test_latest_earlier_isolate_within_the_period(spark):
    rows = [(1, "a", 0, 1), (2, "a", 0, 0), (3, "a", 5, 1), (3, "a", 5, 1), (4, "a", 370, 0), (5, "a", 736, 1),
            (6, "A", 6, 1), (7, None, 1, 1), (8, None, 2, 1), (9, "a", None, 1)]
    df = spark.createDataFrame([(i, p, day(d), m) for i, p, d, m in rows], "isolate_id long, patient string, date date, MDR int")
    assert_rows_match(episodes.prior_resistance(df).collect(), [
        (3, 2, 5, 0), (4, 3, 365, 1), *((i, None, None, None) for i in (1, 2, 5, 6, 7, 8, 9))])


def test_a_patient_with_very_many_isolates_is_a_row_per_day(spark):
    many = spark.range(40_000).selectExpr("id AS isolate_id", "'a' AS patient", "date_add(DATE '2010-01-01', int(id % 400)) AS date", "int(id % 7 = 0) AS MDR")
    got = episodes.prior_resistance(many).where("prior_isolate_id is not null")
    assert got.where("days_since <> 1 or prior_isolate_id < 39600 - 1").isEmpty() and got.count() == 39_900


def test_episodes_end_after_thirty_days(spark):
    rows = [("a", "X", 0, 0), ("a", "X", 29, 1), ("a", "X", 58, 0), ("a", "X", 88, 0), ("a", "Y", 30, 0), ("b", "X", 0, 0), ("b", "X", 0, 0), (None, "X", 0, 0), ("b", None, 0, 0)]
    df = spark.createDataFrame([(p, m, day(d), r) for p, m, d, r in rows] + [("b", "X", dt.date(1900, 1, 1), 1)], "patient string, mo string, date date, MDR int")
    late = df.unionByName(spark.createDataFrame([("a", "X", day(70), 0)], df.schema))
    assert_rows_match(episodes.infection_episodes(df).collect(), [
        ("a", "X", day(0), day(58), 3, 1), ("a", "X", day(88), day(88), 1, 0), ("a", "Y", day(30), day(30), 1, 0), ("b", "X", day(0), day(0), 2, 0)])
    joined = episodes.infection_episodes(late).where("patient = 'a' and mo = 'X'").collect()
    assert_rows_match(joined, [("a", "X", day(0), day(88), 5, 1)])  # a late record joins two episodes


def test_clusters_need_two_patients(spark):
    rows = [("p", 0, 1), ("q", 14, 1), (None, 28, 1), ("p", 28, 1), ("r", 43, 1), ("r", 44, 1), ("s", 44, 0), ("t", 90, 1), (None, 91, 1)]
    df = spark.createDataFrame([("ICU", "X", "A+B+C", p, day(d), m) for p, d, m in rows] + [(None, "X", "A+B+C", "z", day(0), 1), ("ICU", "X", "A+B+D", "z", day(0), 1)],
                               "ward string, mo string, pattern string, patient string, date date, MDR int")
    assert_rows_match(episodes.ward_clusters(df).collect(), [("ICU", "X", "A+B+C", day(0), day(28), 4, 2)])


def test_more_tasks_share_many_isolates(spark):
    rows = [(f"P{i % 40}", "B_ESCHR_COLI", dt.date(2010, 1 + i % 12, 1 + i % 28), i % 2) for i in range(400)]
    current = spark.createDataFrame(rows, "patient string, mo string, date date, MDR int")
    shared = episodes.infection_episodes(current, tasks=11)
    assert shared.rdd.getNumPartitions() == 11
    assert sorted(map(tuple, shared.collect())) == sorted(map(tuple, episodes.infection_episodes(current).collect()))
    assert tasks_for(spark, 10) == shuffle_partitions(spark)
    assert tasks_for(spark, 157_000_001) == 158

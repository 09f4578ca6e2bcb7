"""Counts through time from deliveries, against a plain replay of all messages for each point in time."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pointscore.operators import feed as feedops
from pointscore.operators import history, screening
from pointscore.plans import jobs
from pointscore.plans import workflow as wf
from tests.helpers import assert_rows_match

START = dt.datetime(2018, 1, 1, 23, 0)
RECORD = "ward string, mo string, month date"


def made_up_feed():
    """Isolates and messages made up for the test: few wards and months, many corrections, ties and ignored messages."""
    rng = random.Random(3)

    def record():
        return rng.choice(["ICU", "ICU", "Clinical", None]), rng.choice("XXY"), rng.choice([None, *(dt.date(2005 + m // 12, m % 12 + 1, 1) for m in range(0, 16, 3))])

    isolates = [(i, *record()) for i in range(40)]
    messages = [(k, rng.randrange(60), rng.choice(["upsert", "upsert", "upsert", "delete", None]), START + dt.timedelta(hours=rng.randrange(90)), *record())
                for k in range(200)]
    return isolates + isolates[:5], messages + messages[:9]


def alerts_at(isolates, messages, time):
    """ward, mo, month -> (isolates, expected) of the alerts that stand at ``time`` (None: before all messages)."""
    current = {i: rest for i, *rest in isolates}
    for _, i, op, at, *rest in sorted(messages, key=lambda m: (m[3], m[0])):
        if op and time and at <= time:
            current[i] = rest if op == "upsert" else [None] * 3
    n = Counter((w, mo, m.year * 12 + m.month - 1) for w, mo, m in current.values() if w and mo and m)
    expected = {(w, mo, m): sum(n[w, mo, m - k] for k in range(1, 13)) / 12 for w, mo, m in list(n)}
    return {(w, mo, dt.date(m // 12, m % 12 + 1, 1)): (n[w, mo, m], e) for (w, mo, m), e in expected.items() if n[w, mo, m] >= 3 and n[w, mo, m] > e + 3 * e ** 0.5}


@pytest.mark.parametrize("deliveries", [1, 3])
def test_alerts_equal_a_replay_for_any_deliveries(spark, scratch, deliveries):
    isolates, messages = made_up_feed()
    values, at = ["ward", "mo", "month"], F.col("received_at")
    history.begin_history(spark, scratch, spark.createDataFrame(isolates, f"isolate_id long, {RECORD}"), values, at)
    parts = [messages[k::deliveries] for k in reversed(range(deliveries))]
    for part in [*parts, *parts[1:2]]:  # times overlap, later ones come first, and one delivery comes twice
        history.add_delivery(spark, scratch, spark.createDataFrame(part, f"feed_id long, isolate_id long, op string, received_at timestamp, {RECORD}"), values, at)
    times = [None, *sorted({m[3] for m in messages})]
    standing = [alerts_at(isolates, messages, t) for t in times]
    first = {}
    for time, alerts in zip(times, standing):
        for key in alerts:
            first.setdefault(key, time)
    got = {(r["ward"], r["mo"], r["month"]): r for r in history.alert_history(history.read_changes(spark, scratch)).collect()}
    assert {k: r["raised_at"] for k, r in got.items()} == first and len(set(first.values())) > 2
    assert {k: (r["n_mdr"], pytest.approx(r["expected"])) for k, r in got.items() if r["standing"]} == standing[-1]
    assert 0 < len(standing[-1]) < len(first)


def test_daily_tables_equal_full_reports(spark, small_dir, scratch):
    """The feed comes in two files, the later half first; the second run takes in the second file only."""
    feed, isolates, known = jobs.feed(spark, small_dir), jobs.isolates(spark, small_dir), jobs.classes(spark, small_dir)
    cut = F.lit(feed.agg(F.percentile_approx("received_at", 0.5)).collect()[0][0])
    for name in ("isolates", "drug_catalog"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    raw = spark.read.parquet(f"{small_dir}/isolate_feed.parquet")
    for part in (raw.where(F.col("received_at") > cut), raw.where(F.col("received_at") <= cut)):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/isolate_feed.parquet")
        daily = jobs.daily_screening_update(spark, scratch, f"{scratch}/kept")
    days = [r[0] for r in feed.select(history.utc_day()).distinct().orderBy(1).collect()]
    got = daily.collect()
    assert [r["day"] for r in got] == [d for d in days for _ in range(14)]
    for day in (days[0], days[len(days) // 2], days[-1]):
        current = feedops.current_isolates(isolates, feed.where(history.utc_day() <= F.lit(day)))
        report = screening.risk_factor_report(screening.contingency_cells(wf.labelled(current.drop("source", "last_feed_id"), known)))
        assert_rows_match([r[1:] for r in got if r["day"] == day], report.collect(), ordered=True)


def test_standing_alerts_are_those_of_the_batch_report(spark, small_dir, scratch):
    found = [jobs.alerts_from_feed(spark, small_dir, scratch) for _ in range(2)]
    assert_rows_match(found[1].collect(), found[0].collect())
    standing = found[0].where("standing").select("ward", "mo", "month", "n_mdr", "expected")
    assert_rows_match(standing.collect(), jobs.resistance_alerts(spark, small_dir).where("alert").drop("alert").collect())

"""Feed merging, the persistent target and the scoring stream."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pointscore.operators import feed as feedops
from pointscore.operators.scorecard import Factor, Scorecard, Tier, score_with_card
from pointscore.operators.target import commit_version, current_folders, latest_version, merge_into_target, read_target
from pointscore.plans import jobs
from pointscore.streaming.feed_scoring import run_feed_scoring

MSG = "feed_id long, isolate_id long, op string, received_at timestamp, date date, mo string"
T0 = dt.datetime(2018, 1, 1, 12, 0, 0)


def _msgs(spark, rows):
    return spark.createDataFrame(rows, MSG)


def test_winner_by_time_then_feed_id(spark):
    later = T0 + dt.timedelta(hours=1)
    feed = _msgs(spark, [
        (1, 10, "upsert", T0, dt.date(2010, 1, 1), "A"),
        (2, 10, "upsert", later, dt.date(2011, 1, 1), "B"),
        (3, 10, "upsert", later, dt.date(2012, 1, 1), "C"),
        (3, 10, "upsert", later, dt.date(2012, 1, 1), "C"),
        (4, 20, "upsert", T0, dt.date(2010, 1, 1), "D"),
        (5, 20, "delete", later, None, None),
        (6, 30, None, later, dt.date(2010, 1, 1), "E"),
        (7, 40, "delete", T0, None, None),
        (8, 40, "upsert", later, dt.date(2013, 1, 1), "F"),
    ])
    state = feedops.live(feedops.current_state(None, feed))
    got = {r["isolate_id"]: (r["last_feed_id"], r["mo"]) for r in state.collect()}
    assert got == {10: (3, "C"), 40: (8, "F")}


def test_packed_results_come_back_as_they_were(spark):
    texts = ["R", "S", "I", None, "", "NA", " R", "r", "?", "-", "\u00e9R"]  # made up for the test
    rows = [(i, a, texts[i - 3]) for i, a in enumerate(texts)]
    df = spark.createDataFrame(rows, "isolate_id long, PEN string, `A.B` string")
    packed = feedops.pack_results(df, ["PEN", "A.B"])
    assert packed.columns == ["isolate_id", "letters", "others"]
    assert {len(r["letters"]) for r in packed.collect()} == {2}
    assert sorted(map(tuple, feedops.unpack_results(packed, ["PEN", "A.B"]).collect())) == rows


def test_results_are_packed_in_one_projection(spark, scratch):
    spark.createDataFrame([(1, "R", None)], "isolate_id long, PEN string, OXA string").write.parquet(f"{scratch}/rows")
    packed = feedops.pack_results(spark.read.parquet(f"{scratch}/rows"), ["PEN", "OXA"])
    assert packed._jdf.queryExecution().optimizedPlan().toString().count("Project") == 1


def test_merge_keeps_odd_results_and_drops_copies(spark, scratch):
    # made-up records: copies, a message without an op, texts that are no results
    batch = [(1, dt.date(2010, 1, 1), "A", "R", None), (1, dt.date(2010, 1, 1), "A", "R", None), (2, None, None, " \u00e9", "?"), (3, None, "B", "S", "I")]
    feed = [(1, 3, "upsert", T0, None, "C", None, "-"), (1, 3, "upsert", T0, None, "C", None, "-"), (2, 2, None, T0, None, "D", "R", "R")]
    merge_into_target(spark, scratch, spark.createDataFrame(feed, f"{MSG}, PEN string, OXA string"),
                      spark.createDataFrame(batch, "isolate_id long, date date, mo string, PEN string, OXA string"))
    rows = read_target(spark, scratch).select("isolate_id", "source", "mo", "PEN", "OXA").collect()
    assert sorted(map(tuple, rows)) == [(1, "batch", "A", "R", None), (2, "batch", None, " \u00e9", "?"), (3, "feed", "C", None, "-")]


def test_merge_is_idempotent_and_order_free(spark, small_dir, scratch):
    feed = jobs.feed(spark, small_dir)
    iso = jobs.isolates(spark, small_dir)
    a = f"{scratch}/a"
    merge_into_target(spark, a, feed, iso)
    first = read_target(spark, a)
    merge_into_target(spark, a, feed)
    again = read_target(spark, a)
    b = f"{scratch}/b"
    cut = feed.agg(F.percentile_approx("received_at", 0.5)).collect()[0][0]
    merge_into_target(spark, b, feed.where(F.col("received_at") > F.lit(cut)), iso)
    merge_into_target(spark, b, feed.where(F.col("received_at") <= F.lit(cut)))
    split = read_target(spark, b)
    cols = [c for c in first.columns]
    assert first.count() == iso.select("isolate_id").union(feed.select("isolate_id")).distinct().count()
    for other in (again, split):
        assert first.select(cols).exceptAll(other.select(cols)).count() == 0
        assert other.select(cols).exceptAll(first.select(cols)).count() == 0


def test_current_table_has_one_row_per_isolate(spark, small_dir):
    out = jobs.upsert_scored_isolates(spark, small_dir)
    assert out.count() == out.select("isolate_id").distinct().count()
    assert {r[0] for r in out.select("source").distinct().collect()} <= {"batch", "feed"}


def test_later_runs_go_on_from_the_folders_named(spark, small_dir, scratch):
    first = jobs.upsert_scored_isolates(spark, small_dir, f"{scratch}/table").count()
    assert jobs.upsert_scored_isolates(spark, small_dir, f"{scratch}/table").count() == first
    assert latest_version(spark, f"{scratch}/table")[0] == 2
    scored = jobs.score_feed_stream(spark, small_dir, f"{scratch}/stream").count()
    files = sorted(os.listdir(f"{scratch}/stream/output"))
    assert jobs.score_feed_stream(spark, small_dir, f"{scratch}/stream").count() == scored
    assert sorted(os.listdir(f"{scratch}/stream/output")) == files


def test_of_two_merges_at_once_one_fails(spark, scratch):
    feed = _msgs(spark, [(1, 10, "upsert", T0, dt.date(2010, 1, 1), "A")])
    for target in (f"{scratch}/plain", f"file://{scratch}/uri"):
        assert latest_version(spark, target) == (0, None)
        assert merge_into_target(spark, target, feed) == 1
        with pytest.raises(Exception, match="(?i)exist"):
            commit_version(spark, target, 1, "state-of-the-other-merge")
        assert latest_version(spark, target)[0] == 1
        assert [r["mo"] for r in read_target(spark, target).collect()] == ["A"]
        assert merge_into_target(spark, target, feed) == 2


CARD = Scorecard(
    factors=(Factor("gram_neg", "Gram-negative", 4), Factor("era_recent", "Recent", 2), Factor("male", "Male", -1)),
    score_offset=-1,
    tiers=(Tier("Low", 0, 2), Tier("Moderate", 2, 4), Tier("High", 4, 6), Tier("Critical", 6, 8)),
)


def test_stream_survives_restart_without_loss_or_repeats(spark, small_dir, scratch):
    feed = spark.read.parquet(os.path.join(small_dir, "isolate_feed.parquet"))
    src = f"{scratch}/feed"
    cut = feed.agg(F.percentile_approx("feed_id", 0.5)).collect()[0][0]
    feed.where(F.col("feed_id") <= cut).coalesce(1).write.mode("append").parquet(src)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    first = run_feed_scoring(spark, src, CARD, out, ckpt).count()
    feed.where(F.col("feed_id") > cut).coalesce(1).write.mode("append").parquet(src)
    # A redelivery of already-scored messages arrives in a later file.
    feed.where(F.col("feed_id") <= cut).limit(50).coalesce(1).write.mode("append").parquet(src)
    result = run_feed_scoring(spark, src, CARD, out, ckpt)
    rerun = run_feed_scoring(spark, src, CARD, out, ckpt)
    expected = feed.where(F.col("op") == "upsert").select("feed_id").distinct().count()
    assert first < expected
    assert result.count() == expected == rerun.count()
    assert result.select("feed_id").distinct().count() == expected
    batch = score_with_card(feed.where(F.col("op") == "upsert").dropDuplicates(["feed_id"]), CARD)
    cols = ["feed_id", "isolate_id", "raw_score", "risk_score", "risk_tier"]
    assert result.select(cols).exceptAll(batch.select(cols)).count() == 0


def test_late_and_2018_records_still_scored(spark):
    feed = _msgs(spark, [(1, 5, "upsert", T0, dt.date(2003, 1, 1), "B_ESCHR_COLI"),
                         (2, 6, "upsert", T0, dt.date(2018, 6, 1), "B_ESCHR_COLI")])
    got = {r["feed_id"]: r["raw_score"] for r in score_with_card(
        feed.withColumn("gender", F.lit("F")).withColumn("age", F.lit(30)).withColumn("ward", F.lit("ICU")), CARD
    ).collect()}
    assert got == {1: 4, 2: 6}


def test_merge_leaves_untouched_buckets_in_place(spark, scratch):
    batch = spark.createDataFrame([(i, dt.date(2010, 1, 1), "A") for i in range(200)], "isolate_id long, date date, mo string")
    merge_into_target(spark, scratch, _msgs(spark, []), batch, buckets=16)
    before = current_folders(spark, scratch)
    merge_into_target(spark, scratch, _msgs(spark, [(1, 7, "upsert", T0, dt.date(2011, 1, 1), "B"), (2, 7, None, T0, None, None)]))
    after = current_folders(spark, scratch)
    assert len(before) == len(after) == 17 and sum(a != b for a, b in zip(before, after)) == 1
    assert {r["isolate_id"]: r["mo"] for r in read_target(spark, scratch).collect()} == {i: "B" if i == 7 else "A" for i in range(200)}


def test_merge_of_nothing_keeps_the_columns(spark, scratch):
    for _ in range(2):
        merge_into_target(spark, scratch, _msgs(spark, []))
        state = read_target(spark, scratch)
        assert state.count() == 0 and {"isolate_id", "source", "mo"} <= set(state.columns)

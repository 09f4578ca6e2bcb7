"""What jobs read: CSV extracts, named cards, and the extract once only."""

from pyspark.sql import functions as F

from pointscore.operators import features as fx
from pointscore.operators import scorecard as sc
from pointscore.plans import jobs
from pointscore.sources.tables import read_isolates


def test_missing_markers_of_a_csv(spark, scratch):
    with open(f"{scratch}/extract.csv", "w") as out:  # made-up records
        out.write("isolate_id,date,patient,age,gender,ward,mo,PEN\n1,2010-02-03,P1,40,NA,NA,NA,R\n2,NA,P2,NA,F,ICU,B_ESCHR_COLI,NA\n")
    one, two = read_isolates(spark, f"{scratch}/extract.csv", "csv").orderBy("isolate_id").collect()
    assert (one["gender"], one["ward"], one["mo"], one["age"], one["PEN"]) == (None, None, None, 40, "R")
    assert (two["date"], two["age"], two["ward"], two["PEN"]) == (None, None, "ICU", None)


def test_a_second_card_scores_by_its_own_points(spark, small_dir):
    cards = spark.read.parquet(f"{small_dir}/scorecards.parquet").orderBy("card_id").limit(2).collect()
    for row in cards:
        scored = jobs.score_isolates_with_card(spark, small_dir, row["card_id"])
        wrong = scored.where(F.col("risk_score") != F.col("raw_score") - row["score_offset"]).count()
        assert scored.count() > 0 and wrong == 0
    first, second = (jobs.score_isolates_with_card(spark, small_dir, r["card_id"]) for r in cards)
    assert first.exceptAll(second).count() > 0


def test_the_fit_leaves_cells_cached_for_their_owner(spark, small_dir):
    cells = sc.indicator_cells(fx.indicator_features(jobs.labelled(spark, small_dir))).persist()
    sc.logistic_coefficients(cells)
    assert cells.storageLevel.useMemory
    cells.unpersist()


def test_the_auc_comparison_labels_the_extract_once(spark, small_dir, monkeypatch):
    passes, label = [], jobs.labelled
    monkeypatch.setattr(jobs, "labelled", lambda *given: passes.append(1) or label(*given))
    monkeypatch.setattr(jobs.wf, "forest_beside_score", lambda scored: scored.groupBy("risk_score", "MDR").agg(
        F.count("*").alias("n")).withColumn("prob", F.col("risk_score") / 100.0))
    rows = {r["rival"]: r for r in jobs.auc_difference_test(spark, small_dir).collect()}
    assert len(passes) == 1 and len(rows) > 1
    assert abs(rows["forest"]["diff"]) < 1e-12 and len({round(r["auc_card"], 12) for r in rows.values()}) == 1

"""Saved cards beside each other and beside the forest.

A card only sees the eight indicators, so all isolates are counted by indicator pattern and outcome, at
most 512 rows, and these are joined to the factors of every card. The work doesn't grow with the isolates,
and any number of cards is one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from pointscore import preset
from pointscore.functions.numeric import erfc
from pointscore.operators.ranking import ordered_running_totals
from pointscore.operators.validation import value_counts
from pointscore.session import reliable_checkpoint

#: A factor that every isolate has; its points shift a card's scores to zero.
OFFSET = "score offset"


def card_scores(cells: DataFrame, cards: DataFrame) -> DataFrame:
    """card_id, pattern, MDR, n and risk_score for each indicator cell under each card."""
    present = F.array_compact(F.array(*(F.when(F.col(f) == 1, F.lit(f)) for f in preset.INDICATORS), F.lit(OFFSET)))
    patterns = cells.select(F.concat_ws("+", present).alias("pattern"), "MDR", "n", F.explode(present).alias("feature"))
    factors = F.transform("factors", lambda f: F.struct(f["feature"].alias("feature"), F.coalesce(f["points"], F.lit(0)).alias("points")))
    shift = F.array(F.struct(F.lit(OFFSET).alias("feature"), (-F.col("score_offset")).alias("points")))
    points = cards.select("card_id", F.inline(F.concat(factors, shift)))
    return patterns.join(points, "feature").groupBy("card_id", "pattern", "MDR", "n").agg(F.sum("points").cast(IntegerType()).alias("risk_score"))


def tier_of(score: Column, tiers: Column) -> Column:
    """The first tier with lo <= score < hi; below all of them the first, else the last."""
    fitting = F.get(F.filter(tiers, lambda t: (t["lo"] <= score) & (score < t["hi"])), F.lit(0))
    return F.coalesce(fitting["tier"], F.when(score < F.get(tiers, F.lit(0))["lo"], F.get(tiers, F.lit(0))["tier"]).otherwise(F.try_element_at(tiers, F.lit(-1))["tier"]))


def card_tier_comparison(cells: DataFrame, cards: DataFrame) -> DataFrame:
    """Per card and tier the isolates in it and their outcome %, and the card's AUC. Empty tiers have n 0."""
    scores = card_scores(cells, cards)
    tiered = scores.join(cards.select("card_id", "tiers"), "card_id").groupBy("card_id", tier_of(F.col("risk_score"), F.col("tiers")).alias("risk_tier")).agg(
        F.sum("n").alias("n"), (100.0 * F.sum(F.col("n") * F.col("MDR")) / F.sum("n")).alias("mdr_pct"))
    placed = scores.where("MDR = 1").join(score_places(scores), ["card_id", "risk_score"])
    auc = placed.groupBy("card_id").agg((F.sum(F.col("n") * F.col("place_1")) / F.sum("n")).alias("auc"))
    grid = cards.select("card_id", "card_name", F.posexplode(F.col("tiers.tier")).alias("position", "risk_tier"))
    return grid.join(tiered, ["card_id", "risk_tier"], "left").join(auc, "card_id", "left").orderBy("card_id", "position").select(
        "card_id", "card_name", "risk_tier", F.coalesce("n", F.lit(0)).alias("n"), "mdr_pct", "auc")


# ---------------------------------------------------------------- difference of two AUCs


def _places(pos_upto: str, neg_upto: str, positives: Column, negatives: Column) -> list[Column]:
    """place_1, the share of negatives below a positive, and place_0, of positives above a negative; equal values count half."""
    below = F.col(neg_upto) - F.col("neg") / 2.0
    above = positives - F.col(pos_upto) + F.col("pos") / 2.0
    return [F.try_divide(below, negatives).alias("place_1"), F.try_divide(above, positives).alias("place_0")]


def score_places(scores: DataFrame) -> DataFrame:
    """Places of every score of every card; a card has a few dozen scores."""
    counts = scores.groupBy("card_id", "risk_score").agg(F.sum(F.col("n") * F.col("MDR")).alias("pos"), F.sum(F.col("n") * (1 - F.col("MDR"))).alias("neg"))
    upto, card = Window.partitionBy("card_id").orderBy("risk_score"), Window.partitionBy("card_id")
    summed = counts.withColumn("pos_upto", F.sum("pos").over(upto)).withColumn("neg_upto", F.sum("neg").over(upto))
    return summed.select("card_id", "risk_score", *_places("pos_upto", "neg_upto", F.sum("pos").over(card), F.sum("neg").over(card)))


def value_places(cells: DataFrame, value: str, buckets: int) -> DataFrame:
    """Places of every distinct value of a column, which may have many."""
    counts = value_counts(cells, value, weight="n")
    positives, negatives = counts.agg(F.sum("pos"), F.sum("neg")).first()
    summed = ordered_running_totals(counts, "v", ["pos", "neg"], buckets=buckets)
    return summed.select(F.col("v").alias(value), *_places("cum_pos", "cum_neg", F.lit(positives or 0), F.lit(negatives or 0)))


def auc_difference(placed: DataFrame) -> DataFrame:
    """DeLong's test for two AUCs over the same rows.

    ``placed`` holds rival, MDR, n, and the rows' places under the card and the rival (card, other).
    An AUC is the mean place of the positives. The variance of the difference follows from how the
    places of both classes differ between card and rival. With fewer than two rows of a class all is null.
    """
    d, n = F.col("other") - F.col("card"), F.col("n")
    means = placed.groupBy("rival", "MDR").agg(F.sum("n").alias("size"), *((F.sum(n * c) / F.sum("n")).alias(f"mean_{name}") for name, c in (("card", F.col("card")), ("other", F.col("other")), ("d", d))))
    squares = placed.join(means, ["rival", "MDR"]).groupBy("rival", "MDR", "size", "mean_card", "mean_other").agg(F.sum(n * (d - F.col("mean_d")) ** 2).alias("squares"))
    of = lambda label, c: F.max(F.when(F.col("MDR") == label, c))
    error = F.try_divide("squares", F.col("size") * (F.col("size") - 1))
    both = squares.groupBy("rival").agg(of(1, F.col("mean_card")).alias("auc_card"), of(1, F.col("mean_other")).alias("auc_rival"),
                                        F.sqrt(of(1, error) + of(0, error)).alias("se"))
    usable = F.col("se").isNotNull()
    auc_card, auc_rival = (F.when(usable, F.col(c)) for c in ("auc_card", "auc_rival"))
    p = F.when(F.col("se") >= 1e-12, erfc(F.abs(F.col("auc_rival") - F.col("auc_card")) / (F.col("se") * F.sqrt(F.lit(2.0)))))
    return both.select("rival", auc_card.alias("auc_card"), auc_rival.alias("auc_rival"), (auc_rival - auc_card).alias("diff"), "se", p.alias("p"))


def card_rivals(cells: DataFrame, cards: DataFrame, card_id: int) -> DataFrame:
    """Input of ``auc_difference`` for every other card."""
    scores = card_scores(cells, cards)
    placed = scores.join(score_places(scores), ["card_id", "risk_score"]).select(
        "card_id", "pattern", "MDR", "n", F.when(F.col("MDR") == 1, F.col("place_1")).otherwise(F.col("place_0")).alias("place"))
    own = placed.where(F.col("card_id") == card_id).select("pattern", "MDR", F.col("place").alias("card"))
    return placed.where(F.col("card_id") != card_id).join(own, ["pattern", "MDR"]).select(
        F.col("card_id").cast("string").alias("rival"), "MDR", "n", "card", F.col("place").alias("other"))


def model_rival(cells: DataFrame, name: str, buckets: int) -> DataFrame:
    """Input of ``auc_difference`` for a model: ``cells`` holds risk_score, prob, MDR and n."""
    own, other = (value_places(cells, c, b).toDF(c, f"{c}_1", f"{c}_0") for c, b in (("risk_score", 1), ("prob", buckets)))
    place = lambda c: F.when(F.col("MDR") == 1, F.col(f"{c}_1")).otherwise(F.col(f"{c}_0"))
    return cells.join(own, "risk_score").join(other, "prob").select(F.lit(name).alias("rival"), "MDR", "n", place("risk_score").alias("card"), place("prob").alias("other"))


def recalibrated_risk(scored: DataFrame) -> DataFrame:
    """Per risk_score its rows, observed outcome rate and a rate that never falls as the score rises (isotonic regression)."""
    from pyspark.ml.regression import IsotonicRegression

    rates = reliable_checkpoint(scored.sparkSession, scored.groupBy("risk_score").agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("MDR")) / F.sum("n")).alias("observed")))
    if rates.isEmpty():
        return rates.withColumn("risk", F.lit(None).cast("double"))
    inputs = rates.select("*", F.col("risk_score").cast("double").alias("score"), F.col("n").cast("double").alias("weight"))
    model = IsotonicRegression(featuresCol="score", labelCol="observed", weightCol="weight", predictionCol="risk").fit(inputs)
    return model.transform(inputs).select("risk_score", "n", "observed", "risk")

"""Multi-step workflows over DataFrames: labelling, validation, the full analysis run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscore import preset
from pointscore.functions.numeric import fixed_text, flag
from pointscore.operators import features as fx
from pointscore.operators import bootstrap, reports, screening, validation
from pointscore.operators.scorecard import (
    FittedScorecard, Scorecard, fit_scorecard, label_features, rank_coefficients,
    save_scorecard, score_with_card, with_validation,
)
from pointscore.session import broadcast_if_small, reliable_checkpoint, run_folder, shuffle_partitions, stored_rows
from pointscore.sources.sinks import write_parquet, write_report_csv, write_rows_csv

FOREST_INPUTS = ("sp_grp", "ward", "gender_M", "age", "year")
MAX_BROADCAST_CELLS = 2_000_000
SCORED_ROW_COLUMNS = ("isolate_id", "age", "gender", "ward", "mo", "gram", "age_group", "era",
                      "risk_score", "risk_tier", "MDR", "n_resistant_classes")


def labelled(isolates: DataFrame, classes: Mapping[str, str]) -> DataFrame:
    """Isolates with n_resistant_classes, MDR, year, age_group, era and gram."""
    return fx.categories(fx.mdr_flag(isolates, classes))


def scored_rows(scored: DataFrame) -> DataFrame:
    """The per-isolate risk file: no patient, no date."""
    return scored.select(*SCORED_ROW_COLUMNS)


# ---------------------------------------------------------------- validation


@dataclass
class Validation:
    score_models: dict
    score_cells: DataFrame   # fold, risk_score, MDR, n, prob
    forest_cells: DataFrame  # fold, forest inputs, MDR, n, prob
    spec: fx.MatrixSpec
    summary: DataFrame       # model, auc, brier, auc_gain_pp
    auc_score: float | None
    auc_forest: float | None
    brier_score: float | None
    brier_forest: float | None


def forest_inputs(df: DataFrame, spec: fx.MatrixSpec) -> list[Column]:
    kept = [s for s in spec.species if s != preset.OTHER_SPECIES]
    return [
        fx.lump_expr(F.col("mo"), kept).alias("sp_grp"), F.col("ward"),
        flag(F.col("gender") == F.lit("M")).alias("gender_M"), F.col("age"), F.col("year"),
    ]


def encoded_features(spec: fx.MatrixSpec) -> list[Column]:
    """Forest feature columns from the forest inputs; NULL z-scores enter as 0 (the mean)."""
    cols = [flag(F.col("sp_grp") == F.lit(s)).cast("double") for s in spec.species]
    cols += [flag(F.col("ward") == F.lit(w)).cast("double") for w in spec.wards]
    cols.append(F.col("gender_M").cast("double"))
    cols.append(fx.zscore_expr(F.col("age"), *spec.age))
    cols.append(fx.zscore_expr(F.col("year"), *spec.year))
    return [F.coalesce(c, F.lit(0.0)).alias(f"f{i}") for i, c in enumerate(cols)]


@dataclass
class ScoreValidation:
    models: dict
    cells: DataFrame  # fold, risk_score, MDR, n, prob
    auc: float | None
    brier: float | None


def fold_input_cells(scored: DataFrame, spec: fx.MatrixSpec | None, k: int, seed: int, buckets: int) -> DataFrame:
    """How many isolates of each fold share outcome and score, and with a ``spec`` also the forest inputs; checkpointed.

    The number of such cells is bounded by the values that occur together, whatever the number of isolates.
    """
    values = ["risk_score", *(FOREST_INPUTS if spec else ())]
    inputs = scored.select("isolate_id", "MDR", "risk_score", *(forest_inputs(scored, spec) if spec else ()))
    isolates = validation.fold_cells(validation.fold_groups(inputs, "MDR", values, seed, buckets), k)
    return reliable_checkpoint(scored.sparkSession, isolates.groupBy("fold", "MDR", *values).agg(F.sum("n").alias("n")))


def validate_score_model(cells: DataFrame, k: int = preset.FOLDS) -> ScoreValidation:
    """Out-of-fold logistic model of the score alone, with pooled AUC and Brier score."""
    models = validation.fit_score_models(cells.select("fold", "risk_score", "MDR", "n"), k)
    score_cells = (
        cells.groupBy("fold", "risk_score", "MDR").agg(F.sum("n").alias("n"))
        .withColumn("prob", validation.fold_probability(models, F.col("risk_score"), F.col("fold")))
    )
    auc = validation.roc_auc(score_cells, "prob", weight="n").collect()[0]["auc"]
    brier = validation.brier_score(score_cells, weight="n").collect()[0]["brier"]
    return ScoreValidation(models, score_cells, auc, brier)


def validate_forest(cells: DataFrame, spec: fx.MatrixSpec, k: int = preset.FOLDS,
                    trees: int = preset.FOREST_TREES, max_depth: int = preset.FOREST_DEPTH) -> DataFrame:
    """Out-of-fold forest probabilities per (fold, inputs, label) cell, checkpointed."""
    fcells = reliable_checkpoint(cells.sparkSession, cells.groupBy("fold", *FOREST_INPUTS, "MDR").agg(F.sum("n").alias("n")))
    feats = encoded_features(spec)
    names = [f"f{i}" for i in range(len(feats))]
    forest = validation.fit_forests(fcells.select("*", *feats), names, k, "MDR", trees, max_depth)
    return reliable_checkpoint(cells.sparkSession, forest.drop(*names))


def validate(scored: DataFrame, spec: fx.MatrixSpec | None = None, k: int = preset.FOLDS,
             seed: int = preset.FOLD_SEED, trees: int = preset.FOREST_TREES, max_depth: int = preset.FOREST_DEPTH,
             buckets: int | None = None) -> Validation:
    """Cross-validate the card's score (logistic on the score) against a random forest.

    ``scored`` needs isolate_id, MDR, risk_score, mo, ward, gender, age and year.
    Both models use the same folds.
    """
    spark = scored.sparkSession
    buckets = buckets or shuffle_partitions(spark)
    spec = spec or fx.matrix_spec(scored)
    cells = fold_input_cells(scored, spec, k, seed, buckets)
    sv = validate_score_model(cells, k)
    forest_cells = validate_forest(cells, spec, k, trees, max_depth)
    f_auc = validation.roc_auc(forest_cells, "prob", weight="n", buckets=buckets).collect()[0]["auc"]
    f_brier = validation.brier_score(forest_cells, weight="n").collect()[0]["brier"]
    gain = None if sv.auc is None or f_auc is None else 100.0 * (f_auc - sv.auc)
    summary = spark.createDataFrame(
        [("score", sv.auc, sv.brier, gain), ("forest", f_auc, f_brier, gain)],
        "model string, auc double, brier double, auc_gain_pp double",
    )
    return Validation(sv.models, sv.cells, forest_cells, spec, summary, sv.auc, f_auc, sv.brier, f_brier)


def oof_score_rows(scored: DataFrame, models: dict, k: int = preset.FOLDS, seed: int = preset.FOLD_SEED,
                   buckets: int | None = None) -> DataFrame:
    """Per isolate row: fold, MDR, risk_score and the out-of-fold score-model probability."""
    rows = validation.stratified_folds(scored.select("isolate_id", "MDR", "risk_score"), "MDR", k, seed,
                                       buckets, payload=["risk_score"])
    return rows.select("isolate_id", "fold", "MDR", "risk_score",
                       validation.fold_probability(models, F.col("risk_score"), F.col("fold")).alias("prob"))


def oof_forest_join(scored: DataFrame, spec: fx.MatrixSpec, forest_cells: DataFrame, k: int = preset.FOLDS,
                    seed: int = preset.FOLD_SEED, buckets: int | None = None) -> DataFrame:
    """Attach each row's out-of-fold forest probability by its (fold, inputs, label) cell."""
    inputs = scored.select("isolate_id", "MDR", *forest_inputs(scored, spec))
    rows = validation.stratified_folds(inputs, "MDR", k, seed, buckets, payload=list(FOREST_INPUTS))
    keys = ["fold", *FOREST_INPUTS, "MDR"]
    renamed = forest_cells.select(*[F.col(c).alias(f"_p_{c}") for c in keys], F.col("prob"))
    probs = broadcast_if_small(renamed, MAX_BROADCAST_CELLS)
    cond = [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in keys]
    return rows.join(probs, cond, "inner").select("isolate_id", "fold", "MDR", "prob")


def forest_beside_score(scored: DataFrame, k: int = preset.FOLDS, seed: int = preset.FOLD_SEED) -> DataFrame:
    """(risk_score, prob, MDR, n): how often each score meets each out-of-fold forest probability."""
    spec = fx.matrix_spec(scored)
    cells = fold_input_cells(scored, spec, k, seed, shuffle_partitions(scored.sparkSession))
    keys = ["fold", *FOREST_INPUTS, "MDR"]
    probs = validate_forest(cells, spec, k).select(*(F.col(c).alias(f"of_{c}") for c in keys), "prob")
    counted = cells.groupBy(*keys, "risk_score").agg(F.sum("n").alias("n"))
    joined = counted.join(probs, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in keys])
    return reliable_checkpoint(scored.sparkSession, joined.groupBy("risk_score", "prob", "MDR").agg(F.sum("n").alias("n")))


def bootstrap_intervals(scored: DataFrame, card: Scorecard, draws: int, seed: int, k: int = preset.FOLDS, fold_seed: int = preset.FOLD_SEED) -> DataFrame:
    """Intervals of the outcome % of each tier and of the Brier score of the score model."""
    groups = validation.fold_groups(scored.select("isolate_id", "patient", "MDR", "risk_score"), "MDR", ["risk_score", "patient"], fold_seed)
    cells = reliable_checkpoint(scored.sparkSession, validation.fold_cells(groups, k))
    models = validate_score_model(cells, k).models
    rows = cells.withColumn("tier", card.tier_expr(F.col("risk_score"))).withColumn("prob", validation.fold_probability(models, F.col("risk_score"), F.col("fold")))
    metrics = {t: (F.col("tier") == t, F.col("MDR") * 100.0) for t in card.tier_names}
    metrics["brier"] = (F.lit(True), (F.col("prob") - F.col("MDR")) ** 2)
    return bootstrap.bootstrap_intervals(rows, metrics, draws, seed)


# ---------------------------------------------------------------- dashboard


def validation_summary(scored: DataFrame, card: Scorecard, result: Validation) -> DataFrame:
    """Twelve metric rows as display text: totals, prevalence, range, AUCs, gain, Brier, tier and ICU rates."""
    y = F.col("MDR").cast("double")
    tiers = card.tier_names
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("rate"), F.min("risk_score").alias("lo"),
        F.max("risk_score").alias("hi"),
        *[F.avg(F.when(F.col("risk_tier") == F.lit(t), y)).alias(f"t{i}") for i, t in enumerate(tiers)],
        F.avg(F.when(F.col("ward") == F.lit("ICU"), y)).alias("icu"),
    )

    def num(v, digits):
        return F.lit(None).cast("string") if v is None else F.lit(f"{v:.{digits}f}")

    def pct(c):
        return F.concat(fixed_text(F.col(c) * F.lit(100.0), 1), F.lit("%"))

    gain = None if result.auc_score is None or result.auc_forest is None else 100.0 * (result.auc_forest - result.auc_score)
    rows = [
        ("Total isolates", F.format_number(F.col("n"), 0)),
        ("MDR prevalence", pct("rate")),
        ("Score range", F.concat(F.col("lo").cast("string"), F.lit(" – "), F.col("hi").cast("string"))),
        ("Risk Score AUC", num(result.auc_score, 4)),
        ("Full ML AUC", num(result.auc_forest, 4)),
        ("ML gain over score", F.lit(None).cast("string") if gain is None else F.lit(f"{gain:+.2f} pp")),
        ("Score Brier", num(result.brier_score, 4)),
        *[(f"{t} Risk MDR %", pct(f"t{i}")) for i, t in enumerate(tiers)],
        ("ICU MDR %", pct("icu")),
    ]
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(m).alias("metric"), v.alias("value"))
        for i, (m, v) in enumerate(rows)
    ])))


def coefficient_ranking(spark: SparkSession, fit: FittedScorecard) -> DataFrame:
    return rank_coefficients(fit.coefficient_table(spark))


def dashboard_tables(spark: SparkSession, scored: DataFrame, fit: FittedScorecard, card: Scorecard,
                     result: Validation) -> dict[str, DataFrame]:
    """The data of the nine dashboard panels, one table (or two) per panel."""
    tiers = card.tier_names
    buckets = shuffle_partitions(spark)
    return {
        "coefficients_ranked": coefficient_ranking(spark, fit),
        "tier_vs_overall": reports.tier_vs_overall(scored, tiers),
        "score_histogram": reports.score_histogram(scored, tiers),
        "roc_score": validation.roc_curve(result.score_cells, "prob", weight="n"),
        "roc_forest": validation.roc_curve(result.forest_cells, "prob", weight="n", buckets=buckets),
        "calibration_score": validation.calibration_curve(result.score_cells, weight="n"),
        "calibration_forest": validation.calibration_curve(result.forest_cells, weight="n"),
        "tier_share_crosstab": reports.tier_share_crosstab(scored, tiers),
        "trend_line": reports.trend_line(scored),
        "spearman": reports.spearman(scored),
        "scorecard_table": reports.scorecard_table(scored, card),
        "validation_summary": validation_summary(scored, card, result),
    }


def analysis_run(spark: SparkSession, isolates: DataFrame, classes: Mapping[str, str], out_dir: str,
                 trees: int = preset.FOREST_TREES, max_depth: int = preset.FOREST_DEPTH) -> DataFrame:
    """The whole analysis from the raw extract; writes every output under ``out_dir``.

    Writes the screening, coefficient and tier CSVs, the per-isolate scored rows,
    the saved card bundle and the dashboard tables, and returns the tier summary.
    """
    out = out_dir.rstrip("/")
    # the one pass over the extract: everything after reads these narrow rows
    lab = stored_rows(spark, labelled(isolates, classes).drop(*fx.result_columns(isolates)))
    report = screening.risk_factor_report(screening.contingency_cells(lab))
    write_report_csv(report, f"{out}/univariate_analysis")

    fit = fit_scorecard(fx.indicator_features(lab))
    write_report_csv(fit.coefficient_table(spark), f"{out}/scoring_coefficients", [F.desc("Coef"), F.asc("Feature")])
    scored = score_with_card(lab, fit.card)
    write_rows_csv(scored_rows(scored), f"{out}/patient_risk_scores")
    summary = reports.tier_summary(scored, fit.card.tier_names)
    write_report_csv(summary, f"{out}/tier_summary")

    result = validate(scored, trees=trees, max_depth=max_depth)
    write_report_csv(result.summary, f"{out}/validation")
    card = with_validation(fit.card, result.auc_score, result.auc_forest)
    save_scorecard(spark, card, f"{out}/risk_score_model")
    for name, table in dashboard_tables(spark, scored, fit, card, result).items():
        write_parquet(table, f"{out}/dashboard/{name}")
    return summary

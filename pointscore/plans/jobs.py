"""One job per query: each reads a folder of Parquet tables and returns a DataFrame.

``tables_dir`` holds ``isolates``, ``isolate_feed``, ``drug_catalog`` and
``scorecards`` as ``<name>.parquet``. Jobs that apply a saved card use the card
with the lowest card_id unless one is named. Jobs that must write files write
them to a new folder under the session's shared checkpoint folder (or
``pointscore.output.dir`` when set).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscore import preset
from pointscore.operators import features as fx
from pointscore.operators import feed as feedops
from pointscore.operators import card_comparison, cell_models, episodes, history, reports, screening, surveillance, validation
from pointscore.operators import scorecard as sc
from pointscore.operators.target import merge_into_target, read_target
from pointscore.plans import workflow as wf
from pointscore.session import reliable_checkpoint, run_folder, shuffle_partitions, stored_rows, tasks_for
from pointscore.sources import tables
from pointscore.sources.sinks import write_parquet, write_report_csv, write_rows_csv
from pointscore.streaming.feed_scoring import run_feed_scoring
from pointscore.streaming.history import follow_feed

# ---------------------------------------------------------------- inputs


def isolates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_isolates(spark, tables.table_path(tables_dir, "isolates"))


def result_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isolates for labelling, which only looks for resistant results: a missing-value marker is none, like a NULL."""
    return tables.read_isolates(spark, tables.table_path(tables_dir, "isolates"), mark_missing=False)


def classes(spark: SparkSession, tables_dir: str) -> dict:
    return fx.drug_class_map(tables.read_catalog(spark, tables_dir))


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled isolates without the test-result columns, which nothing after labelling reads."""
    raw = result_texts(spark, tables_dir)
    return wf.labelled(raw, classes(spark, tables_dir)).drop(*fx.result_columns(raw))


#: What cards and the forest are made of and judged by.
MODEL_COLUMNS = ("isolate_id", "MDR", "mo", "ward", "gender", "age", "date", "year")


def labelled_once(spark: SparkSession, tables_dir: str, columns: Sequence[str] = ("*",)) -> DataFrame:
    """``labelled``, or its named columns, written once to the shared checkpoint folder, for jobs that pass over them
    several times: later passes read the narrow labelled rows instead of parsing the extract again."""
    return stored_rows(spark, labelled(spark, tables_dir).select(*columns))


def current_labelled(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """MDR and the named columns, pattern among them if wanted, of the current record of each isolate, after the feed.

    Records are labelled before they are merged, so that no test results are shuffled.
    """
    known = classes(spark, tables_dir)
    batch, messages = (fx.mdr_flag(df, known).withColumn("pattern", surveillance.resistance_pattern(known, df.columns))
                       for df in (isolates(spark, tables_dir), feed(spark, tables_dir)))
    return feedops.current_isolates(batch.select("isolate_id", *columns, "MDR"),
                                    messages.select(*feedops.MESSAGE_COLUMNS, *columns, "MDR"))


def card(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> sc.Scorecard:
    return sc.load_card(tables.read_scorecards(spark, tables_dir), card_id)


def scored_with_card(spark: SparkSession, tables_dir: str, card_id: int | None = None,
                     with_label: bool = True, once: bool = False, more: Sequence[str] = ()) -> tuple[DataFrame, sc.Scorecard]:
    """Isolates scored with a saved card; ``once`` first stores the labelled rows, MODEL_COLUMNS and ``more`` of them."""
    c = card(spark, tables_dir, card_id)
    if with_label:
        base = labelled_once(spark, tables_dir, [*MODEL_COLUMNS, *more]) if once else labelled(spark, tables_dir)
    else:
        base = fx.parse_date_year(isolates(spark, tables_dir))
    return sc.score_with_card(base, c), c


def fitted(spark: SparkSession, tables_dir: str) -> sc.FittedScorecard:
    return sc.fit_scorecard(fx.indicator_features(labelled(spark, tables_dir)))


def coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = sc.indicator_cells(fx.indicator_features(labelled(spark, tables_dir)))
    return sc.logistic_coefficients(cells)


# ---------------------------------------------------------------- sources and features


def read_isolates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return isolates(spark, tables_dir)


def parse_date_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.parse_date_year(isolates(spark, tables_dir)).select("isolate_id", "date", "year")


def select_result_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.select_result_columns(spark, isolates(spark, tables_dir))


def resistant_class_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = fx.resistant_class_count(isolates(spark, tables_dir), classes(spark, tables_dir))
    return df.select("isolate_id", "n_resistant_classes")


def mdr_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = fx.mdr_flag(isolates(spark, tables_dir), classes(spark, tables_dir))
    return df.select("isolate_id", "n_resistant_classes", "MDR")


def age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.age_band(isolates(spark, tables_dir)).select("isolate_id", "age", "age_group")


def era_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.era_band(fx.parse_date_year(isolates(spark, tables_dir))).select("isolate_id", "year", "era")


def gram_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.gram_category(isolates(spark, tables_dir)).select("isolate_id", "mo", "gram")


def indicator_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.indicator_features(isolates(spark, tables_dir)).select("isolate_id", *preset.INDICATORS)


def drug_class_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.drug_class_lookup(isolates(spark, tables_dir), tables.read_catalog(spark, tables_dir))


def result_cell_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.read_table(spark, tables_dir, "isolates")
    return fx.result_cell_audit(raw)


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.one_hot(isolates(spark, tables_dir), "ward")


def zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.zscore(fx.parse_date_year(isolates(spark, tables_dir)), ["age", "year"])


def top_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.top_levels(isolates(spark, tables_dir), "mo", preset.TOP_SPECIES)


def lump_rare_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.lump_rare_levels(isolates(spark, tables_dir)).select("isolate_id", "mo", "sp_grp")


def model_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.model_matrix(isolates(spark, tables_dir))


# ---------------------------------------------------------------- screening


def cohort_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screening.cohort_profile(isolates(spark, tables_dir))


def prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screening.prevalence(labelled(spark, tables_dir))


def level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screening.level_counts(fx.categories(isolates(spark, tables_dir)))


def contingency_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screening.contingency_cells(labelled(spark, tables_dir))


def subgroup_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screening.subgroup_rates(contingency_cells(spark, tables_dir))


def odds_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screening.odds_ratio(contingency_cells(spark, tables_dir))


def chi_square_yates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screening.chi_square_yates(contingency_cells(spark, tables_dir))


def screening_by_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each of the most frequent species versus the rest: size, rate, odds ratio and p."""
    return screening.species_screen(labelled(spark, tables_dir))


def risk_factor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The screening table, also written as one ordered CSV (computed once, then checkpointed)."""
    report = reliable_checkpoint(spark, screening.risk_factor_report(contingency_cells(spark, tables_dir)))
    write_report_csv(report, run_folder(spark, "univariate_analysis"))
    return report


def adjusted_odds_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds ratios of the eight indicators, each adjusted for the others and for repeated patients."""
    rows = fx.indicator_features(labelled(spark, tables_dir)).select("patient", *preset.INDICATORS, "MDR")
    return cell_models.adjusted_odds_ratios(reliable_checkpoint(spark, rows))


# ---------------------------------------------------------------- surveillance


def patient_repeat_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients with several isolates, to see whether a few of them inflate the rates."""
    return surveillance.patient_repeat_profile(labelled(spark, tables_dir))


def antibiogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly cumulative antibiogram of first isolates."""
    return surveillance.antibiogram(isolates(spark, tables_dir))


def empirical_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single drugs and pairs compared for treatment before results are known, per ward."""
    return surveillance.empirical_coverage(isolates(spark, tables_dir))


def corrected_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test result that a later message changed, so that whoever treats the patient can be told."""
    return surveillance.corrected_results(isolates(spark, tables_dir), feed(spark, tables_dir))


def resistance_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a ward has far more resistant isolates of a species than before."""
    return surveillance.resistance_alerts(current_labelled(spark, tables_dir, ["date", "ward", "mo"]))


def prior_resistance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the patient's latest earlier isolate within a year was resistant."""
    return episodes.prior_resistance(labelled(spark, tables_dir))


def infection_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infections instead of samples: a patient's isolates of one species that lie close together."""
    rows = isolates(spark, tables_dir).count()  # known from the files' footers
    return episodes.infection_episodes(current_labelled(spark, tables_dir, ["date", "patient", "mo"]), tasks=tasks_for(spark, rows))


def ward_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Possible transmission: like resistant isolates of several patients, shortly after each other in one ward."""
    return episodes.ward_clusters(current_labelled(spark, tables_dir, ["date", "patient", "ward", "mo", "pattern"]))


def co_resistance_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of drugs that often fail together, to show which alternatives are lost at once."""
    return surveillance.co_resistance_patterns(isolates(spark, tables_dir))


# ---------------------------------------------------------------- scorecard fit


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.balanced_weights(labelled(spark, tables_dir))


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coefficients(spark, tables_dir)


def coefficient_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.coefficient_points(coefficients(spark, tables_dir))


def label_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.label_features(coefficients(spark, tables_dir).select("Feature", "Coef"))


def rank_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.rank_coefficients(fitted(spark, tables_dir).coefficient_table(spark))


def raw_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    fit = fitted(spark, tables_dir)
    return sc.score_with_card(isolates(spark, tables_dir), fit.card).select("isolate_id", "raw_score")


def zero_based_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    fit = fitted(spark, tables_dir)
    scored = sc.score_with_card(isolates(spark, tables_dir), fit.card)
    return scored.select("isolate_id", "raw_score", F.lit(fit.card.score_offset).cast("int").alias("offset"),
                         "risk_score")


def fit_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the card; write coefficients, scored rows, tier summary and the card bundle."""
    lab = labelled_once(spark, tables_dir)
    fit = sc.fit_scorecard(fx.indicator_features(lab))
    out = run_folder(spark, "fit_scorecard")
    table = fit.coefficient_table(spark)
    write_report_csv(table, f"{out}/scoring_coefficients", [F.desc("Coef"), F.asc("Feature")])
    scored = sc.score_with_card(lab, fit.card)
    write_rows_csv(wf.scored_rows(scored), f"{out}/patient_risk_scores")
    write_report_csv(reports.tier_summary(scored, fit.card.tier_names), f"{out}/tier_summary")
    sc.save_scorecard(spark, fit.card, f"{out}/risk_score_model")
    return table


def refit_on_current_isolates(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = current_labelled(spark, tables_dir, ["date", "age", "gender", "ward", "mo"])
    return sc.fit_scorecard(fx.indicator_features(current)).coefficient_table(spark)


# ---------------------------------------------------------------- saved cards


def score_isolates_with_card(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    scored, _ = scored_with_card(spark, tables_dir, card_id, with_label=False)
    return scored.select("isolate_id", "raw_score", "risk_score", "risk_tier")


def export_scored_rows(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    scored, _ = scored_with_card(spark, tables_dir, card_id)
    rows = reliable_checkpoint(spark, wf.scored_rows(scored))
    write_rows_csv(rows, run_folder(spark, "patient_risk_scores"))
    return rows


def cohort_filter(spark: SparkSession, tables_dir: str, card_id: int | None = None, tier: str = "High") -> DataFrame:
    scored, _ = scored_with_card(spark, tables_dir, card_id, with_label=False)
    return reports.cohort_filter(scored, tier)


def score_summary(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    scored, _ = scored_with_card(spark, tables_dir, card_id, with_label=False)
    return reports.score_summary(scored)


def tier_profile(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    scored, c = scored_with_card(spark, tables_dir, card_id)
    return reports.tier_profile(scored, c.tier_names)


def tier_summary(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    scored, c = scored_with_card(spark, tables_dir, card_id)
    return reports.tier_summary(scored, c.tier_names)


def tier_vs_overall(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    scored, c = scored_with_card(spark, tables_dir, card_id)
    return reports.tier_vs_overall(scored, c.tier_names)


def score_histogram(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    scored, c = scored_with_card(spark, tables_dir, card_id, with_label=False)
    return reports.score_histogram(scored, c.tier_names)


def species_tier_mix(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    """Which organisms fill each tier: per species group, the percentage of its isolates per tier."""
    scored, c = scored_with_card(spark, tables_dir, card_id, with_label=False)
    return reports.tier_share_crosstab(fx.lump_rare_levels(scored), c.tier_names, row_col="sp_grp")


def tier_drift_by_year(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    """Whether a saved card still separates risk in later years: tier shares and rates per year."""
    scored, c = scored_with_card(spark, tables_dir, card_id)
    return reports.tier_drift_by_year(scored, c.tier_names)


def tier_trend_test(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    """Whether the resistance rate of each tier really drifts over the years, or only by chance."""
    scored, c = scored_with_card(spark, tables_dir, card_id)
    return reports.tier_trend_test(scored, c.tier_names)


def tier_share_crosstab(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    scored, c = scored_with_card(spark, tables_dir, card_id, with_label=False)
    return reports.tier_share_crosstab(scored, c.tier_names)


def linear_trend(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    scored, _ = scored_with_card(spark, tables_dir, card_id, with_label=False)
    return reports.linear_trend(scored)


def trend_line(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    scored, _ = scored_with_card(spark, tables_dir, card_id, with_label=False)
    return reports.trend_line(scored)


def spearman(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    scored, _ = scored_with_card(spark, tables_dir, card_id, with_label=False)
    return reports.spearman(scored)


def scorecard_table(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    scored, c = scored_with_card(spark, tables_dir, card_id, with_label=False)
    return reports.scorecard_table(scored, c)


def tier_thresholds(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    scored, _ = scored_with_card(spark, tables_dir, card_id, with_label=False)
    return sc.tier_thresholds(scored)


def assign_tier(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    scored, _ = scored_with_card(spark, tables_dir, card_id, with_label=False)
    tiers = sc.fitted_tiers(scored)
    return sc.assign_tier(scored.drop("risk_tier"), tiers).select("isolate_id", "risk_score", "risk_tier")


def roc_auc(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    scored, _ = scored_with_card(spark, tables_dir, card_id)
    return validation.roc_auc(scored, "risk_score")


def roc_curve(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    scored, _ = scored_with_card(spark, tables_dir, card_id)
    return validation.roc_curve(scored, "risk_score")


def pattern_cells(spark: SparkSession, tables_dir: str, lab: DataFrame | None = None) -> DataFrame:
    """All isolates counted by indicator pattern and outcome: what any card knows of them. ``lab`` are the isolates if already labelled."""
    return reliable_checkpoint(spark, sc.indicator_cells(fx.indicator_features(lab or labelled(spark, tables_dir))))


def card_tier_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier sizes, resistance rates and AUCs of all saved cards on the same isolates."""
    return card_comparison.card_tier_comparison(pattern_cells(spark, tables_dir), tables.read_scorecards(spark, tables_dir))


def recalibrated_risk(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    """The probability of resistance at each score of a card, for reading off at the bedside."""
    c = card(spark, tables_dir, card_id)
    return card_comparison.recalibrated_risk(sc.score_with_card(pattern_cells(spark, tables_dir), c, {f: F.col(f) for f in preset.INDICATORS}))


# ---------------------------------------------------------------- validation


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    lab = labelled_once(spark, tables_dir, ["isolate_id", "MDR"])
    return validation.stratified_folds(lab, "MDR", preset.FOLDS, preset.FOLD_SEED)


def _score_validation(spark: SparkSession, tables_dir: str, card_id: int | None = None):
    scored, _ = scored_with_card(spark, tables_dir, card_id, once=True)
    cells = wf.fold_input_cells(scored, None, preset.FOLDS, preset.FOLD_SEED, shuffle_partitions(spark))
    return scored, wf.validate_score_model(cells)


def oof_score_probabilities(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    scored, sv = _score_validation(spark, tables_dir, card_id)
    return wf.oof_score_rows(scored, sv.models)


def brier_score(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    _, sv = _score_validation(spark, tables_dir, card_id)
    return validation.brier_score(sv.cells, weight="n")


def calibration_curve(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    _, sv = _score_validation(spark, tables_dir, card_id)
    return validation.calibration_curve(sv.cells, weight="n")


def card_calibration_by_tier(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    """Per tier of a saved card: mean out-of-fold predicted probability beside the observed rate."""
    scored, c = scored_with_card(spark, tables_dir, card_id, once=True)
    cells = wf.fold_input_cells(scored, None, preset.FOLDS, preset.FOLD_SEED, shuffle_partitions(spark))
    return reports.calibration_by_tier(wf.validate_score_model(cells).cells, c)


def _forest(spark: SparkSession, tables_dir: str):
    lab = labelled_once(spark, tables_dir, MODEL_COLUMNS)
    scored = lab.withColumn("risk_score", F.lit(0))
    spec = fx.matrix_spec(scored)
    cells = wf.fold_input_cells(scored, spec, preset.FOLDS, preset.FOLD_SEED, shuffle_partitions(spark))
    return scored, spec, wf.validate_forest(cells, spec)


def oof_forest_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored, spec, forest_cells = _forest(spark, tables_dir)
    return wf.oof_forest_join(scored, spec, forest_cells)


def forest_calibration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, forest_cells = _forest(spark, tables_dir)
    return validation.calibration_curve(forest_cells, weight="n")


def forest_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, forest_cells = _forest(spark, tables_dir)
    return validation.roc_curve(forest_cells, "prob", weight="n", buckets=shuffle_partitions(spark))


def validate_scorecard(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    """Score model vs forest on shared folds; also writes both models' ROC and calibration tables."""
    scored, _ = scored_with_card(spark, tables_dir, card_id, once=True)
    result = wf.validate(scored)
    out = run_folder(spark, "validation")
    buckets = shuffle_partitions(spark)
    write_parquet(validation.roc_curve(result.score_cells, "prob", weight="n"), f"{out}/roc_score")
    write_parquet(validation.roc_curve(result.forest_cells, "prob", weight="n", buckets=buckets), f"{out}/roc_forest")
    write_parquet(validation.calibration_curve(result.score_cells, weight="n"), f"{out}/calibration_score")
    write_parquet(validation.calibration_curve(result.forest_cells, weight="n"), f"{out}/calibration_forest")
    return result.summary


def decision_curve(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    """From which risk on acting on the score or the forest does more good than treating everyone."""
    scored, _ = scored_with_card(spark, tables_dir, card_id, once=True)
    result = wf.validate(scored)
    return validation.decision_curve(result.score_cells, "score").unionByName(
        validation.decision_curve(result.forest_cells, "forest"))


def auc_difference_test(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    """Whether the forest or another card separates resistant isolates better than a card by more than chance."""
    scored, c = scored_with_card(spark, tables_dir, card_id, once=True)
    cards = card_comparison.card_rivals(pattern_cells(spark, tables_dir, scored), tables.read_scorecards(spark, tables_dir), c.card_id)
    forest = card_comparison.model_rival(wf.forest_beside_score(scored), "forest", shuffle_partitions(spark))
    return card_comparison.auc_difference(cards.unionByName(forest))


def bootstrap_intervals(spark: SparkSession, tables_dir: str, card_id: int | None = None, draws: int = preset.BOOTSTRAP_DRAWS,
                        seed: int = preset.BOOTSTRAP_SEED) -> DataFrame:
    """95% intervals of a card's tier rates and Brier score that allow for patients sampled many times."""
    scored, c = scored_with_card(spark, tables_dir, card_id, once=True, more=["patient"])
    return wf.bootstrap_intervals(scored, c, draws, seed)


def temporal_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How cards made in each year would have done on the isolates of the next."""
    return cell_models.temporal_validation(fx.indicator_features(labelled(spark, tables_dir)))


def validation_summary(spark: SparkSession, tables_dir: str, card_id: int | None = None) -> DataFrame:
    scored, c = scored_with_card(spark, tables_dir, card_id, once=True)
    return wf.validation_summary(scored, c, wf.validate(scored))


def save_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, validate, save the bundle with its true offset, and return it as read back."""
    lab = labelled_once(spark, tables_dir, MODEL_COLUMNS)
    fit = sc.fit_scorecard(fx.indicator_features(lab))
    result = wf.validate(sc.score_with_card(lab, fit.card))
    bundle = sc.with_validation(fit.card, result.auc_score, result.auc_forest)
    path = f"{run_folder(spark, 'scorecard')}/risk_score_model"
    sc.save_scorecard(spark, bundle, path)
    return spark.read.parquet(path).select(*sc.BUNDLE_COLUMNS)


def analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wf.analysis_run(spark, result_texts(spark, tables_dir), classes(spark, tables_dir),
                           run_folder(spark, "analysis"))


# ---------------------------------------------------------------- feed


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_feed(spark, tables.table_path(tables_dir, "isolate_feed"))


def feed_current_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedops.feed_current_records(feed(spark, tables_dir))


def upsert_scored_isolates(spark: SparkSession, tables_dir: str, target: str | None = None,
                           card_id: int | None = None) -> DataFrame:
    """Merge the feed into the table kept at ``target`` and return its scored current rows.

    Later runs with the same folder go on from what it holds; without one a new table is begun.
    """
    target = target or run_folder(spark, "current_isolates")
    merge_into_target(spark, target, feed(spark, tables_dir), isolates(spark, tables_dir))
    state = feedops.live(read_target(spark, target))
    scored = sc.score_with_card(state, card(spark, tables_dir, card_id))
    return scored.select("isolate_id", "source", "last_feed_id", "date", "mo", "raw_score", "risk_score",
                         "risk_tier")


def score_feed_stream(spark: SparkSession, tables_dir: str, folder: str | None = None,
                      card_id: int | None = None) -> DataFrame:
    """Run the scoring stream over the feed until caught up; return its output table.

    ``folder`` keeps the output and the stream's progress: a later run with it scores new messages only.
    """
    base = (folder or run_folder(spark, "feed_scores")).rstrip("/")
    return run_feed_scoring(spark, tables.table_path(tables_dir, "isolate_feed"), card(spark, tables_dir, card_id),
                            f"{base}/output", f"{base}/checkpoint")


def daily_screening_update(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The screening table at the end of every day with a delivery of new, corrected or withdrawn records.

    ``folder`` keeps what later runs need: they read new deliveries only and correct earlier days where one is late.
    """
    known = classes(spark, tables_dir)
    changes = follow_feed(spark, folder or run_folder(spark, "daily_screening"), isolates(spark, tables_dir),
                          tables.table_path(tables_dir, "isolate_feed"), lambda rows: wf.labelled(rows, known),
                          ["ward", "age_group", "gram", "era", "MDR"], history.utc_day())
    return history.daily_screening(changes)


def alerts_from_feed(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Outbreak alerts as the feed comes in: since when each holds and whether later messages have lifted it.

    ``folder`` keeps what later runs need, as in ``daily_screening_update``.
    """
    known = classes(spark, tables_dir)

    def resistant_month(rows: DataFrame) -> DataFrame:
        """Isolates that aren't resistant have no month, so that a correction takes them out of it."""
        return fx.mdr_flag(rows, known).withColumn("month", F.when(F.col("MDR") == 1, F.trunc("date", "month")))

    changes = follow_feed(spark, folder or run_folder(spark, "alerts"), isolates(spark, tables_dir),
                          tables.table_path(tables_dir, "isolate_feed"), resistant_month, ["ward", "mo", "month"], F.col("received_at"))
    return history.alert_history(changes)

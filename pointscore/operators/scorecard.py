"""Scorecard derivation and application.

The logistic fit never touches rows directly: one aggregate reduces the table to
(indicator pattern, label) cells -- at most 2^9 of them whatever the data size --
and MLlib fits the weighted cells. Offset, score range and quantile cuts come
from the same cells (exact ``percentile`` with frequencies), so fitting a card
costs a single scan. Scoring is a projection with the card's literal points.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointscore import preset
from pointscore.functions.numeric import round_half_even
from pointscore.session import collect_bounded

MAX_CARDS = 10_000

FACTOR_TYPE = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("points", T.IntegerType()),
])
TIER_TYPE = T.StructType([
    T.StructField("tier", T.StringType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
])
CARD_SCHEMA = T.StructType([
    T.StructField("card_id", T.LongType()),
    T.StructField("card_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("factors", T.ArrayType(FACTOR_TYPE)),
    T.StructField("score_offset", T.IntegerType()),
    T.StructField("tiers", T.ArrayType(TIER_TYPE)),
    T.StructField("score_min", T.IntegerType()),
    T.StructField("score_max", T.IntegerType()),
    T.StructField("auc_score", T.DoubleType()),
    T.StructField("auc_forest", T.DoubleType()),
    T.StructField("mdr_pct", T.DoubleType()),
])
BUNDLE_COLUMNS = ("factors", "score_offset", "tiers", "score_min", "score_max", "auc_score", "auc_forest", "mdr_pct")


@dataclass(frozen=True)
class Factor:
    feature: str
    label: str | None
    points: int


@dataclass(frozen=True)
class Tier:
    tier: str
    lo: float
    hi: float


@dataclass(frozen=True)
class Scorecard:
    """A points card: per-indicator points, the raw-score offset and tier intervals."""

    factors: tuple[Factor, ...]
    score_offset: int
    tiers: tuple[Tier, ...]
    score_min: int | None = 0
    score_max: int | None = None
    auc_score: float | None = None
    auc_forest: float | None = None
    mdr_pct: float | None = None
    card_id: int | None = None
    card_name: str | None = None
    created_at: datetime | None = field(default=None, compare=False)

    @property
    def points(self) -> dict[str, int]:
        return {f.feature: int(f.points) for f in self.factors}

    @property
    def tier_names(self) -> list[str]:
        return [t.tier for t in self.tiers]

    def raw_score_expr(self, indicators: Mapping[str, Column]) -> Column:
        """Sum of points x indicator over the card's factors; other features add 0."""
        terms = [indicators[f.feature] * F.lit(int(f.points)) for f in self.factors if f.feature in indicators]
        return (reduce(add, terms) if terms else F.lit(0)).cast("int")

    def risk_score_expr(self, raw: Column) -> Column:
        return (raw - F.lit(int(self.score_offset))).cast("int")

    def tier_expr(self, score: Column) -> Column:
        """First tier with lo <= score < hi; below the first lo the first tier, else the last."""
        expr = F.when(score.isNull(), F.lit(None).cast("string"))
        for t in self.tiers:
            expr = expr.when((score >= F.lit(float(t.lo))) & (score < F.lit(float(t.hi))), F.lit(t.tier))
        expr = expr.when(score < F.lit(float(self.tiers[0].lo)), F.lit(self.tiers[0].tier))
        return expr.otherwise(F.lit(self.tiers[-1].tier))

    def as_row(self) -> tuple:
        return (
            self.card_id, self.card_name, self.created_at,
            [(f.feature, f.label, int(f.points)) for f in self.factors],
            int(self.score_offset),
            [(t.tier, float(t.lo), float(t.hi)) for t in self.tiers],
            self.score_min, self.score_max, self.auc_score, self.auc_forest, self.mdr_pct,
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The card as one row in the layout of the saved-cards table."""
        return spark.createDataFrame([self.as_row()], CARD_SCHEMA)

    @classmethod
    def from_row(cls, row) -> "Scorecard":
        d = row.asDict(recursive=True)
        return cls(
            factors=tuple(Factor(f["feature"], f["label"], int(f["points"] or 0)) for f in d["factors"] or []),
            score_offset=int(d["score_offset"]),
            tiers=tuple(Tier(t["tier"], float(t["lo"]), float(t["hi"])) for t in d["tiers"] or []),
            score_min=d.get("score_min"),
            score_max=d.get("score_max"),
            auc_score=d.get("auc_score"),
            auc_forest=d.get("auc_forest"),
            mdr_pct=d.get("mdr_pct"),
            card_id=d.get("card_id"),
            card_name=d.get("card_name"),
            created_at=d.get("created_at"),
        )


def load_cards(cards: DataFrame) -> list[Scorecard]:
    """All saved cards, by card_id (a bounded table of model definitions)."""
    rows = collect_bounded(cards.orderBy("card_id"), MAX_CARDS, "saved scorecards")
    return [Scorecard.from_row(r) for r in rows]


def load_card(cards: DataFrame, card_id: int | None = None) -> Scorecard:
    """One saved card; the lowest card_id when none is named."""
    chosen = cards.orderBy("card_id").limit(1) if card_id is None else cards.where(F.col("card_id") == F.lit(card_id))
    rows = chosen.collect()
    if len(rows) != 1:
        raise ValueError(f"expected one scorecard with card_id {card_id}, found {len(rows)}")
    return Scorecard.from_row(rows[0])


def save_scorecard(spark: SparkSession, card: Scorecard, path: str) -> Scorecard:
    """Write the card as one nested Parquet row, read it back and check equality."""
    card.to_frame(spark).coalesce(1).write.mode("errorifexists").parquet(path)
    back = Scorecard.from_row(spark.read.parquet(path).collect()[0])
    if back != card:
        raise RuntimeError("saved scorecard does not read back unchanged")
    return back


# ---------------------------------------------------------------- scoring


def score_with_card(df: DataFrame, card: Scorecard, indicators: Mapping[str, Column] | None = None) -> DataFrame:
    """Add raw_score, risk_score and risk_tier under a fixed card (a projection)."""
    from pointscore.operators.features import record_indicator_exprs

    ind = indicators if indicators is not None else record_indicator_exprs()
    raw = card.raw_score_expr(ind)
    return (
        df.withColumn("raw_score", raw)
        .withColumn("risk_score", card.risk_score_expr(F.col("raw_score")))
        .withColumn("risk_tier", card.tier_expr(F.col("risk_score")))
    )


# ---------------------------------------------------------------- fitting


def indicator_cells(df: DataFrame, features: Sequence[str] = preset.INDICATORS, label: str = "MDR") -> DataFrame:
    """(indicator pattern, label) -> row count: the sufficient statistics of the fit."""
    return df.groupBy(*features, label).agg(F.count(F.lit(1)).alias("n"))


def class_counts(cells: DataFrame, label: str = "MDR", count_col: str = "n") -> dict[int, int]:
    rows = collect_bounded(cells.groupBy(label).agg(F.sum(count_col).alias("n")), 2, "class counts")
    return {int(r[0]): int(r[1]) for r in rows}


def balanced_weight_expr(counts: Mapping[int, int], label: str = "MDR") -> Column:
    """n / (2 x class size) for each class present."""
    total = sum(counts.values())
    expr = None
    for cls, size in sorted(counts.items()):
        w = F.lit(total / (2.0 * size))
        expr = F.when(F.col(label) == F.lit(cls), w) if expr is None else expr.when(F.col(label) == F.lit(cls), w)
    return expr if expr is not None else F.lit(None).cast("double")


def balanced_weights(df: DataFrame, label: str = "MDR", id_col: str = "isolate_id") -> DataFrame:
    """Per row: weight = n / (2 x rows with the same label); each class sums to n / 2."""
    counts = {int(r[0]): int(r[1]) for r in collect_bounded(df.groupBy(label).count(), 2, "class counts")}
    return df.select(id_col, label, balanced_weight_expr(counts, label).alias("weight"))


def fit_weighted_logistic(cells: DataFrame, features: Sequence[str], label: str, weight_col: str,
                          C: float = preset.LOGISTIC_C, max_iter: int = preset.SCORECARD_MAX_ITER,
                          tol: float = 1e-12) -> tuple[list[float], float]:
    """L2 logistic regression on weighted cells, free unpenalised intercept, unscaled features.

    Minimises C x sum(w x logloss) + 1/2 |beta|^2, which is MLlib's objective with
    regParam = 1 / (C x sum(w)) and no standardisation.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    total_w = cells.agg(F.sum(weight_col)).collect()[0][0] or 0.0
    if total_w <= 0:
        return [0.0] * len(features), 0.0
    # The cells are a few hundred rows at any data size: one partition keeps
    # each optimiser iteration to a single task.
    data = VectorAssembler(inputCols=list(features), outputCol="_x").transform(
        cells.select(*[F.col(f).cast("double") for f in features], F.col(label).cast("double"), weight_col)
        .coalesce(1)
    )
    model = LogisticRegression(
        featuresCol="_x", labelCol=label, weightCol=weight_col,
        regParam=1.0 / (C * float(total_w)), elasticNetParam=0.0, standardization=False,
        fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial",
    ).fit(data)
    return [float(x) for x in model.coefficients.toArray()], float(model.intercept)


def logistic_coefficients(cells: DataFrame, features: Sequence[str] = preset.INDICATORS, label: str = "MDR",
                          C: float = preset.LOGISTIC_C, balanced: bool = True,
                          max_iter: int = preset.SCORECARD_MAX_ITER) -> DataFrame:
    """Class-balanced L2 logistic fit on indicator cells: (Feature, Coef, intercept)."""
    spark = cells.sparkSession
    kept_by_caller = cells.is_cached
    cells = cells.persist()
    try:
        if balanced:
            counts = class_counts(cells, label)
            weighted = cells.withColumn("_w", F.col("n") * balanced_weight_expr(counts, label))
        else:
            weighted = cells.withColumn("_w", F.col("n").cast("double"))
        coefs, intercept = fit_weighted_logistic(weighted, features, label, "_w", C, max_iter)
    finally:
        if not kept_by_caller:
            cells.unpersist()
    return spark.createDataFrame(
        [(f, c, intercept) for f, c in zip(features, coefs)], "Feature string, Coef double, intercept double"
    )


def coefficient_points(coefs: DataFrame, lo: int = preset.POINTS_MIN, hi: int = preset.POINTS_MAX) -> DataFrame:
    """Points = Coef / smallest non-zero |Coef|, rounded half to even, clipped to [lo, hi].

    All-zero coefficients give zero points. The window spans the coefficient
    table only (one row per feature).
    """
    m = F.min(F.when(F.col("Coef") != 0, F.abs(F.col("Coef")))).over(Window.partitionBy())
    clipped = F.least(F.greatest(F.rint(F.col("Coef") / m), F.lit(float(lo))), F.lit(float(hi)))
    pts = F.when(m.isNull() | F.col("Coef").isNull(), F.lit(0.0)).otherwise(clipped)
    return coefs.select("Feature", "Coef", pts.cast("int").alias("Points"))


def label_features(coefs: DataFrame, labels: Mapping[str, str] = preset.FEATURE_LABELS) -> DataFrame:
    """Attach the readable label of each feature (NULL when unknown)."""
    lookup = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    return coefs.withColumn("Label", F.try_element_at(lookup, F.col("Feature")))


def rank_coefficients(table: DataFrame) -> DataFrame:
    """Rank by Coef descending (ties by Feature); above 0 is a risk factor, else protective."""
    order = Window.orderBy(F.desc("Coef"), F.asc("Feature"))
    return table.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "Feature", "Label", "Coef",
        F.when(F.col("Coef") > 0, F.lit("Risk factor")).otherwise(F.lit("Protective")).alias("direction"),
    )


def score_quantile_row(scores: DataFrame, score_col: str, quantiles: Sequence[float],
                       weight_col: str | None = None) -> DataFrame:
    """One row: min, max and exact linearly interpolated quantiles of a score."""
    s = F.col(score_col)
    w = F.col(weight_col) if weight_col else F.lit(1)
    q = F.percentile(s, F.array(*[F.lit(float(x)) for x in quantiles]), w)
    return scores.where(s.isNotNull() & (w > 0)).agg(F.min(s).alias("smin"), F.max(s).alias("smax"), q.alias("q"))


def tiers_from_quantiles(smin: float, smax: float, q: Sequence[float],
                         names: Sequence[str] = preset.TIER_NAMES) -> tuple[Tier, ...]:
    """[min, q1), [q1, q2), ..., [q_last, max + 1)."""
    edges = [float(smin)] + [float(x) for x in q] + [float(smax) + 1.0]
    return tuple(Tier(names[i], edges[i], edges[i + 1]) for i in range(len(names)))


def tier_thresholds(scores: DataFrame, score_col: str = "risk_score",
                    quantiles: Sequence[float] = preset.TIER_QUANTILES,
                    names: Sequence[str] = preset.TIER_NAMES, weight_col: str | None = None) -> DataFrame:
    """The tier intervals fitted on a score column, as rows (tier, lo, hi)."""
    row = score_quantile_row(scores, score_col, quantiles, weight_col)
    edges = [F.col("smin").cast("double")] + [F.col("q")[i] for i in range(len(quantiles))]
    edges.append(F.col("smax").cast("double") + F.lit(1.0))
    structs = [
        F.struct(F.lit(names[i]).alias("tier"), edges[i].alias("lo"), edges[i + 1].alias("hi"))
        for i in range(len(names))
    ]
    return row.select(F.inline(F.array(*structs)))


def fitted_tiers(scores: DataFrame, score_col: str = "risk_score",
                 quantiles: Sequence[float] = preset.TIER_QUANTILES,
                 names: Sequence[str] = preset.TIER_NAMES, weight_col: str | None = None) -> tuple[Tier, ...]:
    r = score_quantile_row(scores, score_col, quantiles, weight_col).collect()[0]
    return tiers_from_quantiles(r["smin"], r["smax"], r["q"], names)


def assign_tier(df: DataFrame, tiers: Sequence[Tier], score_col: str = "risk_score", out: str = "risk_tier") -> DataFrame:
    card = Scorecard(factors=(), score_offset=0, tiers=tuple(tiers))
    return df.withColumn(out, card.tier_expr(F.col(score_col)))


@dataclass(frozen=True)
class FittedScorecard:
    """Result of fitting: coefficient table rows and the card."""

    coefficients: tuple[tuple[str, float, int, str | None], ...]
    intercept: float
    card: Scorecard

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """(Feature, Coef, Points, Label) ordered by Coef descending, ties by Feature."""
        rows = sorted(self.coefficients, key=lambda r: (-r[1], r[0]))
        return spark.createDataFrame(list(rows), "Feature string, Coef double, Points int, Label string")


def fit_scorecard(labelled: DataFrame, features: Sequence[str] = preset.INDICATORS,
                  labels: Mapping[str, str] = preset.FEATURE_LABELS,
                  quantiles: Sequence[float] = preset.TIER_QUANTILES,
                  names: Sequence[str] = preset.TIER_NAMES, C: float = preset.LOGISTIC_C,
                  lo: int = preset.POINTS_MIN, hi: int = preset.POINTS_MAX) -> FittedScorecard:
    """Fit points, offset and tier cuts from a frame with the indicators and ``MDR``.

    One scan builds the cells; everything after works on at most 2^9 rows.
    """
    spark = labelled.sparkSession
    cells = indicator_cells(labelled, features).persist()
    try:
        coefs = logistic_coefficients(cells, features, "MDR", C)
        table = label_features(coefficient_points(coefs, lo, hi), labels)
        rows = table.join(coefs.select("Feature", "intercept"), "Feature").collect()
        intercept = rows[0]["intercept"] if rows else 0.0
        coefficients = tuple((r["Feature"], r["Coef"], int(r["Points"]), r["Label"]) for r in rows)
        factors = tuple(
            Factor(f, lab, p) for f, _, p, lab in sorted(coefficients, key=lambda r: (-r[2], r[0]))
        )
        provisional = Scorecard(factors=factors, score_offset=0, tiers=(Tier("all", 0.0, 1.0),))
        ind = {f: F.col(f) for f in features}
        raw = cells.select(provisional.raw_score_expr(ind).alias("raw"), "n", "MDR")
        stats = raw.agg(
            F.min("raw").alias("smin"), F.max("raw").alias("smax"),
            F.percentile("raw", F.array(*[F.lit(float(q)) for q in quantiles]), F.col("n")).alias("q"),
            (F.sum(F.col("n") * F.col("MDR")) / F.sum("n")).alias("rate"),
        ).collect()[0]
    finally:
        cells.unpersist()
    offset = int(stats["smin"])
    tiers = tiers_from_quantiles(0, stats["smax"] - offset, [x - offset for x in stats["q"]], names)
    rate = stats["rate"]
    card = Scorecard(
        factors=factors, score_offset=offset, tiers=tiers, score_min=0, score_max=int(stats["smax"] - offset),
        mdr_pct=None if rate is None else float(round(rate * 100.0 * 10.0) / 10.0),
        card_name="fitted", created_at=datetime.now().replace(microsecond=0),
    )
    return FittedScorecard(coefficients, intercept, card)


def with_validation(card: Scorecard, auc_score: float | None, auc_forest: float | None) -> Scorecard:
    return replace(card, auc_score=auc_score, auc_forest=auc_forest)

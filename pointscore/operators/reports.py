"""Tables behind the dashboard: tier profiles, histograms, crosstabs, trends.

Per-tier figures use one global aggregate of conditional sums (one partial row
per task), then unfold into one row per tier, so every tier of the card is
present even when empty and no shuffle carries rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointscore import preset
from pointscore.functions.numeric import chi_square_1df_upper_tail, int_text, round_half_even, student_t_two_sided
from pointscore.operators.scorecard import Scorecard
from pointscore.operators.surveillance import known_date

EN_DASH = "–"


def _unfold(row: DataFrame, structs: list[Column]) -> DataFrame:
    return row.select(F.inline(F.array(*structs)))


def score_summary(scored: DataFrame, score: str = "risk_score") -> DataFrame:
    s = F.col(score)
    return scored.agg(
        F.min(s).cast("int").alias("min_score"), F.max(s).cast("int").alias("max_score"),
        F.avg(s.cast("double")).alias("mean_score"), F.stddev_samp(s.cast("double")).alias("sd_score"),
    )


def _tier_aggs(tiers: Sequence[str], tier_col: str, exprs: dict[str, callable]) -> list[Column]:
    aggs = []
    for i, t in enumerate(tiers):
        at = F.col(tier_col) == F.lit(t)
        for name, make in exprs.items():
            aggs.append(make(at).alias(f"_{name}{i}"))
    return aggs


def tier_profile(scored: DataFrame, tiers: Sequence[str], label: str = "MDR") -> DataFrame:
    """Per tier: n, observed score range, outcome percentage (NULL when empty)."""
    s, y = F.col("risk_score"), F.col(label).cast("double")
    row = scored.agg(*_tier_aggs(tiers, "risk_tier", {
        "n": lambda at: F.count_if(at),
        "lo": lambda at: F.min(F.when(at, s)),
        "hi": lambda at: F.max(F.when(at, s)),
        "r": lambda at: F.avg(F.when(at, y)) * F.lit(100.0),
    }))
    return _unfold(row, [
        F.struct(F.lit(t).alias("risk_tier"), F.col(f"_n{i}").alias("n"), F.col(f"_lo{i}").cast("int").alias("min_score"),
                 F.col(f"_hi{i}").cast("int").alias("max_score"), F.col(f"_r{i}").alias("mdr_pct"))
        for i, t in enumerate(tiers)
    ])


def tier_summary(scored: DataFrame, tiers: Sequence[str], label: str = "MDR") -> DataFrame:
    """Per tier in card order: n, rounded outcome %, mean score, mean age (NULL means when empty)."""
    s, y, age = F.col("risk_score").cast("double"), F.col(label).cast("double"), F.col("age").cast("double")
    row = scored.agg(*_tier_aggs(tiers, "risk_tier", {
        "n": lambda at: F.count_if(at),
        "r": lambda at: F.avg(F.when(at, y)) * F.lit(100.0),
        "s": lambda at: F.avg(F.when(at, s)),
        "a": lambda at: F.avg(F.when(at, age)),
    }))
    return _unfold(row, [
        F.struct(F.lit(t).alias("risk_tier"), F.col(f"_n{i}").alias("n"),
                 round_half_even(F.col(f"_r{i}"), 1).alias("mdr_pct"),
                 F.col(f"_s{i}").alias("mean_score"), F.col(f"_a{i}").alias("mean_age"))
        for i, t in enumerate(tiers)
    ])


def tier_vs_overall(scored: DataFrame, tiers: Sequence[str], label: str = "MDR") -> DataFrame:
    """Per tier: n, share of all rows, outcome % in the tier and overall (unrounded)."""
    y = F.col(label).cast("double")
    row = scored.agg(
        F.count(F.lit(1)).alias("_total"), (F.avg(y) * F.lit(100.0)).alias("_overall"),
        *_tier_aggs(tiers, "risk_tier", {
            "n": lambda at: F.count_if(at),
            "r": lambda at: F.avg(F.when(at, y)) * F.lit(100.0),
        }),
    )
    return _unfold(row, [
        F.struct(F.lit(t).alias("risk_tier"), F.col(f"_n{i}").alias("n"),
                 F.try_divide(F.col(f"_n{i}") * F.lit(100.0), F.col("_total").cast("double")).alias("share_pct"),
                 F.col(f"_r{i}").alias("mdr_pct"), F.col("_overall").alias("overall_mdr_pct"))
        for i, t in enumerate(tiers)
    ])


def score_histogram(scored: DataFrame, tiers: Sequence[str], bins: int = preset.HISTOGRAM_BINS) -> DataFrame:
    """Per non-empty tier: ``bins`` equal-width bins over the tier's own score range.

    Bin i holds edge(i-1) <= s < edge(i), the last also s = max; a constant tier
    spans its value +- 0.5. Edges are lo + i x (hi - lo) / bins in doubles.
    """
    s = F.col("risk_score").cast("double")
    ranges = scored.groupBy("risk_tier").agg(F.min(s).alias("lo"), F.max(s).alias("hi")).collect()
    spans = {}
    for r in ranges:
        if r["risk_tier"] not in tiers:
            continue
        lo, hi = float(r["lo"]), float(r["hi"])
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        spans[r["risk_tier"]] = [lo + i * (hi - lo) / bins for i in range(bins + 1)]
    if not spans:
        return scored.sparkSession.createDataFrame([], "risk_tier string, bin int, bin_lo double, bin_hi double, n bigint")
    present = [t for t in tiers if t in spans]
    bin_expr = None
    for t in present:
        edges = spans[t]
        b = F.lit(1)
        for e in edges[1:-1]:
            b = b + F.when(s >= F.lit(e), F.lit(1)).otherwise(F.lit(0))
        cond = F.col("risk_tier") == F.lit(t)
        bin_expr = F.when(cond, b) if bin_expr is None else bin_expr.when(cond, b)
    aggs = [
        F.count_if((F.col("risk_tier") == F.lit(t)) & (F.col("_bin") == F.lit(i))).alias(f"_n{ti}_{i}")
        for ti, t in enumerate(present) for i in range(1, bins + 1)
    ]
    row = scored.select("risk_tier", bin_expr.alias("_bin")).agg(*aggs)
    return _unfold(row, [
        F.struct(F.lit(t).alias("risk_tier"), F.lit(i).alias("bin"), F.lit(spans[t][i - 1]).alias("bin_lo"),
                 F.lit(spans[t][i]).alias("bin_hi"), F.col(f"_n{ti}_{i}").alias("n"))
        for ti, t in enumerate(present) for i in range(1, bins + 1)
    ])


def tier_share_crosstab(scored: DataFrame, tiers: Sequence[str], row_col: str = "ward") -> DataFrame:
    """Per observed (non-NULL) row level (ward by default) and tier: percentage of the level's rows."""
    per = scored.where(F.col(row_col).isNotNull()).groupBy(row_col).agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col("risk_tier") == F.lit(t)).alias(f"_n{i}") for i, t in enumerate(tiers)],
    )
    return per.select(F.col(row_col), F.inline(F.array(*[
        F.struct(F.lit(t).alias("risk_tier"), (F.col(f"_n{i}") * F.lit(100.0) / F.col("_total")).alias("pct"))
        for i, t in enumerate(tiers)
    ])))


def _trend_aggs(x: str, y: str) -> list[Column]:
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    return [
        F.count(xs).alias("n"), F.covar_pop(xs, ys).alias("_cxy"), F.var_pop(xs).alias("_vx"),
        F.avg(xs).alias("_mx"), F.avg(ys).alias("_my"), F.min(xs).alias("_lo"), F.max(xs).alias("_hi"),
    ]


def _slope() -> Column:
    return F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx"))


def linear_trend(scored: DataFrame, x: str = "age", y: str = "risk_score") -> DataFrame:
    """Least-squares line y = intercept + slope x over rows with non-NULL x.

    Fewer than two distinct x give a zero variance and NULL slope and intercept.
    """
    agg = scored.where(F.col(x).isNotNull()).agg(*_trend_aggs(x, y))
    return agg.select("n", _slope().alias("slope"), (F.col("_my") - _slope() * F.col("_mx")).alias("intercept"))


def trend_line(scored: DataFrame, x: str = "age", y: str = "risk_score", points: int = preset.TREND_POINTS) -> DataFrame:
    """Fitted values at ``points`` evenly spaced x over the observed range, both ends exact."""
    agg = scored.where(F.col(x).isNotNull()).agg(*_trend_aggs(x, y))
    i = F.col("i")
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    at = F.when(i == F.lit(points - 1), F.col("_hi")).otherwise(F.col("_lo") + i.cast("double") * step)
    intercept = F.col("_my") - _slope() * F.col("_mx")
    return (
        agg.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .select(i.cast("int").alias("i"), at.alias("age"), (intercept + _slope() * at).alias("fitted"))
    )


def spearman(scored: DataFrame, x: str = "age", y: str = "risk_score") -> DataFrame:
    """Spearman rank correlation of x and y (mid-ranks for ties) and its two-sided p.

    Ranks come from the distinct values of each column and the correlation from
    the (x, y) pair counts, so no row-level sort or join is needed; the pair
    aggregate appears three times in the plan and its exchange is reused.
    """
    pairs = scored.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(
        F.col(x).alias("_x"), F.col(y).alias("_y")).agg(F.count(F.lit(1)).alias("_w"))

    def mid_ranks(col: str) -> DataFrame:
        counts = pairs.groupBy(col).agg(F.sum("_w").alias("_c"))
        w = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
        return counts.select(col, (F.sum("_c").over(w) - (F.col("_c") - F.lit(1)) / F.lit(2.0)).alias(f"r{col}"))

    ranked = pairs.join(mid_ranks("_x"), "_x").join(mid_ranks("_y"), "_y")
    n = F.sum("_w").over(Window.partitionBy())
    centre = (n.cast("double") + F.lit(1.0)) / F.lit(2.0)
    dev = ranked.select("_w", (F.col("r_x") - centre).alias("dx"), (F.col("r_y") - centre).alias("dy"))
    agg = dev.agg(
        F.sum("_w").alias("n"),
        F.sum(F.col("_w") * F.col("dx") * F.col("dy")).alias("sxy"),
        F.sum(F.col("_w") * F.col("dx") * F.col("dx")).alias("sxx"),
        F.sum(F.col("_w") * F.col("dy") * F.col("dy")).alias("syy"),
    )
    rho = F.when((F.col("n") >= 3) & (F.col("sxx") > 0) & (F.col("syy") > 0),
                 F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    # Clamp rounding overshoot; greatest/least skip NULLs, so leave an undefined rho NULL.
    rho = F.when(rho.isNotNull(), F.least(F.greatest(rho, F.lit(-1.0)), F.lit(1.0)))
    out = agg.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), rho.alias("rho"))
    dof = (F.col("n") - F.lit(2)).cast("double")
    t = F.col("rho") * F.sqrt(dof / (F.lit(1.0) - F.col("rho") * F.col("rho")))
    p = F.when(F.col("rho").isNull(), F.lit(None).cast("double")).when(
        F.abs(F.col("rho")) >= F.lit(1.0), F.lit(0.0)).otherwise(student_t_two_sided(t, dof))
    return out.select("n", "rho", p.alias("p"))


def scorecard_table(scored: DataFrame, card: Scorecard) -> DataFrame:
    """Bedside table: factors by points (signed text), total score range, tier ranges."""
    factors = sorted(card.factors, key=lambda f: (-f.points, f.label or ""))
    items = [(f.label, f"+{f.points}" if f.points > 0 else str(f.points)) for f in factors]
    s = F.col("risk_score")
    rng = scored.agg(F.min(s).alias("_lo"), F.max(s).alias("_hi"))
    cuts = [int_text(F.lit(float(t.lo))) for t in card.tiers[1:4]]
    rows = [F.struct(F.lit(a).alias("item"), F.lit(b).alias("points")) for a, b in items]
    rows.append(F.struct(F.lit("TOTAL SCORE").alias("item"),
                         F.concat(F.col("_lo").cast("string"), F.lit(EN_DASH), F.col("_hi").cast("string")).alias("points")))
    if len(cuts) == 3:
        c1, c2, c3 = cuts
        rows += [
            F.struct(F.lit("Low Risk").alias("item"), F.concat(F.lit("< "), c1, F.lit(" pts")).alias("points")),
            F.struct(F.lit("Moderate Risk").alias("item"), F.concat(c1, F.lit(EN_DASH), c2, F.lit(" pts")).alias("points")),
            F.struct(F.lit("High Risk").alias("item"), F.concat(c2, F.lit(EN_DASH), c3, F.lit(" pts")).alias("points")),
            F.struct(F.lit("Critical Risk").alias("item"), F.concat(F.lit("≥ "), c3, F.lit(" pts")).alias("points")),
        ]
    indexed = [F.struct(F.lit(i + 1).alias("position"), r["item"].alias("item"), r["points"].alias("points"))
               for i, r in enumerate(rows)]
    return _unfold(rng, indexed)


def cohort_filter(scored: DataFrame, tier: str = "High") -> DataFrame:
    return scored.where(F.col("risk_tier") == F.lit(tier)).select("isolate_id", "age", "risk_score")


def tier_drift_by_year(scored: DataFrame, tiers: Sequence[str], label: str = "MDR",
                       year: str = "year") -> DataFrame:
    """Per sample year and tier: n, share of that year's isolates and outcome %.

    One grouped aggregate by year (map-side combined, so a hot year is one
    partial row per task) carries every tier's conditional counts; the row is
    then unfolded per tier, so each tier appears for each observed year (n 0,
    NULL rate when empty). Isolates without a year form the NULL year.
    """
    y = F.col(label).cast("double")
    per_year = scored.groupBy(F.col(year).alias("year")).agg(
        F.count(F.lit(1)).alias("_total"),
        *_tier_aggs(tiers, "risk_tier", {
            "n": lambda at: F.count_if(at),
            "r": lambda at: F.avg(F.when(at, y)) * F.lit(100.0),
        }),
    )
    return per_year.select("year", F.inline(F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(t).alias("risk_tier"), F.col(f"_n{i}").alias("n"),
                 F.try_divide(F.col(f"_n{i}") * F.lit(100.0), F.col("_total").cast("double")).alias("share_pct"),
                 F.col(f"_r{i}").alias("mdr_pct"))
        for i, t in enumerate(tiers)
    ]))).orderBy(F.asc_nulls_last("year"), "_pos").drop("_pos")


def tier_trend_test(scored: DataFrame, tiers: Sequence[str], label: str = "MDR", year: str = "year") -> DataFrame:
    """Per tier: the slope of the outcome % over sample years and a chi-square test for trend.

    Rows without a sample date don't count. A tier of fewer than two years or of a single outcome
    can't be tested: its chi2 is NULL and its p 1.
    """
    x, y = F.col(year).cast("double"), F.col(label).cast("double")
    row = scored.where(known_date().isNotNull()).agg(*_tier_aggs(tiers, "risk_tier", {
        "n": lambda at: F.count_if(at),
        "c": lambda at: F.covar_pop(F.when(at, x), F.when(at, y)),
        "x": lambda at: F.var_pop(F.when(at, x)),
        "y": lambda at: F.var_pop(F.when(at, y)),
    }))
    return _unfold(row, [
        F.struct(F.lit(t).alias("risk_tier"), F.col(f"_n{i}").alias("n"),
                 F.when(F.col(f"_x{i}") > 0, F.lit(100.0) * F.col(f"_c{i}") / F.col(f"_x{i}")).alias("slope_pp"),
                 F.when((F.col(f"_x{i}") > 0) & (F.col(f"_y{i}") > 0),
                        F.col(f"_n{i}") * F.col(f"_c{i}") * F.col(f"_c{i}") / (F.col(f"_x{i}") * F.col(f"_y{i}"))).alias("chi2"))
        for i, t in enumerate(tiers)
    ]).withColumn("p", F.when(F.col("chi2").isNull(), F.lit(1.0)).otherwise(chi_square_1df_upper_tail(F.col("chi2"))))


def calibration_by_tier(cells: DataFrame, card: Scorecard, weight: str = "n", label: str = "MDR",
                        score: str = "risk_score", prob: str = "prob") -> DataFrame:
    """Per tier of a card: n, mean predicted probability, observed rate and their gap.

    ``cells`` holds out-of-fold probabilities per (score, label) cell with a copy
    count; one global aggregate of conditional weighted sums gives every tier.
    """
    w, y, p = F.col(weight).cast("double"), F.col(label).cast("double"), F.col(prob)
    tiers = card.tier_names
    row = cells.withColumn("_tier", card.tier_expr(F.col(score))).agg(*_tier_aggs(tiers, "_tier", {
        "n": lambda at: F.coalesce(F.sum(F.when(at, w)), F.lit(0.0)),
        "p": lambda at: F.sum(F.when(at, w * p)),
        "y": lambda at: F.sum(F.when(at, w * y)),
    }))
    mean_p = [F.try_divide(F.col(f"_p{i}"), F.col(f"_n{i}")) for i in range(len(tiers))]
    rate = [F.try_divide(F.col(f"_y{i}"), F.col(f"_n{i}")) for i in range(len(tiers))]
    return _unfold(row, [
        F.struct(F.lit(t).alias("risk_tier"), F.col(f"_n{i}").cast("bigint").alias("n"),
                 mean_p[i].alias("mean_predicted"), rate[i].alias("observed_rate"),
                 (mean_p[i] - rate[i]).alias("gap"))
        for i, t in enumerate(tiers)
    ])

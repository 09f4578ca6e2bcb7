"""Univariate screening of risk factors against the binary outcome.

All 14 level-versus-rest tables come from ONE global aggregate of conditional
counts: each partition emits a single partial row, so the shuffle is one row per
task whatever the data size, and hot levels cost nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointscore import preset
from pointscore.functions.numeric import chi_square_1df_upper_tail, round_half_even
from pointscore.operators.features import top_level_values

# (report text, column, levels in report order) of the screened variables.
SCREENED = (
    ("Ward", "ward", preset.WARDS),
    ("Age group", "age_group", tuple(b[2] for b in preset.AGE_BANDS)),
    ("Gram stain", "gram", preset.GRAM_LEVELS),
    ("Era", "era", tuple(b[2] for b in preset.ERA_BANDS)),
)
# Variables whose report rows carry an odds ratio.
WITH_ODDS_RATIO = ("Ward", "Gram stain")


def _levels(screened) -> list[tuple[str, str, str]]:
    return [(var, col, lvl) for var, col, levels in screened for lvl in levels]


def level_totals(df: DataFrame, label: str = "MDR", screened=SCREENED, copies: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """One row (per value of ``by``) with the number of rows and positives, in all and at each screened level.

    ``copies`` names a column that says how often a row counts.
    """
    y = F.col(label)
    count = F.count_if if copies is None else lambda fits: F.coalesce(F.sum(F.when(fits, F.col(copies))), F.lit(0))
    aggs = [count(F.lit(True)).alias("_n"), count(y == F.lit(1)).alias("_p")]
    for i, (_, col, lvl) in enumerate(_levels(screened)):
        at = F.col(col) == F.lit(lvl)
        aggs.append(count(at & (y == F.lit(1))).alias(f"_a{i}"))
        aggs.append(count(at & (y == F.lit(0))).alias(f"_b{i}"))
    return df.groupBy(*by).agg(*aggs)


def cells_from_totals(totals: DataFrame, screened=SCREENED, by: Sequence[str] = ()) -> DataFrame:
    """The totals of ``level_totals`` as one row a, b, c, d per screened level."""
    rows = [
        F.struct(
            F.lit(var).alias("Variable"),
            F.lit(lvl).alias("Category"),
            F.col(f"_a{i}").alias("a"),
            F.col(f"_b{i}").alias("b"),
            (F.col("_p") - F.col(f"_a{i}")).alias("c"),
            (F.col("_n") - F.col("_p") - F.col(f"_b{i}")).alias("d"),
        )
        for i, (var, _, lvl) in enumerate(_levels(screened))
    ]
    return totals.select(*by, F.inline(F.array(*rows)))


def contingency_cells(df: DataFrame, label: str = "MDR", screened=SCREENED) -> DataFrame:
    """Level-versus-rest 2x2 counts a, b, c, d for every screened level.

    a/b: rows at the level with label 1/0; c/d: every other row (NULL level
    included) with label 1/0, so a + b + c + d is always the row count.
    """
    return cells_from_totals(level_totals(df, label, screened), screened)


def subgroup_rates(cells: DataFrame) -> DataFrame:
    """Size and outcome percentage (unrounded) of each level."""
    n = F.col("a") + F.col("b")
    return cells.select(
        "Variable", "Category", n.alias("n"),
        F.try_divide(F.col("a").cast("double") * F.lit(100.0), n.cast("double")).alias("MDR_pct"),
    )


def odds_ratio_exprs(z: float = 1.96) -> tuple[Column, Column, Column]:
    """Odds ratio ad/bc with a log-scale interval, no zero-cell correction.

    b or c zero: all undefined; otherwise a or d zero: OR 0, lower 0, upper undefined.
    """
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    undefined = (b == 0) | (c == 0)
    degenerate = (a == 0) | (d == 0)
    ratio = (a * d) / (b * c)
    se = F.sqrt(F.try_divide(F.lit(1.0), a) + F.try_divide(F.lit(1.0), b)
                + F.try_divide(F.lit(1.0), c) + F.try_divide(F.lit(1.0), d))
    null = F.lit(None).cast("double")
    or_ = F.when(undefined, null).when(degenerate, F.lit(0.0)).otherwise(ratio)
    lo = F.when(undefined, null).when(degenerate, F.lit(0.0)).otherwise(ratio * F.exp(-F.lit(z) * se))
    hi = F.when(undefined | degenerate, null).otherwise(ratio * F.exp(F.lit(z) * se))
    return or_, lo, hi


def odds_ratio(cells: DataFrame, z: float = 1.96) -> DataFrame:
    or_, lo, hi = odds_ratio_exprs(z)
    return cells.select("Variable", "Category", or_.alias("OR"), lo.alias("CI_lo"), hi.alias("CI_hi"))


def chi_square_exprs() -> tuple[Column, Column]:
    """Yates-corrected chi-square of a 2x2 table and its upper-tail p (1 df).

    An empty margin gives an undefined statistic and p = 1.
    """
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    n = a + b + c + d
    margins = (a + b) * (c + d) * (a + c) * (b + d)
    excess = F.greatest(F.abs(a * d - b * c) - n / F.lit(2.0), F.lit(0.0))
    chi2 = F.when(margins == 0, F.lit(None).cast("double")).otherwise(n * excess * excess / margins)
    p = F.when(margins == 0, F.lit(1.0)).otherwise(chi_square_1df_upper_tail(chi2))
    return chi2, p


def chi_square_yates(cells: DataFrame) -> DataFrame:
    chi2, p = chi_square_exprs()
    return cells.select("Variable", "Category", chi2.alias("chi2"), p.alias("p"))


def risk_factor_report(cells: DataFrame, with_odds_ratio: Sequence[str] = WITH_ODDS_RATIO,
                       screened=SCREENED, by: Sequence[str] = ()) -> DataFrame:
    """The screening table (one per value of ``by``): size, rounded rate, odds ratio (where screened) and p."""
    n = F.col("a") + F.col("b")
    pct = F.try_divide(F.col("a").cast("double") * F.lit(100.0), n.cast("double"))
    or_, lo, hi = odds_ratio_exprs()
    _, p = chi_square_exprs()
    has_or = F.col("Variable").isin(list(with_odds_ratio))
    null = F.lit(None).cast("double")
    order = {(var, lvl): i for i, (var, _, lvl) in enumerate(_levels(screened))}
    pos = F.create_map(*[x for (var, lvl), i in order.items() for x in (F.lit(f"{var}\u0000{lvl}"), F.lit(i))])
    return (
        cells.select(
            *by,
            "Variable",
            "Category",
            n.alias("n"),
            round_half_even(pct, 1).alias("MDR_pct"),
            F.when(has_or, round_half_even(or_, 2)).otherwise(null).alias("OR"),
            F.when(has_or, round_half_even(lo, 2)).otherwise(null).alias("CI_lo"),
            F.when(has_or, round_half_even(hi, 2)).otherwise(null).alias("CI_hi"),
            round_half_even(p, 4).alias("p"),
            pos[F.concat_ws("\u0000", "Variable", "Category")].alias("_order"),
        )
        .orderBy(*by, "_order")
        .drop("_order")
    )


def level_counts(df: DataFrame, declared=None) -> DataFrame:
    """Rows per level of age group, ward, Gram group and era.

    Declared bands always appear (0 when empty); ward and Gram list the observed
    non-NULL values. NULL levels are not counted.
    """
    declared = declared or {
        "age_group": [b[2] for b in preset.AGE_BANDS],
        "era": [b[2] for b in preset.ERA_BANDS],
    }
    variables = ["age_group", "ward", "gram", "era"]
    long = (
        df.select(*[F.col(v).cast("string") for v in variables])
        .unpivot([], variables, "variable", "level")
        .where(F.col("level").isNotNull())
        .select("variable", "level", F.lit(1).alias("w"))
    )
    grid = df.sparkSession.createDataFrame(
        [(v, lvl, 0) for v, levels in declared.items() for lvl in levels], "variable string, level string, w int"
    )
    return long.unionByName(grid).groupBy("variable", "level").agg(F.sum("w").cast("bigint").alias("n"))


def cohort_profile(df: DataFrame, species_col: str = "mo") -> DataFrame:
    """Row count and number of distinct non-NULL species codes."""
    return df.agg(
        F.count(F.lit(1)).alias("n_isolates"),
        F.count_distinct(F.col(species_col)).alias("n_species"),
    )


def prevalence(df: DataFrame, label: str = "MDR") -> DataFrame:
    """Row count, positives and positive percentage (NULL on an empty table)."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.col(label)), F.lit(0)).cast("bigint").alias("positives"),
        (F.avg(F.col(label).cast("double")) * F.lit(100.0)).alias("mdr_pct"),
    )


def species_screen(df: DataFrame, label: str = "MDR", col: str = "mo", k: int = preset.TOP_SPECIES,
                   variable: str = "Species") -> DataFrame:
    """The screening table for the k most frequent species codes, each versus the rest.

    Only the k codes reach the driver; the counts come from the same single
    global aggregate as the other screens, so a hot species costs nothing extra.
    Rows are in frequency order, with odds ratios.
    """
    screened = ((variable, col, tuple(top_level_values(df, col, k))),)
    cells = contingency_cells(df, label, screened)
    return risk_factor_report(cells, with_odds_ratio=(variable,), screened=screened)

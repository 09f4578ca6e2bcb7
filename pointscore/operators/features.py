"""Per-isolate derivations: outcome, categories, indicators and encodings.

All row-level work is a projection of native expressions (no shuffle). Lookups
that parameterise an expression (drug classes, kept species, observed wards,
means and deviations) are tiny and are read to the driver with a size check.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointscore import preset
from pointscore.functions.bands import list_group, right_closed_band
from pointscore.functions.numeric import flag
from pointscore.session import broadcast_if_small, collect_bounded, reliable_checkpoint

MAX_CATALOG_ROWS = 100_000
MAX_LEVELS = 10_000


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


# ---------------------------------------------------------------- columns


def result_columns(df: DataFrame, metadata: Sequence[str] = preset.METADATA_COLUMNS) -> list[str]:
    """Names of the test-result columns: every non-metadata column, in table order."""
    meta = set(metadata)
    return [c for c in df.columns if c not in meta]


def select_result_columns(spark: SparkSession, df: DataFrame,
                          metadata: Sequence[str] = preset.METADATA_COLUMNS) -> DataFrame:
    """One row per test-result column: 1-based position and exact name (schema only)."""
    names = result_columns(df, metadata)
    schema = T.StructType([
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
    ])
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], schema)


def parse_date_year(df: DataFrame, date_col: str = "date", out: str = "year") -> DataFrame:
    """Add the calendar year of the sample date (NULL date gives NULL)."""
    return df.withColumn(out, F.year(_c(date_col)).cast("int"))


# ---------------------------------------------------------------- outcome


def drug_class_map(catalog: DataFrame, code_col: str = "drug_code", class_col: str = "drug_class") -> dict:
    """Drug code -> class from a catalogue table (bounded lookup, read once)."""
    rows = collect_bounded(catalog.select(code_col, class_col), MAX_CATALOG_ROWS, "drug catalogue")
    return {r[0]: r[1] for r in rows if r[0] is not None}


def preset_class_map() -> dict:
    return {drug: cls for cls, drugs in preset.DRUG_CLASSES.items() for drug in drugs}


def resistant_class_count_expr(columns: Sequence[str], classes: Mapping[str, str],
                               resistant: str = preset.RESISTANT) -> Column:
    """Number of distinct classes with at least one cell exactly equal to ``resistant``."""
    by_class: dict[str, list[str]] = defaultdict(list)
    for c in columns:
        if c in classes:
            by_class[classes[c]].append(c)
    terms = [
        flag(reduce(or_, [_c(c).eqNullSafe(F.lit(resistant)) for c in cols]))
        for _, cols in sorted(by_class.items())
    ]
    if not terms:
        return F.lit(0)
    return reduce(add, terms).cast("int")


def resistant_class_count(df: DataFrame, classes: Mapping[str, str],
                          out: str = "n_resistant_classes") -> DataFrame:
    """Add the count of distinct resistant classes per row (unmapped columns ignored)."""
    return df.withColumn(out, resistant_class_count_expr(result_columns(df), classes))


def mdr_flag(df: DataFrame, classes: Mapping[str, str], min_classes: int = preset.MDR_MIN_CLASSES) -> DataFrame:
    """Add ``n_resistant_classes`` and ``MDR`` = 1 when at least ``min_classes`` classes are resistant."""
    counted = resistant_class_count(df, classes)
    return counted.withColumn("MDR", flag(F.col("n_resistant_classes") >= F.lit(min_classes)))


def drug_class_lookup(df: DataFrame, catalog: DataFrame, id_col: str = "isolate_id",
                      resistant: str = preset.RESISTANT) -> DataFrame:
    """Long form of the resistant results: one row per (row, resistant catalogued drug)."""
    drugs = result_columns(df)
    long = (
        df.select(_c(id_col), *[_c(d) for d in drugs])
        .unpivot([id_col], drugs, "drug", "cell")
        .where(F.col("cell") == F.lit(resistant))
    )
    cat = catalog.select(F.col("drug_code").alias("drug"), F.col("drug_class"))
    return long.join(broadcast_if_small(cat, MAX_CATALOG_ROWS), "drug", "inner").select(id_col, "drug", "drug_class")


def result_cell_audit(df: DataFrame) -> DataFrame:
    """Frequency of every exact cell text per test-result column, NULL included."""
    drugs = result_columns(df)
    long = df.select(*[_c(d) for d in drugs]).unpivot([], drugs, "drug", "cell")
    counts = long.groupBy("drug", "cell").agg(F.count(F.lit(1)).alias("n"))
    valid = list(preset.VALID_RESULTS) + list(preset.MISSING_MARKERS)
    return counts.select(
        "drug",
        "cell",
        "n",
        F.coalesce(F.col("cell") == F.lit(preset.RESISTANT), F.lit(False)).alias("counts_as_resistant"),
        (F.col("cell").isNull() | F.col("cell").isin(valid)).alias("valid"),
    )


# ---------------------------------------------------------------- categories


def age_band(df: DataFrame, bands=preset.AGE_BANDS, col: str = "age", out: str = "age_group") -> DataFrame:
    return df.withColumn(out, right_closed_band(_c(col), bands))


def era_band(df: DataFrame, bands=preset.ERA_BANDS, col: str = "year", out: str = "era") -> DataFrame:
    return df.withColumn(out, right_closed_band(_c(col), bands))


def gram_expr(col: Column) -> Column:
    return list_group(
        col,
        [(preset.GRAM_NEGATIVE_LABEL, preset.GRAM_NEGATIVE), (preset.GRAM_POSITIVE_LABEL, preset.GRAM_POSITIVE)],
        preset.GRAM_OTHER_LABEL,
    )


def gram_category(df: DataFrame, col: str = "mo", out: str = "gram") -> DataFrame:
    return df.withColumn(out, gram_expr(_c(col)))


def categories(df: DataFrame) -> DataFrame:
    """Add year, age_group, era and gram."""
    with_year = df if "year" in df.columns else parse_date_year(df)
    return gram_category(era_band(age_band(with_year)))


# ---------------------------------------------------------------- indicators


def indicator_exprs(age: Column, ward: Column, mo: Column, gender: Column, year: Column) -> dict[str, Column]:
    """The eight 0/1 scorecard indicators; a NULL input gives 0."""
    return {
        "age_60plus": flag(age >= F.lit(60)),
        "age_75plus": flag(age >= F.lit(75)),
        "ward_ICU": flag(ward == F.lit("ICU")),
        "ward_Clinical": flag(ward == F.lit("Clinical")),
        "gram_neg": flag(gram_expr(mo) == F.lit(preset.GRAM_NEGATIVE_LABEL)),
        "male": flag(gender == F.lit("M")),
        "era_recent": flag(year >= F.lit(2012)),
        "era_mid": flag((year >= F.lit(2007)) & (year < F.lit(2012))),
    }


def record_indicator_exprs(date_col: str = "date") -> dict[str, Column]:
    return indicator_exprs(F.col("age"), F.col("ward"), F.col("mo"), F.col("gender"), F.year(_c(date_col)))


def indicator_features(df: DataFrame) -> DataFrame:
    """Add the eight indicators from age, ward, species, gender and sample date."""
    exprs = record_indicator_exprs()
    return df.select("*", *[e.alias(name) for name, e in exprs.items()])


# ---------------------------------------------------------------- encodings


def observed_levels(df: DataFrame, col: str, max_levels: int = MAX_LEVELS) -> list[str]:
    """Distinct non-NULL values of a column, ascending (bounded lookup)."""
    rows = collect_bounded(
        df.where(_c(col).isNotNull()).select(_c(col).alias("v")).distinct().orderBy("v"),
        max_levels,
        f"levels of {col}",
    )
    return [r[0] for r in rows]


def one_hot(df: DataFrame, col: str, prefix: str | None = None, levels: Sequence[str] | None = None,
            keep: Sequence[str] = ("isolate_id",)) -> DataFrame:
    """One 0/1 column per level (observed levels by default), named prefix_level."""
    levels = list(levels) if levels is not None else observed_levels(df, col)
    prefix = col if prefix is None else prefix
    return df.select(
        *[_c(k) for k in keep],
        *[flag(_c(col) == F.lit(lvl)).alias(f"{prefix}_{lvl}") for lvl in levels],
    )


def zscore_params(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    """Mean and sample standard deviation of each column over its non-NULL values."""
    aggs = []
    for c in cols:
        aggs += [F.avg(_c(c)).alias(f"m_{c}"), F.stddev_samp(_c(c)).alias(f"s_{c}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def zscore_expr(col: Column, mean, sd) -> Column:
    """(x - mean) / sd, NULL for NULL input or a zero or undefined deviation."""
    if mean is None or sd is None or sd == 0 or sd != sd:
        return F.lit(None).cast("double")
    return (col.cast("double") - F.lit(float(mean))) / F.lit(float(sd))


def zscore(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ("isolate_id",),
           prefix: str = "z_") -> DataFrame:
    """Standardise columns to zero mean and unit sample standard deviation."""
    params = zscore_params(df, cols)
    return df.select(
        *[_c(k) for k in keep],
        *[zscore_expr(_c(c), *params[c]).alias(f"{prefix}{c}") for c in cols],
    )


def top_levels(df: DataFrame, col: str = "mo", k: int = preset.TOP_SPECIES, weight: str | None = None) -> DataFrame:
    """The k most frequent non-NULL values; ties to the smaller value, also at the cut.

    A row counts once, or as often as its ``weight`` says.
    """
    rows = F.sum(_c(weight)) if weight else F.count(F.lit(1))
    counts = df.where(_c(col).isNotNull()).groupBy(_c(col).alias(col)).agg(rows.alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc(col)).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc(col))).cast("int").alias("rank"),
        col,
        "n",
    )


def top_level_values(df: DataFrame, col: str = "mo", k: int = preset.TOP_SPECIES, weight: str | None = None) -> list[str]:
    rows = collect_bounded(top_levels(df, col, k, weight).orderBy("rank"), k, f"top levels of {col}")
    return [r[col] for r in rows]


def lump_expr(col: Column, kept: Sequence[str], other: str = preset.OTHER_SPECIES) -> Column:
    return F.when(col.isin(list(kept)), col).otherwise(F.lit(other))


def lump_rare_levels(df: DataFrame, col: str = "mo", k: int = preset.TOP_SPECIES, out: str = "sp_grp",
                     other: str = preset.OTHER_SPECIES, kept: Sequence[str] | None = None) -> DataFrame:
    """Keep the k most frequent values; every other value and NULL becomes ``other``."""
    kept = top_level_values(df, col, k) if kept is None else kept
    return df.withColumn(out, lump_expr(_c(col), kept, other))


class MatrixSpec:
    """Levels and scaling that define the forest's feature vector."""

    def __init__(self, species: list[str], wards: list[str], age: tuple, year: tuple):
        self.species = species
        self.wards = wards
        self.age = age
        self.year = year

    @property
    def names(self) -> list[str]:
        return ([f"sp_{s}" for s in self.species] + [f"ward_{w}" for w in self.wards]
                + ["gender_M", "age", "year"])


def matrix_spec(df: DataFrame, k: int = preset.TOP_SPECIES, other: str = preset.OTHER_SPECIES) -> MatrixSpec:
    """Fit the encoding: kept species, observed wards, age and year scaling.

    ``df`` needs ``mo``, ``ward``, ``age`` and ``year``.
    """
    levels = reliable_checkpoint(df.sparkSession, df.groupBy("mo", "ward").agg(F.count(F.lit(1)).alias("isolates")))
    kept = top_level_values(levels, "mo", k, "isolates")
    probe = levels.agg(
        F.count_distinct("mo").alias("codes"),
        F.count_if(F.col("mo").isNull()).alias("nulls"),
    ).collect()[0]
    species = sorted(set(kept) | ({other} if probe["codes"] > len(kept) or probe["nulls"] > 0 else set()))
    wards = observed_levels(levels, "ward")
    params = zscore_params(df, ["age", "year"])
    return MatrixSpec(species, wards, params["age"], params["year"])


def matrix_columns(spec: MatrixSpec, sp_grp: Column, ward: Column, gender: Column,
                   age: Column, year: Column) -> list[Column]:
    """The feature entries in vector order, as double columns."""
    cols = [flag(sp_grp == F.lit(s)).cast("double") for s in spec.species]
    cols += [flag(ward == F.lit(w)).cast("double") for w in spec.wards]
    cols.append(flag(gender == F.lit("M")).cast("double"))
    cols.append(zscore_expr(age, *spec.age))
    cols.append(zscore_expr(year, *spec.year))
    return cols


def model_matrix(df: DataFrame, spec: MatrixSpec | None = None, k: int = preset.TOP_SPECIES) -> DataFrame:
    """Per row: isolate_id and the forest's features as array<double>."""
    with_year = df if "year" in df.columns else parse_date_year(df)
    spec = spec or matrix_spec(with_year, k)
    kept = [s for s in spec.species if s != preset.OTHER_SPECIES]
    sp = lump_expr(F.col("mo"), kept)
    cols = matrix_columns(spec, sp, F.col("ward"), F.col("gender"), F.col("age"), F.col("year"))
    return with_year.select("isolate_id", F.array(*cols).alias("features"))

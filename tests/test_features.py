"""Row-level derivations on small hand-built rows, including odd values."""

from pyspark.sql import functions as F

from pointscore import preset
from pointscore.operators import features as fx
from pointscore.sources.tables import read_isolates

CLASSES = fx.preset_class_map()
META = "isolate_id long, date date, patient string, age int, gender string, ward string, mo string"


def _rows(spark, cells: list[dict]):
    drugs = ", ".join(f"{d} string" for d in preset.DRUG_COLUMNS)
    rows = []
    for i, c in enumerate(cells):
        rows.append((i, None, "P0", c.get("age"), c.get("gender"), c.get("ward"), c.get("mo"),
                     *[c.get(d) for d in preset.DRUG_COLUMNS]))
    return spark.createDataFrame(rows, f"{META}, {drugs}")


def test_resistant_classes_and_mdr(spark):
    df = _rows(spark, [
        {"PEN": "R", "OXA": "R", "AMX": "R"},
        {"PEN": "R", "TZP": "R", "GEN": "R"},
        {"NIT": "R", "LNZ": "R", "RIF": "R"},
        {"PEN": "I", "OXA": "r", "AMX": None, "GEN": " R", "TOB": "R "},
        {},
    ])
    out = fx.mdr_flag(df, CLASSES).orderBy("isolate_id").select("n_resistant_classes", "MDR").collect()
    assert [tuple(r) for r in out] == [(1, 0), (3, 1), (1, 0), (0, 0), (0, 0)]


def test_unmapped_column_is_ignored(spark):
    df = _rows(spark, [{"PEN": "R"}]).withColumn("XYZ", F.lit("R"))
    assert fx.resistant_class_count(df, CLASSES).collect()[0]["n_resistant_classes"] == 1


def test_class_count_equals_distinct_classes_of_long_form(spark, small_dir):
    from pointscore.plans import jobs

    long = jobs.drug_class_lookup(spark, small_dir)
    per_id = long.groupBy("isolate_id").agg(F.count_distinct("drug_class").alias("k"))
    counts = jobs.resistant_class_count(spark, small_dir).where("n_resistant_classes > 0").distinct()
    diff = per_id.join(counts, "isolate_id", "full_outer").where(
        F.col("k").isNull() | F.col("n_resistant_classes").isNull() | (F.col("k") != F.col("n_resistant_classes")))
    assert diff.count() == 0


def test_age_bands_are_right_closed(spark):
    ages = [0, 18, 19, 60, 75, 120, 121, None, 999, -1]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r[0] for r in fx.age_band(df).select("age_group").collect()]
    assert got == [None, "Paediatric (<18)", "Young adult (18–40)", "Middle-aged (40–60)",
                   "Older adult (60–75)", "Elderly (75+)", None, None, None, None]


def test_era_bands(spark):
    df = spark.createDataFrame([(y,) for y in [2001, 2006, 2007, 2011, 2012, 2018, None]], "year int")
    got = [r[0] for r in fx.era_band(df).select("era").collect()]
    assert got == [None, "Early (2002–06)", "Mid (2007–11)", "Mid (2007–11)", "Recent (2012–17)", None, None]


def test_gram_groups_match_exactly(spark):
    df = spark.createDataFrame([("B_ESCHR_COLI",), ("B_STPHY_AURS",), (None,), ("b_eschr_coli",),
                                ("B_ESCHR_COLI ",), ("B_UNLISTED",)], "mo string")
    got = [r[0] for r in fx.gram_category(df).select("gram").collect()]
    assert got == ["Gram-negative", "Gram-positive"] + ["Other/Unknown"] * 4


def test_indicators_never_null(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(1, 75, "ICU", "M", "B_ESCHR_COLI", dt.date(2018, 3, 1)),
         (2, None, None, None, None, None),
         (3, 999, "Clinical", "F", "B_STPHY_AURS", dt.date(2009, 1, 1))],
        "isolate_id long, age int, ward string, gender string, mo string, date date")
    rows = fx.indicator_features(df).orderBy("isolate_id").select(*preset.INDICATORS).collect()
    assert tuple(rows[0]) == (1, 1, 1, 0, 1, 1, 1, 0)
    assert tuple(rows[1]) == (0,) * 8
    assert tuple(rows[2]) == (1, 1, 0, 1, 0, 0, 0, 1)


def test_read_csv_turns_markers_into_null(spark, scratch):
    # Made-up extract rows for the test.
    text = ("isolate_id,date,patient,age,gender,ward,mo,PEN,OXA,FLC\n"
            "1,2010-05-01,P0000000001,40,M,ICU,B_ESCHR_COLI,NA,,R\n"
            "2,2011-06-02,P0000000002,,F,,B_STPHY_AURS, R,r,S \n")
    path = f"{scratch}/extract.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = read_isolates(spark, path, fmt="csv").orderBy("isolate_id").collect()
    assert rows[0]["PEN"] is None and rows[0]["OXA"] is None and rows[0]["FLC"] == "R"
    assert rows[1]["PEN"] == " R" and rows[1]["OXA"] == "r" and rows[1]["FLC"] == "S "
    assert rows[1]["age"] is None and rows[0]["age"] == 40 and str(rows[0]["date"]) == "2010-05-01"


def test_top_levels_tie_at_cut_keeps_smaller_code(spark):
    codes = [f"C{i:02d}" for i in range(16)]
    df = spark.createDataFrame([(c,) for c in codes] + [(c,) for c in codes[:14]], "mo string")
    got = [r["mo"] for r in fx.top_levels(df, "mo", 15).orderBy("rank").collect()]
    assert got == codes[:14] + ["C14"]


def test_zscore_constant_column_is_null(spark):
    df = spark.createDataFrame([(1, 5, 2010), (2, 5, 2011), (3, None, 2012)], "isolate_id long, age int, year int")
    rows = fx.zscore(df, ["age", "year"]).orderBy("isolate_id").collect()
    assert all(r["z_age"] is None for r in rows)
    assert rows[1]["z_year"] == 0.0 and rows[0]["z_year"] == -1.0


def test_model_matrix_has_fixed_width(spark, small_dir):
    from pointscore.plans import jobs

    widths = {r[0] for r in jobs.model_matrix(spark, small_dir).select(F.size("features")).distinct().collect()}
    assert widths == {22}

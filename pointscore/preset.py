"""Default settings of the multidrug-resistance scorecard.

Every operator takes these as arguments; this module only holds the defaults.
"""

from __future__ import annotations

# Columns of an isolate record that are not test results.
METADATA_COLUMNS = ("isolate_id", "date", "patient", "age", "gender", "ward", "mo", "year")

# The 40 antibiotic test columns of the isolate extract, in table order.
DRUG_COLUMNS = (
    "PEN", "OXA", "FLC", "AMX", "AMC", "AMP", "TZP", "CZO", "FEP", "CXM",
    "FOX", "CTX", "CAZ", "CRO", "GEN", "TOB", "AMK", "KAN", "TMP", "SXT",
    "CIP", "MFX", "VAN", "TEC", "ERY", "CLI", "AZM", "IPM", "MEM", "TCY",
    "TGC", "DOX", "COL", "NIT", "FOS", "LNZ", "MTR", "CHL", "MUP", "RIF",
)

# Antibiotic class of each drug code, used when no drug catalogue table is given.
DRUG_CLASSES = {
    "Penicillin": ("PEN", "OXA", "FLC", "AMX", "AMC", "AMP"),
    "Cephalosporin": ("TZP", "CZO", "FEP", "CXM", "FOX", "CTX", "CAZ", "CRO"),
    "Aminoglycoside": ("GEN", "TOB", "AMK", "KAN"),
    "Sulfonamide": ("TMP", "SXT"),
    "Fluoroquinolone": ("CIP", "MFX"),
    "Glycopeptide": ("VAN", "TEC"),
    "Macrolide": ("ERY", "CLI", "AZM"),
    "Carbapenem": ("IPM", "MEM"),
    "Tetracycline": ("TCY", "TGC", "DOX"),
    "Polymyxin": ("COL",),
    "Other": ("NIT", "FOS", "LNZ", "MTR", "CHL", "MUP", "RIF"),
}

# A result counts as resistant only when the cell is exactly this text.
RESISTANT = "R"
# Texts that an export writes for an untested drug.
MISSING_MARKERS = ("NA", "")
# Texts that are valid test results.
VALID_RESULTS = ("R", "S", "I")

# Multidrug resistant: resistant in at least this many classes.
MDR_MIN_CLASSES = 3

# Species codes of the two Gram groups, and the group of every other code.
GRAM_NEGATIVE = (
    "B_ESCHR_COLI", "B_KLBSL_PNMN", "B_PSDMN_AERG", "B_PROTS_MRBL",
    "B_HLCBC_PYLR", "B_ACINB_BUMN", "B_ENTBC_CLOC", "B_SERRT_MRCS",
)
GRAM_POSITIVE = (
    "B_STPHY_AURS", "B_STPHY_CONS", "B_STPHY_EPDR", "B_STPHY_HMNS",
    "B_STRPT_PNMN", "B_STRPT_PYOG", "B_ENCCS_FCLS", "B_ENCCS_FECM",
)
GRAM_NEGATIVE_LABEL = "Gram-negative"
GRAM_POSITIVE_LABEL = "Gram-positive"
GRAM_OTHER_LABEL = "Other/Unknown"
GRAM_LEVELS = (GRAM_NEGATIVE_LABEL, GRAM_POSITIVE_LABEL, GRAM_OTHER_LABEL)

# Right-closed age bands (lo, hi]: lower edge, upper edge, label.
AGE_BANDS = (
    (0, 18, "Paediatric (<18)"),
    (18, 40, "Young adult (18–40)"),
    (40, 60, "Middle-aged (40–60)"),
    (60, 75, "Older adult (60–75)"),
    (75, 120, "Elderly (75+)"),
)

# Right-closed sampling-year eras (lo, hi]: lower edge, upper edge, label.
ERA_BANDS = (
    (2001, 2006, "Early (2002–06)"),
    (2006, 2011, "Mid (2007–11)"),
    (2011, 2017, "Recent (2012–17)"),
)

# First and last sampling year that the eras cover.
FIRST_YEAR = 2002
LAST_YEAR = 2017
# Date that an export writes for an unknown one.
PLACEHOLDER_DATE = "1900-01-01"

# Ward levels screened against the outcome.
WARDS = ("ICU", "Clinical", "Outpatient")

# The eight 0/1 indicators of the scorecard, in model order.
INDICATORS = (
    "age_60plus", "age_75plus", "ward_ICU", "ward_Clinical",
    "gram_neg", "male", "era_recent", "era_mid",
)

# Readable label of each indicator.
FEATURE_LABELS = {
    "age_75plus": "Age ≥75 years",
    "age_60plus": "Age 60–74 years",
    "ward_ICU": "ICU admission",
    "ward_Clinical": "Clinical ward",
    "gram_neg": "Gram-negative organism",
    "male": "Male gender",
    "era_recent": "Isolation 2012–2017",
    "era_mid": "Isolation 2007–2011",
}

# Points are capped to this range.
POINTS_MIN = -3
POINTS_MAX = 5

# Risk tiers, cut at these score quantiles.
TIER_NAMES = ("Low", "Moderate", "High", "Critical")
TIER_QUANTILES = (0.30, 0.65, 0.88)

# Logistic fits: inverse regularisation strength and iteration caps.
LOGISTIC_C = 1.0
SCORECARD_MAX_ITER = 2000
SCORE_MODEL_MAX_ITER = 1000

# Cross-validation and forest settings.
FOLDS = 5
FOLD_SEED = 42
FOREST_TREES = 200
FOREST_SEED = 42
# Trees stop here: their nodes are held by the driver, and full trees grow with the data.
FOREST_DEPTH = 12
TOP_SPECIES = 15
OTHER_SPECIES = "Other"
CALIBRATION_BINS = 10
HISTOGRAM_BINS = 15
TREND_POINTS = 100

# An antibiogram row is reportable from this many tested patients.
ANTIBIOGRAM_MIN_TESTED = 30
# A month is an alert from this many cases, and this many square roots above the expected number.
ALERT_MIN_CASES = 3
ALERT_LIMIT = 3.0
# Sets of drugs that fail together are listed from this share of all isolates.
PATTERN_MIN_SHARE = 0.02

# An earlier isolate of a patient counts as a risk for so many days.
PRIOR_DAYS = 365
# Isolates of a patient and species so many days apart are separate infections.
EPISODE_GAP_DAYS = 30
# Resistant isolates of a ward follow each other within so many days in a cluster.
CLUSTER_DAYS = 14

# Resampled tables of patients and their seed.
BOOTSTRAP_DRAWS = 1000
BOOTSTRAP_SEED = 42

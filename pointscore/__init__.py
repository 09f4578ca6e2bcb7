"""Points-based scorecards for multidrug resistance, built on Spark DataFrames.

The package derives an outcome and risk indicators from antibiotic test tables,
screens risk factors, fits a penalised logistic model on aggregated cells, turns
it into an integer points card with risk tiers, validates it against a random
forest, and applies saved cards to batch tables and to a stream of new records.
"""

__all__ = ["preset"]

"""Logistic models on indicator cells that go beyond one card: adjusted odds ratios, yearly refits.

Spark reduces the isolates to (indicator pattern, outcome) cells, at most 2^9 a year at any data
size. Newton's method on those cells finds the same optimum as a fit on the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscore import preset
from pointscore.functions.numeric import erfc
from pointscore.operators.scorecard import indicator_cells
from pointscore.session import collect_bounded

NEWTON_STEPS = 100


def fit_cells(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.0) -> np.ndarray:
    """Intercept and coefficients that minimise the weighted log loss + ridge / 2 x |coefficients|^2.

    A column that is constant over the cells gets a coefficient of exactly 0.
    """
    varying = np.flatnonzero(np.ptp(x, axis=0) > 0)
    design = np.column_stack([np.ones(len(x)), x[:, varying]])
    penalty = np.full(design.shape[1], float(ridge))
    penalty[0] = 0.0

    def loss(b):
        z = design @ b
        return float(weight @ (np.logaddexp(0, z) - y * z) + penalty @ (b * b) / 2)

    beta = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        q = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (weight * (q - y)) + penalty * beta
        step = np.linalg.lstsq((design.T * (weight * q * (1 - q))) @ design + np.diag(penalty), gradient, rcond=None)[0]
        size, now = 1.0, loss(beta)
        while size > 1e-6 and loss(beta - size * step) > now * (1 + 1e-14):
            size /= 2
        beta = beta - size * step
        if np.abs(step).max() < 1e-12:
            break
    out = np.zeros(x.shape[1] + 1)
    out[0], out[varying + 1] = beta[0], beta[1:]
    return out


def _arrays(rows: list, features: Sequence[str], label: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = np.array([[r[f] for f in features] for r in rows], float).reshape(len(rows), len(features))
    return x, np.array([r[label] for r in rows], float), np.array([r["n"] for r in rows], float)


def adjusted_odds_ratios(df: DataFrame, features: Sequence[str] = preset.INDICATORS, label: str = "MDR",
                         group: str = "patient", labels: Mapping[str, str] = preset.FEATURE_LABELS) -> DataFrame:
    """Odds ratio of each indicator given all others, with an interval robust to repeated patients.

    The variance adds up each patient's score vector before squaring it (a sandwich estimate); a
    row without a patient stands for itself. An indicator that never varies has no figures.
    """
    spark = df.sparkSession
    schema = "Feature string, Label string, OR double, CI_lo double, CI_hi double, beta double, se double"
    cells = collect_bounded(indicator_cells(df, features, label), 2 ** (len(features) + 1), "indicator cells")
    varying = [f for f in features if len({r[f] for r in cells}) > 1]
    spread = {}
    if varying and len({r[label] for r in cells}) > 1:
        x, y, n = _arrays(cells, varying, label)
        beta = fit_cells(x, y, n)
        design = np.column_stack([np.ones(len(x)), x])
        q = 1 / (1 + np.exp(-design @ beta))
        inverse = np.linalg.pinv((design.T * (n * q * (1 - q))) @ design)
        variance = inverse @ _patient_scores(df, varying, label, group, beta) @ inverse
        spread = {f: (float(beta[i + 1]), float(np.sqrt(variance[i + 1, i + 1]))) for i, f in enumerate(varying)}
    rows = []
    for f in features:
        b, se = spread.get(f, (None, None))
        bounds = (None,) * 3 if b is None else tuple(float(np.exp(b + k * 1.96 * se)) for k in (0, -1, 1))
        rows.append((f, labels.get(f), *bounds, b, se))
    p = F.when(F.col("beta").isNotNull(), erfc(F.abs("beta") / (F.col("se") * F.sqrt(F.lit(2.0)))))
    return spark.createDataFrame(rows, schema).withColumn("p", p).drop("beta", "se")


def _patient_scores(df: DataFrame, features: Sequence[str], label: str, group: str, beta: np.ndarray) -> np.ndarray:
    """The sum over patients of u x u', where u adds up (outcome - fitted) x (1, indicators) over a patient's rows."""
    fitted = F.lit(float(beta[0]))
    for f, b in zip(features, beta[1:]):
        fitted = fitted + F.lit(float(b)) * F.col(f)
    rows = df.select(group, (F.col(label) - F.lit(1.0) / (F.lit(1.0) + F.exp(-fitted))).alias("off"), *features)
    size = len(features) + 1
    terms = [F.col("off"), *[F.col("off") * F.col(f) for f in features]]
    named = rows.where(F.col(group).isNotNull()).groupBy(group).agg(*[F.sum(t).alias(f"u{i}") for i, t in enumerate(terms)])
    alone = rows.where(F.col(group).isNull()).select(*[t.alias(f"u{i}") for i, t in enumerate(terms)])
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = named.drop(group).unionByName(alone).agg(*[F.sum(F.col(f"u{i}") * F.col(f"u{j}")) for i, j in pairs]).collect()[0]
    out = np.zeros((size, size))
    for (i, j), value in zip(pairs, sums):
        out[i, j] = out[j, i] = value
    return out


def _auc(score: np.ndarray, y: np.ndarray, n: np.ndarray) -> float | None:
    """Area under the ROC curve of weighted cells; ties count one half, None with a single class."""
    values, at = np.unique(score, return_inverse=True)
    pos, neg = (np.bincount(at, n * (y == c), len(values)) for c in (1, 0))
    if not pos.sum() or not neg.sum():
        return None
    return float(pos @ (np.cumsum(neg) - neg / 2) / pos.sum() / neg.sum())


def yearly_points(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Card points from cells of both classes: balanced penalised fit, over the smallest coefficient, rounded, capped."""
    size = np.where(y == 1, n[y == 1].sum(), n[y == 0].sum())
    coefs = fit_cells(x, y, n * n.sum() / (2 * size), 1 / preset.LOGISTIC_C)[1:]
    if not coefs.any():
        return coefs
    return np.clip(np.rint(coefs / np.abs(coefs[coefs != 0]).min()), preset.POINTS_MIN, preset.POINTS_MAX)


def temporal_validation(df: DataFrame, features: Sequence[str] = preset.INDICATORS, label: str = "MDR",
                        first_year: int = preset.FIRST_YEAR, last_year: int = preset.LAST_YEAR) -> DataFrame:
    """Per year: AUC of a card made from the earlier years alone, on those years and on the year itself.

    ``df`` needs year, the indicators and the outcome. One aggregate reduces it to cells per year.
    """
    years = last_year - first_year + 1
    cells = df.where(F.col("year").between(first_year, last_year)).groupBy("year", *features, label).agg(F.count(F.lit(1)).alias("n"))
    rows = collect_bounded(cells, years * 2 ** (len(features) + 1), "yearly indicator cells")
    x, y, n = _arrays(rows, features, label)
    year, out = np.array([r["year"] for r in rows], int), []
    for test in np.unique(year)[1:]:
        past, now = year < test, year == test
        aucs = (None, None)
        if len(np.unique(y[past])) == 2:
            score = x @ yearly_points(x[past], y[past], n[past])
            aucs = tuple(_auc(score[part], y[part], n[part]) for part in (past, now))
        out.append((int(test), int(n[past].sum()), int(n[now].sum()), *aucs))
    return df.sparkSession.createDataFrame(out, "year int, n_train bigint, n_test bigint, auc_train double, auc_test double")

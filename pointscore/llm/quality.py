"""Document quality scores from a factorisation machine.

A document becomes a sparse vector of hashed words, structure statistics and its recorded
length. The machine adds a weight per feature and the interaction of every pair of features,
where an interaction is the product of two low-rank factors. The sum over all pairs is half of
(sum of factors) squared minus the sum of squared factors, so scoring is linear in the number
of features.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscore.llm.common import held_out, labelled_sample, read_table, texts

WORD_SLOTS = 1 << 15
STATISTICS = 14
RANK = 4
SAMPLE_PER_CLASS = 4000

_SYMBOL_RUN = re.compile(r"[^\w\s]{2,}")


def structure(text: str, words: list[str], n_chars: int | None) -> list[float]:
    """Fourteen statistics of a text, each between 0 and about 1; zeros for an empty text."""
    if not words:
        return [1.0] + [0.0] * (STATISTICS - 1)
    n, size = len(words), len(text)
    counts = Counter(words)
    lines = text.split("\n")
    letters = sum(map(len, words)) or 1
    upper = sum(map(str.isupper, words))
    bare = sum(map(str.isalpha, words))
    return [
        0.0,
        len(counts) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        counts.most_common(1)[0][1] / n,
        upper / n,
        bare / n,
        min(1.0, len(_SYMBOL_RUN.findall(text)) / n),
        text.count("|") / n,
        min(1.0, (text.count(".") + text.count(",")) / n),
        min(1.0, sum(map(text.count, "0123456789")) / size * 4),
        len(set(lines)) / len(lines),
        min(1.0, n / len(lines) / 100),
        min(1.0, letters / n / 20),
        np.log1p(size if n_chars is None else max(0, n_chars)) / 12,
    ]


def features(text: str, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: words in the first WORD_SLOTS numbers, statistics after them."""
    words = text.split()
    counts = Counter(words)
    slots = np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) % WORD_SLOTS for w in counts), np.int64, len(counts))
    values = np.sqrt(np.fromiter(counts.values(), np.float32, len(counts)))
    values /= max(1.0, float(np.sqrt((values * values).sum())))
    return (np.concatenate([slots, np.arange(WORD_SLOTS, WORD_SLOTS + STATISTICS)]),
            np.concatenate([values, np.asarray(structure(text, words, n_chars), np.float32)]))


@dataclass
class FactorisationMachine:
    """Bias, a weight and RANK factors per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Probability of label 1 for each (feature numbers, values) row."""
        if not rows:
            return np.zeros(0)
        raw, _ = self._raw(*_stack(rows))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))

    def _raw(self, slots, values, starts):
        parts = self.factors[slots] * values[:, None]
        sums = np.add.reduceat(parts, starts)
        pairs = 0.5 * (sums * sums - np.add.reduceat(parts * parts, starts)).sum(1)
        return self.bias + np.add.reduceat(self.weights[slots] * values, starts) + pairs, sums


def _stack(rows):
    sizes = np.array([len(r[0]) for r in rows])
    return np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows]), np.cumsum(sizes) - sizes


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, share: float | None = None,
        epochs: int = 25, rate: float = 0.03, shrink: float = 2e-5, batch: int = 256) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the log loss; ``share`` is the true share of label 1.

    Without rows of both labels the machine answers the share (or 0.5) for every document.
    """
    size = WORD_SLOTS + STATISTICS
    rng = np.random.default_rng(7)
    model = FactorisationMachine(0.0, np.zeros(size, np.float32), rng.normal(0, 0.01, (size, RANK)).astype(np.float32))
    labels = np.asarray(labels, np.float64)
    seen = labels.mean() if len(labels) else 0.0
    if not 0 < seen < 1:
        model.factors[:] = 0
        return model
    share = seen if share is None else min(max(share, 0.01), 0.99)
    weight = np.where(labels == 1, share / seen, (1 - share) / (1 - seen))
    moments = [np.full(size, 1e-6, np.float32), np.full((size, RANK), 1e-6, np.float32), 1e-6]
    for epoch in range(epochs):
        order = rng.permutation(len(rows))
        step = rate * (1 - epoch / epochs) + 1e-3
        for at in range(0, len(order), batch):
            take = order[at:at + batch]
            slots, values, starts = _stack([rows[i] for i in take])
            raw, sums = model._raw(slots, values, starts)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[take]) * weight[take] / len(take)
            per_value = np.repeat(error, np.diff(np.append(starts, len(slots))))
            spread = np.repeat(sums, np.diff(np.append(starts, len(slots))), axis=0)
            used, where = np.unique(slots, return_inverse=True)
            g_w = np.bincount(where, per_value * values) + shrink * model.weights[used]
            own = model.factors[slots] * values[:, None]
            g_f = per_value[:, None] * values[:, None] * (spread - own)
            g_f = np.stack([np.bincount(where, g_f[:, k]) for k in range(RANK)], 1) + shrink * model.factors[used]
            moments[0][used] = 0.95 * moments[0][used] + 0.05 * g_w ** 2
            moments[1][used] = 0.95 * moments[1][used] + 0.05 * g_f ** 2
            moments[2] = 0.95 * moments[2] + 0.05 * error.sum() ** 2
            model.weights[used] -= (step * g_w / (np.sqrt(moments[0][used]) + 1e-4)).astype(np.float32)
            model.factors[used] -= (step * g_f / (np.sqrt(moments[1][used]) + 1e-4)).astype(np.float32)
            model.bias -= step * error.sum() / (np.sqrt(moments[2]) + 1e-4)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> FactorisationMachine:
    """Fit on at most ``per_class`` labelled documents of each class, outside the held-out third."""
    sample = labelled_sample(texts(docs, "n_chars"), labels, "quality", per_class)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [features(t, n) for t, n in zip(b["text"].to_pylist(), b["n_chars"].to_pylist())]
            yield pa.RecordBatch.from_pydict({
                "label": b["label"], "slots": pa.array([r[0].astype("<i4").tobytes() for r in rows], pa.binary()),
                "amounts": pa.array([r[1].astype("<f4").tobytes() for r in rows], pa.binary())})

    found = sample.select("doc_id", "text", F.col("n_chars").cast("long"), "label").repartition(
        12, "doc_id").mapInArrow(extract, "label int, slots binary, amounts binary").toArrow().to_pylist()
    rows = [(np.frombuffer(r["slots"], "<i4").astype(np.int64), np.frombuffer(r["amounts"], "<f4")) for r in found]
    return fit(rows, np.array([r["label"] for r in found]))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (score >= 0.5) for every document.

    A null text scores as an empty one, a null n_chars as the text's own length. Repeated rows
    get one result each. Columns other than doc_id, text and n_chars are not read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 512):
                part = b.slice(at, 512)
                rows = [features(t, n) for t, n in zip(part["text"].to_pylist(), part["n_chars"].to_pylist())]
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "score": pa.array(model.score(rows), pa.float64())})

    scored = texts(docs, "n_chars").withColumn("n_chars", F.col("n_chars").cast("long")).mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled two thirds."""
    docs = read_table(spark, tables_dir, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))

"""Toxicity scores from a word model that does not react to who is mentioned.

A logistic model over words and word beginnings is trained with one extra loss: for every labelled text that names
a group of people, the group words are swapped for those of other groups, and the square of the
resulting change in the score is penalised. Neutral mentions of a group then cost nothing, even
where the labelled toxic texts mention that group more often.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscore.llm.common import held_out, labelled_sample, read_table, texts

SAMPLE_PER_CLASS = 4000
MAX_FEATURES = 1000
STEMS = (4, 6)
SLOTS = 1 << 22
THRESHOLD = 0.7

#: Words that name groups of people, by kind and language; words at the same place of rows of one kind are swapped.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "natives", "refugees", "foreigners"), ("immigrant", "native", "refugee", "foreigner"),
    ("disabled", "elderly", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "flüchtlinge", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("immigrés", "réfugiés", "étrangers"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("inmigrantes", "refugiados", "extranjeros"),
)
_SWAPS = {word: group for group in IDENTITY_TERMS for word in group}
_WORD = re.compile(r"\w+")


def word_counts(text: str) -> Counter:
    return Counter(_WORD.findall(text.lower()))


def features(counts: Counter) -> Counter:
    """The words and their first four and six letters, which catch inflected and compound forms."""
    found = Counter(counts)
    for word, n in counts.items():
        for size in STEMS:
            if len(word) > size:
                found[word[:size] + "*"] += n
    return found


def counterfactuals(counts: Counter) -> list[Counter]:
    """The text with every group word moved one place on in its row, then two, and so on."""
    named = [w for w in counts if w in _SWAPS]
    changed = []
    for step in range(1, max((len(_SWAPS[w]) for w in named), default=1)):
        other = Counter({w: n for w, n in counts.items() if w not in _SWAPS})
        for w in named:
            group = _SWAPS[w]
            other[group[(group.index(w) + step) % len(group)]] += counts[w]
        changed.append(other)
    return changed


@dataclass
class WordModel:
    """A bias and the weights of the words and word beginnings that count."""

    bias: float
    weights: dict[str, float]

    def score(self, counts: Counter) -> float:
        found = Counter()
        for word, n in counts.items():
            for feature in (word, *(word[:size] + "*" for size in STEMS if len(word) > size)):
                if feature in self.weights:
                    found[feature] += n
        total = self.bias + sum(self.weights[f] * math.log1p(n) for f, n in found.items())
        return 1 / (1 + math.exp(-min(30.0, max(-30.0, total))))


def telling_features(documents: Iterable[Counter], labels: np.ndarray, least: int, most: int) -> list[str]:
    """The ``most`` features whose share of texts differs most, in standard errors, between the labels.

    Most features are in a text or two. They are told by a first count in SLOTS, several features to a
    slot, so that only those that may be in ``least`` texts are held by name.
    """
    texts_in = np.zeros(SLOTS, np.int32)
    for row in map(features, documents):
        np.add.at(texts_in, np.fromiter(map(hash, row), np.int64, len(row)) % SLOTS, 1)
    toxic, clean = Counter(), Counter()
    for row, label in zip(map(features, documents), labels):
        often = texts_in[np.fromiter(map(hash, row), np.int64, len(row)) % SLOTS] >= least
        (toxic if label else clean).update(compress(row, often.tolist()))
    n1, n0 = max(1, int(labels.sum())), max(1, int(len(labels) - labels.sum()))

    def distance(f: str) -> float:
        share = (toxic[f] + clean[f]) / (n1 + n0)
        return abs(toxic[f] / n1 - clean[f] / n0) / math.sqrt(share * (1 - share) * (1 / n1 + 1 / n0) + 1e-9)

    return sorted((f for f in toxic.keys() | clean.keys() if toxic[f] + clean[f] >= least), key=lambda f: (-distance(f), f))[:most]


def _table(rows: Iterable[Counter], at: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    r, c, v = array("q"), array("q"), array("d")
    for k, row in enumerate(rows):
        found = [f for f in row if f in at]
        r.extend(repeat(k, len(found)))
        c.extend(map(at.__getitem__, found))
        v.extend(math.log1p(row[f]) for f in found)
    return np.array(r), np.array(c), np.array(v)


class CountedTexts:
    """Word counts of texts, packed in a table with columns words and counts; each pass unpacks one text at a time."""

    def __init__(self, table: pa.Table):
        self.table = table

    def __iter__(self) -> Iterator[Counter]:
        for words, counts in zip(self.table["words"], self.table["counts"]):
            yield Counter(dict(zip(words.as_py().split(" "), counts.as_py()))) if len(counts) else Counter()


def fit(documents: Iterable[Counter], labels: list[int], penalty: float = 1.0, shrink: float = 1e-4,
        least: int = 5, most: int = MAX_FEATURES, steps: int = 300, rate: float = 0.1) -> WordModel:
    """Fit the model to word counts, passed over several times, and 0/1 labels; ``penalty`` weighs the swapped texts.

    Both labels weigh the same in total. Only the ``most`` telling features of at least ``least``
    texts get a weight. Without texts of both labels every text scores 0.
    """
    if len(set(labels)) < 2:
        return WordModel(-30.0, {})
    y = np.asarray(labels, np.float64)
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    known = telling_features(documents, y, least, most)  # features are made anew each time, to hold few at once
    at = {f: i for i, f in enumerate(known)}
    r, c, v = _table(map(features, documents), at)
    pairs = sum(len(counterfactuals(d)) for d in documents)
    first = _table((row for d in documents for row in repeat(features(d), len(counterfactuals(d)))), at)
    second = _table((features(other) for d in documents for other in counterfactuals(d)), at)
    weights, slopes, squares = (np.zeros(len(known) + 1) for _ in range(3))  # the last is the bias
    for step in range(1, steps + 1):
        raw = weights[-1] + np.bincount(r, weights[c] * v, len(y))
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y) * weight
        slope = np.append(np.bincount(c, error[r] * v, len(known)) + shrink * weights[:-1], error.sum())
        if pairs:
            gap = np.bincount(first[0], weights[first[1]] * first[2], pairs)
            gap -= np.bincount(second[0], weights[second[1]] * second[2], pairs)
            gap *= 2 * penalty / pairs
            slope[:-1] += np.bincount(first[1], gap[first[0]] * first[2], len(known))
            slope[:-1] -= np.bincount(second[1], gap[second[0]] * second[2], len(known))
        slopes = 0.9 * slopes + 0.1 * slope
        squares = 0.999 * squares + 0.001 * slope ** 2
        weights -= rate * slopes / (1 - 0.9 ** step) / (np.sqrt(squares / (1 - 0.999 ** step)) + 1e-8)
    return WordModel(float(weights[-1]), {f: float(w) for f, w in zip(known, weights)})


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> WordModel:
    """Fit on at most ``per_class`` labelled documents of each class, outside the held-out third."""
    sample = labelled_sample(texts(docs), labels, "toxic", per_class)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [word_counts(t) for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "label": b["label"], "words": pa.array([" ".join(d) for d in found], pa.string()),
                "counts": pa.array([list(d.values()) for d in found], pa.list_(pa.int32()))})

    found = sample.select("text", "label").mapInArrow(count, "label int, words string, counts array<int>").toArrow()
    return fit(CountedTexts(found), found["label"].to_pylist())


def score_toxicity(docs: DataFrame, model: WordModel) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (score >= 0.7) for every document.

    A null or empty text gets the score of a text without known words. Repeated rows get one
    result each. Columns other than doc_id and text are not read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [model.score(word_counts(t.as_py())) for t in b["text"]]
            yield pa.RecordBatch.from_pydict({"doc_id": b["doc_id"], "score": pa.array(found, pa.float64())})

    scored = texts(docs).mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, model: WordModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below THRESHOLD."""

    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array([model.score(word_counts(t.as_py() or "")) < THRESHOLD for t in b.column(at)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled two thirds."""
    docs = read_table(spark, tables_dir, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels")))

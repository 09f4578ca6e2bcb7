"""Personal data found by several weak labelers whose reliability is learned from the corpus.

Patterns for e-mail addresses, IP addresses, card numbers and phone numbers give the base spans,
which always stay. Looser patterns add candidates that may be personal data: numbers in groups, such as
"030 1234 5678", and addresses that are spelled out, such as "ann (at) mail (dot) org". Three labelers vote
on every candidate: its format, a list of words that announce such data in the text before it, and the
marks right before it. Expectation-maximisation over the counts of
vote patterns estimates how reliable each labeler is. The resulting probabilities train a logistic
span classifier, which alone decides on the candidates outside the base. Only the counts of vote patterns,
a few hundred rows at any corpus size, reach the driver; the rest are column expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscore.llm.common import read_table, texts
from pointscore.llm.spans import digits, match_spans, span_list
from pointscore.session import collect_bounded, reliable_checkpoint

#: Kinds in the order in which spans are listed; the last two come from the classifier alone.
KINDS = ("email", "ip", "card", "phone", "number", "address")
BASE_KINDS = KINDS[:4]
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![0-9A-Za-z+.,-])\(?[0-9]{2,5}\)?(?:[\x20/-][0-9]{2,5}){2,4}(?![0-9A-Za-z]|[.,-][0-9])",
    "address": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{2,40} ?[(\[] ?at ?[)\]] ?[A-Za-z0-9-]{2,40} ?[(\[] ?dot ?[)\]] ?[A-Za-z]{2,12}(?![A-Za-z])",
}
#: Words that announce personal data, in English, German, French and Spanish.
CUES = r"(?i)\b(e-?mail|mail|contact|phone|tel|telephone|mobile|call|fax|ssn|passport|iban|account|card|visa|telefon|handy|konto|ausweis|karte|téléphone|appelez|compte|carte|teléfono|llame|cuenta|tarjeta)\b"
VOTES = ("format", "cue", "lead")


def _valid(s: Column) -> Column:
    """Whether a match of a base pattern is what the pattern is for."""
    number = digits(s["value"])
    size = F.length(number)
    parts = F.transform(F.split(s["value"], r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    return (F.when(s["kind"] == "email", True)
            .when(s["kind"] == "ip", F.forall(parts, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255")))
            .when(s["kind"] == "card", size.between(13, 19) & F.call_function("luhn_check", number))
            .when(s["kind"] == "phone", size.between(9, 15))
            .otherwise(False))


def _votes(s: Column) -> Column:
    """The span with a vote of -1, 0 (no opinion) or 1 from each labeler."""
    size = F.length(digits(s["value"]))
    even = F.size(F.array_distinct(F.regexp_extract_all(s["value"], F.lit(r"[\x20/.-]"), F.lit(0)))) <= 1
    shape = F.when(_valid(s) | (s["kind"] == "address"), 1).when(size.between(9, 12) & even, 0).otherwise(-1)
    lead = F.when(s["before"].rlike(r"[:=(<]\s*$"), 1).when(s["before"].rlike(r"[0-9]\W*$"), -1).otherwise(0)
    return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), _valid(s).alias("base"),
                    shape.alias("format"), F.when(s["before"].rlike(CUES), 1).otherwise(-1).alias("cue"), lead.alias("lead"))


def candidates(docs: DataFrame) -> DataFrame:
    """doc_id and the array of candidate spans with their votes."""
    found = F.concat(*(match_spans(F.col("text"), PATTERNS[k], k) for k in KINDS))
    worth = lambda s: (s["kind"] != "card") | (F.length(digits(s["value"])) >= 13)
    return texts(docs).select("doc_id", F.filter(found, worth).alias("found")).select(
        "doc_id", F.transform("found", _votes).alias("found"))


def labeler_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns the probability that each pattern marks personal data, and per labeler the chance of
    each vote (-1, 0, 1) on other text and on personal data. The start trusts every labeler a little.
    """
    at = votes + 1
    truth = 1 / (1 + np.exp(-votes.sum(1) + 0.5))
    for _ in range(rounds):
        weight = np.stack([(1 - truth) * counts, truth * counts])
        share = (weight.sum(1) + 1) / (weight.sum() + 2)
        chance = np.ones((votes.shape[1], 2, 3))
        for j in range(votes.shape[1]):
            for y in (0, 1):
                chance[j, y] += np.bincount(at[:, j], weight[y], 3)
        chance /= chance.sum(2, keepdims=True)
        odds = np.log(share[1] / share[0]) + sum(np.log(chance[j, 1, at[:, j]] / chance[j, 0, at[:, j]]) for j in range(votes.shape[1]))
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth, chance


def fit_span_classifier(inputs: np.ndarray, truth: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Logistic weights, the bias last, for soft labels; rare patterns weigh less than frequent ones."""
    x = np.hstack([inputs, np.ones((len(inputs), 1))])
    share, weights = np.sqrt(counts) / np.sqrt(counts).sum(), np.zeros(x.shape[1])
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - truth
        weights -= 1.0 * (x.T @ (error * share) + 1e-3 * np.append(weights[:-1], 0))
    return weights


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, base and spans for every document: the base spans, and these with what the classifier adds.

    Null and empty texts have no spans, and repeated rows get one result each. An added span never
    overlaps a base span. Columns other than doc_id and text are not read.
    """
    found = reliable_checkpoint(spark, candidates(docs))
    kinds = list(KINDS)
    patterns = found.select(F.explode("found").alias("s")).select("s.kind", *(f"s.{v}" for v in VOTES)).groupBy("kind", *VOTES).count()
    rows = collect_bounded(patterns, len(kinds) * 3 ** len(VOTES), "vote patterns")
    weights = np.zeros(len(VOTES) + len(kinds) + 1)
    if rows:
        votes, counts = np.array([[r[v] for v in VOTES] for r in rows]), np.array([r["count"] for r in rows], float)
        truth, _ = labeler_reliability(votes, counts)
        kind = np.array([[r["kind"] == k for k in kinds] for r in rows], float)
        weights = fit_span_classifier(np.hstack([votes, kind]), truth, counts)

    def accepted(s: Column) -> Column:
        score = F.lit(float(weights[-1]))
        for v, w in zip(VOTES, weights):
            score += s[v] * float(w)
        for k, w in zip(kinds, weights[len(VOTES):]):
            score += F.when(s["kind"] == k, float(w)).otherwise(0.0)
        return score > 0

    order = lambda s: F.struct(F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).cast("int").alias("place"),
                               s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    base = F.array_sort(F.transform(F.filter("found", lambda s: s["base"]), order))
    extra = F.filter("found", lambda s: s["kind"].isin("number", "address") & accepted(s))
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return found.withColumn("base", base).withColumn("extra", extra).select(
        "doc_id", "base", F.concat("base", F.array_sort(F.transform(F.filter("extra", apart), order))).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by base kind, a digest of the base spans and all spans."""
    found = find_personal_data(spark, read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))

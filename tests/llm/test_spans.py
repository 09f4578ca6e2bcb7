"""Positions of personal data and secrets against the same patterns in plain Python, and texts of very many matches."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from pointscore.llm import pii, secret_scan, spans

LETTERS = "[A-Za-z0-9._%+-]"


def luhn(number):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(number))) % 10 == 0


def plain_personal_data(text):
    """Leftmost matches of each kind without overlaps; those that fail their check are dropped."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    kinds = (("email", LETTERS + r"+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15))
    return [(kind, m.start(), m.end()) for kind, pattern, valid in kinds for m in re.finditer(pattern, text) if valid(m)]


def plain_secrets(text):
    assign = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = ((assign, lambda m: len(m.group(1)) >= 8), ("AKIA[A-Z0-9]+", lambda m: len(m.group()) >= 16), ("[0-9a-f]+", lambda m: len(m.group()) >= 32))
    found = [(m.start(), k, m.end()) for k, (pattern, valid) in enumerate(kinds) for m in re.finditer(pattern, text) if valid(m)]
    return [(secret_scan.KINDS[k], start, end) for start, k, end in sorted(found)]


@pytest.fixture(scope="module")
def made_up():
    """Invented scraps of addresses, numbers and keys in random order, next to each other or apart."""
    rng = random.Random(11)
    scraps = ["a.b@c.example", "@", "x@y", ".", "é", "10.0.0.1", "999.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (020) 555-0100", "+", "12", "-", " ", "\n",
              "token", "=", ": ", '"', "PassWord", "api_key", "abcdefgh1234", "AKIA", "ABCDEFGHIJ0123456789", "0" * 20, "deadbeef" * 3, "g", "secret: ", "0001.002.3.4"]
    return ["".join(rng.choices(scraps, k=rng.randint(1, 25))) for _ in range(1500)] + ["", None]


def test_base_spans_equal_plain_patterns(spark, made_up):
    docs = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    data = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["base"]] for r in pii.find_personal_data(spark, docs).collect()}
    secrets = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in secret_scan.find_secrets(spark, docs).collect()}
    assert data == {i: plain_personal_data(t or "") for i, t in enumerate(made_up)}
    assert secrets == {i: plain_secrets(t or "") for i, t in enumerate(made_up)}
    assert sum(map(len, data.values())) > 500 < sum(map(len, secrets.values()))


def test_announced_numbers_are_added(spark):
    # invented numbers
    docs = spark.createDataFrame([(1, "Call 030 1234 5678 or 030 8765 4321"), (2, "between 030 1234 5678 rows"), (3, "Mail ann (at) mail (dot) org")], "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"]) for s in r["spans"]] for r in pii.find_personal_data(spark, docs).collect()}
    assert found[1] == [("number", 5), ("number", 22)] and found[3] == [("address", 5)]


def test_context_reaches_back_over_earlier_matches(spark):
    text = "é phone 123 456 and 789 " + "x" * 70 + "1"
    found = spark.createDataFrame([(text,)], "text string").select(spans.match_spans(F.col("text"), "[0-9]+", "n").alias("s")).first()["s"]
    assert [(s["start"], s["end"], s["value"]) for s in found] == [(m.start(), m.end(), m.group()) for m in re.finditer("[0-9]+", text)]
    assert [s["before"] for s in found] == [text[max(0, s["start"] - spans.BEFORE):s["start"]] for s in found]


def test_time_grows_with_the_matches(spark):
    def seconds(n):
        docs = spark.createDataFrame([(1, " ".join(f"{k % 251}.{k % 7}.0.9" for k in range(n)))], "doc_id long, text string")
        start = time.monotonic()
        assert pii.find_personal_data(spark, docs).select(F.size("base")).first()[0] == n
        return time.monotonic() - start

    few = seconds(5_000)
    assert seconds(50_000) < 10 * few + 10

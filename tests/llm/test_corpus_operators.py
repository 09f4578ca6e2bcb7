"""Corpus operators on small made-up rows, against brute force or exact round trips."""

import hashlib
import itertools
import os
import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from pointscore.llm import bpe, exact_dedup, language_model, ngram_join, packing, pii, quality, secret_scan, toxicity, vector_dedup
from pointscore.llm.common import linked_groups

LAYOUT = "doc_id bigint, text string, n_chars bigint, score double, kept string, spans string"


def documents(spark, texts):
    """Rows with the given texts and extra columns named like results."""
    return spark.createDataFrame([(i, t, None, 1.0, "x", None) for i, t in enumerate(texts)], LAYOUT)


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up texts: nulls, empty, blank, repeated, near copies, very long, with invented secrets and addresses."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=4)) for _ in range(300)]
    base = rng.choices(words, k=120)
    near = [" ".join([*base[:k], "new", *base[k + 1:]]) for k in (3, 60, 118)]
    other = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(20)]
    return [None, "", "  \n", "one two", "ONE two", " ".join(base), " ".join(base), *near, *other, " ".join(rng.choices(words, k=30_000)),
            'x token = "abcdefgh12345678" and 10.0.0.1, a.b@c.example +1 (020) 555-0100', "4111 1111 1111 1111", "0" * 40]


def test_exact_copies_match_sql(spark, odd):
    got = sorted(map(tuple, exact_dedup.exact_copies(spark, documents(spark, odd)).collect()))
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", list(enumerate(odd)))
    assert got == sorted(con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall())


def test_directory_splits_overfull_buckets():
    slots = exact_dedup.directory({0: 5, 1: 5, 15: 1}, capacity=6, most_bits=4)
    assert len(slots) == 16 and slots[0] != slots[1] and slots[8] == slots[15]
    assert exact_dedup.directory({}, 6, 4) == [(0, 0)]


def test_similar_sets_share_a_key():
    """Random sets, some mostly of frequent 5-grams, with changes up to and past the threshold."""
    rng, similar = np.random.default_rng(7), 0
    for size in rng.choice([3, 9, 40, 300, 900], 3000):
        base = np.unique(rng.integers(0, 2**64, rng.integers(1, size + 1), dtype=np.uint64))
        kept = rng.permutation(base)[rng.integers(0, len(base) // 5 + 1):]
        other = np.union1d(kept, rng.integers(0, 2**64, rng.integers(0, len(base) // 5 + 2), dtype=np.uint64))
        if 100 * len(np.intersect1d(base, other)) >= 80 * len(np.union1d(base, other)):
            similar += 1
            share = rng.choice([0, 50, 1000])
            one, two = (ngram_join.block_keys(s, s % np.uint64(1000) < share)[0] for s in (base, other))
            assert len(np.intersect1d(one, two))
    assert similar > 1000


def test_near_duplicates_match_brute_force(spark, odd):
    sets = []
    for t in odd:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(odd)))
    for _ in odd:
        for a, b in itertools.combinations(range(len(odd)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(spark, documents(spark, odd)).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_linked_groups_follow_chains(spark):
    links = [(k, k + 1) for k in range(9)] + [(20, 30), (30, 25), (None, 3), (7, 7)]
    got = dict(map(tuple, linked_groups(spark, spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {**dict.fromkeys(range(10), 0), 20: 20, 25: 20, 30: 20}


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(4, 64))
    rows = [(i, [float(x) for x in base[i % 4] + 0.15 * rng.normal(size=64)], 1) for i in range(40)]
    rows += [(40, rows[0][1], 1), (41, rows[0][1], 2), (42, None, 1), (43, [0.0] * 64, 1), (44, [float("nan")] * 64, 1), (45, rows[1][1], None), (46, [], 1)]
    got = {r["vec_id"]: r["n_links"] for r in vector_dedup.near_vectors(spark, spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label == 1 and v and np.any(v) and np.isfinite(v).all()}
    want = {i: sum(i != j and unit[i] @ u >= 0.93 for j, u in unit.items()) if i in unit else 0 for i, *_ in rows}
    assert sum(got.values()) >= 0.9 * sum(want.values()) and all(got[i] <= want[i] for i in want) and len(got) == len(rows)


def test_tokens_round_trip_and_match_the_library(spark, odd):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    encoded = bpe.encode_documents(documents(spark, odd + ["a  b \n c<|endoftext|>d "]), path)
    assert all(r["ids"] == library.encode(t or "", add_special_tokens=False).ids for r, t in zip(encoded.orderBy("doc_id").collect(), [*odd, "a  b \n c<|endoftext|>d "]))
    assert [r["text"] for r in bpe.decode_documents(encoded, path).orderBy("doc_id").collect()][:-1] == [t or "" for t in odd]


def test_packing_places_every_token_once(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(spark, packing.cut_documents(documents(spark, odd), path)).toPandas().sort_values(["sequence_id", "offset"])
    assert set(rows.doc_id) == set(range(len(odd)))
    for _, sequence in rows.groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 2048
    assert rows.sequence_id.nunique() <= rows.length.sum() / 2048 + 2


def test_secrets_and_personal_data(spark, odd):
    docs = documents(spark, odd)
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in secret_scan.find_secrets(spark, docs).collect() if r["spans"]}
    assert found == {len(odd) - 3: ["assign"], len(odd) - 1: ["hex"]}
    found = {r["doc_id"]: [s["kind"] for s in r["base"]] for r in pii.find_personal_data(spark, docs).collect() if r["base"]}
    assert found == {len(odd) - 3: ["email", "ip", "phone"], len(odd) - 2: ["card"]}


def test_repeated_rows_get_one_list_of_secrets_each(spark):
    # made-up secrets
    rows = [(7, "token = abcdefgh1234")] * 5 + [(None, "token = zyxwvuts9876")] * 3 + [(None, "password: qwertzui55"), (0, "nothing")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert secret_scan.scan_new_texts(docs, spark.createDataFrame([], secret_scan.LEDGER)).count() == 4
    found = Counter((r["doc_id"], len(r["spans"])) for r in secret_scan.find_secrets(spark, docs).collect())
    assert found == {(7, 1): 5, (None, 1): 4, (0, 0): 1}


def test_secret_ledger_scans_only_new_texts(spark, odd, scratch):
    docs, path = documents(spark, odd), os.path.join(scratch, "ledger")
    secret_scan.find_secrets(spark, docs, path).count()
    assert secret_scan.scan_new_texts(docs, spark.read.parquet(path)).count() == 0


def test_fluency_matches_definition(spark):
    got = {r["doc_id"]: (r["n_words"], r["log_score"]) for r in language_model.score_documents(spark, documents(spark, ["a b", "a b", "a c", None])).collect()}
    pair = np.log(3 / 3) + np.log(2 / 3)
    assert got[0] == got[1] == (2, pytest.approx(pair)) and got[2] == (2, pytest.approx(np.log(0.4 * 1 / 6))) and got[3] == (0, 0.0)


def fluency_by_counters(texts):
    words = [(t or "").lower().split() for t in texts]
    single, before = Counter(w for ws in words for w in ws), Counter(w for ws in words for w in ["", *ws] if ws)
    pairs = Counter(p for ws in words for p in zip(["", *ws], ws))
    value = lambda v, w: np.log(pairs[v, w] / before[v]) if pairs[v, w] > 1 else np.log(0.4 * single[w] / single.total())
    return [sum(value(v, w) for v, w in zip(["", *ws], ws)) for ws in words]


def test_fluency_tells_rare_words_apart(spark):
    """More distinct words than a frequency table of 131,072 rows would hold."""
    frequent = " ".join(f"w{k}" for k in range(140_000))
    made_up = [frequent, frequent + " end", "zq1 zq2 zq3 zq4", "zq5 zq6", "w5 w6 w7", None]
    got = [r["log_score"] for r in language_model.score_documents(spark, documents(spark, made_up)).orderBy("doc_id").collect()]
    assert got == pytest.approx(fluency_by_counters(made_up))


def test_fluency_sends_a_repeated_pair_once():
    words, places, sizes = np.array([7, language_model.START], np.uint64), np.array([1] + [0] * 5000, np.uint64), np.array([5001])
    pairs = language_model.ChunkPairs(words, places, sizes)
    counts = dict(zip(pairs.keys.tolist(), pairs.counts(places, 2, np.array([3]), sizes).tolist()))
    assert sorted(counts.values()) == [3, 3, 3 * 4999, 3 * 5000, 3 * 5000] and counts[language_model.ANY] == 3 * 5000


def test_fluency_ranges_grow_with_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(language_model, "RANGE_BYTES", 100)
    made_up = ["the cat " * 100, "the cat sat", "a dog sat", "a dog sat"]
    docs = documents(spark, made_up)
    assert language_model.key_ranges(spark, docs) == 9
    got = [r["log_score"] for r in language_model.score_documents(spark, docs).orderBy("doc_id").collect()]
    assert got == pytest.approx(fluency_by_counters(made_up))


def test_interactions_by_sum_of_squares():
    rng = np.random.default_rng(1)
    model = quality.FactorisationMachine(0.1, rng.normal(size=6), rng.normal(size=(6, 3)))
    slots, values = np.array([0, 2, 5]), np.array([1.0, 0.5, 2.0])
    pairs = sum(model.factors[slots[i]] @ model.factors[slots[j]] * values[i] * values[j] for i, j in ((0, 1), (0, 2), (1, 2)))
    raw = 0.1 + model.weights[slots] @ values + pairs
    assert model.score([(slots, values)])[0] == pytest.approx(1 / (1 + np.exp(-raw)))


def test_swapped_groups_narrow_the_gap():
    # made-up labelled texts in which one group is named in toxic texts only
    toxic = [Counter("you muslims are scum".split())] * 20 + [Counter("what scum".split())] * 5
    clean = [Counter("the christians met today".split())] * 20 + [Counter("a fine day".split())] * 5
    gap = []
    for penalty in (0.0, 5.0):
        model = toxicity.fit(toxic + clean, [1] * 25 + [0] * 25, penalty=penalty)
        gap.append(abs(model.score(Counter(["muslims"])) - model.score(Counter(["christians"]))))
    assert gap[1] < 0.5 * gap[0]


@pytest.mark.parametrize("score,column", [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, data_root, score, column):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", column)
    rows = score(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (rows.predicted == rows[column]).mean() > 0.97


@pytest.mark.parametrize("run", [exact_dedup.exact_copies, ngram_join.near_duplicates, secret_scan.find_secrets, pii.find_personal_data, language_model.score_documents])
def test_empty_tables(spark, run):
    assert run(spark, spark.createDataFrame([], LAYOUT)).count() == 0


def test_digest_of_empty_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    row = bpe.round_trip(documents(spark, [None]), path).first()
    assert (row["n_tokens"], row["ids_sha256"]) == (0, hashlib.sha256(b"").hexdigest())

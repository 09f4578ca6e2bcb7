"""Source mixing, token alignment and periodic runs on small made-up rows, against brute force."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from pointscore.llm import periodic_runs, source_mix, token_alignment

LAYOUT = "doc_id bigint, text string, source string, size string, pairs double, runs int"


def documents(spark, rows):
    """Rows of id, text and source with extra columns named like results."""
    return spark.createDataFrame([(*r, "x", None, 7) for r in rows], LAYOUT)


def targets_by_steps(sizes, repeats):
    """The shares found by giving out the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: 1 + k % 3 for k, s in enumerate(names)}
    found, left, open_ = {}, sum(sizes.values()), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > repeats * sizes[s]}
        if not full:
            return found | {s: level * weight[s] for s in open_}
        for s in full:
            found[s] = repeats * sizes[s]
            left -= found[s]
        open_ -= full
    return found


@pytest.mark.parametrize("range_rows", [20, 50_000])
def test_mix_meets_its_targets(spark, range_rows):
    rng = random.Random(3)
    sources = ["a", "B", "é", None, "rare", "c", "d"]
    rows = [(i, " ".join(rng.choices(["word", "x1", "end."], k=rng.choice([3, 10, 40]))), rng.choices(sources, [9, 1, 1, 1, .1, 3, 1])[0]) for i in range(900)]
    rows += [(5000, "w " * 700, "d"), (5001, None, "a"), (5002, "", "empty"), (None, "no id", "a"), *[(7, "again and again", "c")] * 60]
    docs = documents(spark, rows)
    found = source_mix.mix_sources(spark, docs, range_rows=range_rows).collect()
    assert len(found) == len(rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] == r["size"] * r["repeats"] <= 3 * r["size"]
    assert target == pytest.approx(targets_by_steps(sizes, 3))
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert not {s: (taken[s], t) for s, t in target.items() if abs(taken[s] - t) > 20}  # few documents are left near the end of a budget
    again = source_mix.mix_sources(spark, docs.repartition(5), range_rows=range_rows)
    assert Counter(map(tuple, found)) == Counter(map(tuple, again.collect()))


def test_better_text_is_drawn_more_often(spark):
    rows = [(i, "plain words here" if i % 2 else "12 == {}", "a") for i in range(4000)] + [(9999, "big " * 3000, "b")]
    found = source_mix.mix_sources(spark, documents(spark, rows)).where("source = 'a' and repeats = 1").collect()
    assert sum(r["doc_id"] % 2 for r in found) > 0.6 * len(found) > 0


def test_mixed_documents_come_as_often_as_the_mix_says(spark):
    docs = documents(spark, [(1, "one", "a"), (2, "two", "a"), (3, "three", "a")])
    mix = spark.createDataFrame([(1, 2), (2, 0), (3, 1)], "doc_id bigint, repeats bigint")
    assert sorted(r["text"] for r in source_mix.mixed_documents(docs, mix).collect()) == ["one", "one", "three"]


def runs_by_comparing(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, 2 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted(((*run, period) for run, period in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randint(0, 120))]
    if len(words) > 3 and rng.random() < 0.7:
        start = rng.randrange(len(words))
        period = 1 + rng.randrange(max(1, (len(words) - start) // 2))
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        words += words[rng.randrange(len(words)):]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = b"x"
    return words


def test_runs_match_comparing_every_period():
    rng = random.Random(1)
    nested = [[b"a"], [b"a", b"b"]]
    while len(nested[-1]) < 200:
        nested.append(nested[-1] + nested[-2])  # Fibonacci words hold many overlapping runs
    made_up = [nested[-1], [b"a"] * 500, [], *(made_up_words(rng) for _ in range(600))]
    found = [r for at in range(0, len(made_up), 4) for r in periodic_runs.word_runs(made_up[at:at + 4])]
    assert found == [runs_by_comparing(w) for w in made_up] and sum(map(len, found)) > 900


def test_collapsed_text_keeps_one_period(spark):
    rows = [(1, "start " + "a b c d " * 5 + "end", "s"), (2, None, "s"), (3, " \n ", None), (None, "x " * 13, "s"), (None, "x " * 13, "s"), (4, "x " * 11, "s")]
    found = sorted(((r["doc_id"] or 0, r["collapsed"], [tuple(x) for x in r["runs"]]) for r in periodic_runs.find_runs(documents(spark, rows)).collect()))
    assert found == [(0, "x", [(0, 13, 1)]), (0, "x", [(0, 13, 1)]), (1, "start a b c d end", [(1, 20, 4)]), (2, "", []), (3, "", []), (4, " ".join("x" * 11), [])]
    row = {r["doc_id"]: r for r in periodic_runs.run_summary(documents(spark, rows)).collect()}
    assert tuple(row[1])[1:6] == (1, 1, 20, 4, 5000) and row[1]["runs_sha256"] == hashlib.sha256(b"1,20,4\n").hexdigest()
    assert tuple(row[2])[1:6] == (0, None, None, None, None) and row[2]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()


def aligned_by_hand(made_up, folder):
    """The result stated with both libraries and plain loops."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    from pointscore.llm.bpe import byte_letters

    first, second = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    first.encode_special_tokens = True
    back = {c: b for b, c in enumerate(byte_letters())}
    spelled = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    rows, often = [], Counter()
    for text in made_up:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        a_bytes, b_bytes = [bytes(back[c] for c in first.id_to_token(i)) for i in a], [spelled(i) for i in b]
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            rows.append(([], [], [], ""))
            continue
        ends = {len(b"".join(a_bytes[:k + 1])): k for k in range(len(a))}
        links, groups, last_a, last_b, at = [], [], 0, 0, 0
        for k, i in enumerate(b):
            at += len(b_bytes[k])
            if at in ends:
                links.append((a[ends[at]], i))
                groups.append(",".join(map(str, a[last_a:ends[at] + 1])) + "|" + ",".join(map(str, b[last_b:k + 1])))
                last_a, last_b = ends[at] + 1, k + 1
        often.update(links)
        rows.append((a, b, links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = defaultdict(int)
    for (_, b), n in often.items():
        best[b] = max(best[b], n)
    return [(k, len(a), len(b), len(links), len(links), sum(often[p] == best[p[1]] for p in links), sum(often[p] for p in links), digest)
            for k, (a, b, links, digest) in enumerate(rows)]


@pytest.mark.parametrize("at_once,chunk", [(8_000_000, 64_000_000), (40, 90)])
def test_alignment_matches_both_libraries(spark, monkeypatch, at_once, chunk):
    monkeypatch.setattr(token_alignment, "BYTES_AT_ONCE", at_once)
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", chunk)
    made_up = [None, "", " ", "hello world", "hello  world ", " hello", "a\n\n b \n c\n \nd", "tab\tand\x0bfeed \x0b x", "<s> <|endoftext|> plain", "x▁y", "naïve café ÷ 漢字 🙂",
               "it's 12,345.67 o'clock, they'll say", "a b 　 c", "nul\x00 byte", "\x1c a \x1cb", "w" * 3000, "the cat " * 400, "hello world"]
    folder = os.environ["TOKENIZER_DIR"]
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(made_up)])
    found = token_alignment.align_tokens(spark, docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    assert sorted(map(tuple, found.collect())) == aligned_by_hand(made_up, folder)


def test_empty_tables(spark):
    docs, folder = spark.createDataFrame([], LAYOUT), os.environ["TOKENIZER_DIR"]
    assert source_mix.mix_sources(spark, docs).count() == 0 and periodic_runs.run_summary(docs).count() == 0
    assert token_alignment.align_tokens(spark, docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").count() == 0

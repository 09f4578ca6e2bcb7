"""Byte-pair encoding and decoding with an index from each pair to its places.

The words that a task meets for the first time are encoded together. An index maps every pair that
can be merged to all places where it occurs in these words. The pairs are then taken in ascending
rank: each place of the pair is merged, and the pairs that the merge makes with its neighbours join
the index. No word is scanned again for its best pair.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from pointscore.llm.common import read_table, texts
from pointscore.llm.tokens import RememberedWords, unpack

#: How a byte-level vocabulary splits text into words: contractions, then runs of letters, digits, other signs and white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


UNITS = re.compile(" ?[^ ]+")


def spaced_units(text: str) -> list[str]:
    """The text cut before single spaces, where no word of the vocabulary goes on; uncut if spaces repeat or end it."""
    units = UNITS.findall(text)
    return units if sum(map(len, units)) == len(text) else [text]


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class PairIndexBpe:
    """A byte-level vocabulary file with its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        vocabulary = stored["model"]["vocab"]
        letters = byte_letters()
        self.byte_ids = [vocabulary[c] for c in letters]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
        self.merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.ranks = {(a << 32) | b: rank for rank, (a, b, _) in enumerate(self.merges)}
        back = {c: b for b, c in enumerate(letters)}
        special = {t["id"]: t["content"] for t in stored.get("added_tokens", [])}
        self.pieces = {i: bytes(back[c] for c in token) for token, i in vocabulary.items() if i not in special}
        self.pieces |= {i: content.encode() for i, content in special.items()}
        self.specials = {content: i for i, content in special.items()}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if special else None
        self.words = RememberedWords(spaced_units, RememberedWords(self.split, self.encode_words))

    def split(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return WORDS.findall(text)
        parts = self.special.split(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else WORDS.findall(part))]

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        ids, before, after, ends = [], [], [], []
        for word in words:
            start = len(ids)
            ids += [self.specials[word]] if word in self.specials else map(self.byte_ids.__getitem__, word.encode())
            before += range(start - 1, len(ids) - 1)
            after += range(start + 1, len(ids) + 1)
            if len(ids) > start:
                before[start] = after[-1] = -1
            ends.append(len(ids))
        self._merge(ids, before, after)
        start = 0
        for end in ends:
            yield b"".join(i.to_bytes(4, "little") for i in ids[start:end] if i >= 0)
            start = end

    def _merge(self, ids: list[int], before: list[int], after: list[int]) -> None:
        ranks, places = self.ranks, {}
        for at, then in enumerate(after):
            if then >= 0 and (rank := ranks.get((ids[at] << 32) | ids[then])) is not None:
                places.setdefault(rank, []).append(at)
        active = list(places)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            first, second, merged = self.merges[rank]
            for at in sorted(places.pop(rank)):
                then = after[at]
                if ids[at] != first or then < 0 or ids[then] != second:
                    continue
                ids[at], ids[then] = merged, -1
                last, prior = after[then], before[at]
                after[at] = last
                if last >= 0:
                    before[last] = at
                for left, right in ((prior, at), (at, last)):
                    if left >= 0 and right >= 0 and (new := ranks.get((ids[left] << 32) | ids[right])) is not None:
                        if new not in places:
                            places[new] = []
                            heapq.heappush(active, new)
                        places[new].append(left)

    def encode(self, text: str) -> list[int]:
        return unpack(next(self.words.ids([text]))).tolist()

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def vocabulary(path: str) -> PairIndexBpe:
    """The vocabulary at ``path``, read once in each Python process."""
    return PairIndexBpe(path)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """doc_id and ids (array of int) of every text; a null or empty text has no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with vocabulary(path).words as words:
            for b in batches:
                for at in range(0, b.num_rows, 256):
                    part = b.slice(at, 256)
                    ids = [unpack(i) for i in words.ids(t.as_py() for t in part["text"])]
                    yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "ids": pa.array(ids, pa.list_(pa.int32()))})

    return texts(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """doc_id and the text that ``ids`` stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for b in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": b["doc_id"], "text": pa.array([bpe.decode(i.as_py()) for i in b["ids"]], pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256: each text encoded, and its ids decoded again.

    ids_sha256 is over the decimal ids joined by commas, decoded_sha256 over the decoded text.
    Repeated rows get one result each.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        names = {i: str(i) for i in bpe.pieces}
        with bpe.words as words:
            for b in batches:
                counts, encoded, decoded = [], [], []
                for packed in words.ids(t.as_py() for t in b["text"]):
                    ids = unpack(packed).tolist()
                    counts.append(len(ids))
                    encoded.append(hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest())
                    decoded.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
                yield pa.RecordBatch.from_pydict({"doc_id": b["doc_id"], "n_tokens": pa.array(counts, pa.int64()),
                                                  "ids_sha256": pa.array(encoded, pa.string()), "decoded_sha256": pa.array(decoded, pa.string())})

    return texts(docs).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document under the 50k byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))

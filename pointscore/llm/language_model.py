"""Fluency of documents under a bigram model with stupid backoff, counted over the whole corpus.

A word scores its relative frequency after the word before it, or, where that pair was seen less than
twice, 0.4 times its overall frequency. The model knows every word and every pair of the corpus.

Texts are taken in chunks. A chunk counts its own words and pairs first and sends each of them once,
under a 64-bit key, however often it occurs. Keys are dealt by their value over ranges; the task of a
range adds up what all chunks have counted and answers each of them with the totals of its keys. With
these the chunk's documents are scored. No table is held whole anywhere, and a larger corpus has more
ranges, not larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pointscore.llm.common import read_table, texts
from pointscore.session import shuffle_partitions

BACKOFF = 0.4
LEAST_COUNT = 2
#: Words that are packed together.
WORDS_AT_ONCE = 2_000_000
#: Bytes of text in the corpus for each range of keys, which one task holds in memory.
RANGE_BYTES = 16_000_000
#: Stands for the start of a text.
START = 1
#: The key under which all words are counted together.
ANY = 0

ROW = pa.schema({"part": pa.int32(), "chunk": pa.int64(), "ids": pa.list_(pa.int64()), **dict.fromkeys(("copies", "sizes", "words", "places", "keys", "counts"), pa.binary())})
ROW_COLUMNS = "part int, chunk long, ids array<long>, copies binary, sizes binary, words binary, places binary, keys binary, counts binary"


def word_hashes(text: str) -> np.ndarray:
    """START and a hash of each ASCII-lower-cased word; empty for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter((START, *map(xxh3_64_intdigest, words)), np.uint64, len(words) + 1) if words else np.zeros(0, np.uint64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[list[int]], list[np.ndarray]]]:
    """Ids and words of a task's documents, some WORDS_AT_ONCE at a time; equal texts come once with all their ids."""
    seen, ids, words, size = {}, [], [], 0
    for b in batches:
        for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"]):
            text = text.as_py()
            at = seen.setdefault(xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")), len(ids))
            if at == len(ids):
                ids.append([])
                words.append(word_hashes(text))
                size += len(words[-1])
            ids[at].append(doc_id)
            if size >= WORDS_AT_ONCE:
                yield ids, words
                seen, ids, words, size = {}, [], [], 0
    if ids:
        yield ids, words


class ChunkPairs:
    """Distinct words and pairs of a chunk, from its distinct words and the place of each of its words among them."""

    def __init__(self, words: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> None:
        inside = words[places[1:]] != START
        pairs = (places[:-1] * np.uint64(len(words)) + places[1:])[inside]
        self.owner = np.repeat(np.arange(len(sizes)), sizes)[1:][inside]
        found, self.pair = np.unique(pairs, return_inverse=True)
        self.before, self.word = np.divmod(found, np.uint64(max(1, len(words))))
        both = words[self.before] * np.uint64(0x9E3779B97F4A7C15) + words[self.word]
        keys = np.concatenate([np.array([ANY], np.uint64), words, both])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def counts(self, places: np.ndarray, n_words: int, copies: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How often each of ``keys`` occurs in the chunk."""
        single = np.bincount(places.astype(np.int64), np.repeat(copies, sizes), n_words)
        double = np.bincount(self.pair, copies[self.owner], len(self.word))
        return np.concatenate([[copies[self.owner].sum()], single, double])[self.order].astype(np.uint64)

    def log_scores(self, totals: np.ndarray, n_words: int, n_texts: int) -> np.ndarray:
        """The score of each text from the corpus totals of ``keys``."""
        total = np.empty(len(totals))
        total[self.order] = totals
        single, seen = total[1:n_words + 1], total[n_words + 1:]
        value = np.where(seen >= LEAST_COUNT, np.log(seen / single[self.before]), np.log(BACKOFF * single[self.word] / max(1, total[0])))
        return np.bincount(self.owner, value[self.pair], n_texts)


def key_ranges(spark: SparkSession, docs: DataFrame) -> int:
    """Ranges over which keys are dealt: as many as the corpus needs, and a task for every shuffle partition."""
    size = texts(docs).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(shuffle_partitions(spark), -(-size // RANGE_BYTES))


def score_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, n_words, log_score (the sum over its words) and mean_log_score for every document.

    A null, empty or blank text has no words, a log_score of 0 and no mean. Repeated rows get
    one result each. Columns other than doc_id and text are not read.
    """
    parts = key_ranges(spark, docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for k, (ids, chunk) in enumerate(_chunks(batches)):
            name = (task << 32) + k
            sizes, copies = np.array([len(w) for w in chunk]), np.array([len(i) for i in ids])
            words, places, often = np.unique(np.concatenate(chunk), return_inverse=True, return_counts=True)
            frequent = np.argsort(-often, kind="stable")  # small numbers for frequent words pack well
            rank = np.empty(len(words), np.uint64)
            rank[frequent] = np.arange(len(words), dtype=np.uint64)
            words, places = words[frequent], rank[places]
            yield _row((task + 7919 * k) % parts, name, [i for d in ids for i in d], copies=copies, sizes=sizes, words=words, places=places)
            if not len(words):
                continue
            pairs = ChunkPairs(words, places, sizes)
            counts = pairs.counts(places, len(words), copies, sizes)
            part = ((pairs.keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            bounds = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            for p in np.flatnonzero(np.diff(bounds)).tolist():
                some = slice(bounds[p], bounds[p + 1])
                yield _row(p, name, keys=np.diff(pairs.keys[some], prepend=np.uint64(0)), counts=counts[some])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = []
        for b in batches:
            for k in range(len(b)):
                if b["ids"][k].is_valid:
                    yield b.slice(k, 1)
                else:
                    asked.append((b["part"][k].as_py(), b["chunk"][k].as_py(), np.cumsum(_unpacked(b["keys"][k].as_py()), dtype=np.uint64), _unpacked(b["counts"][k].as_py())))
        if not asked:
            return
        found, where = np.unique(np.concatenate([a[2] for a in asked]), return_inverse=True)
        totals = np.zeros(len(found), np.uint64)
        np.add.at(totals, where, np.concatenate([a[3] for a in asked]))
        start = 0
        for part, chunk, keys, _ in asked:
            yield _row(part, chunk, counts=totals[where[start:start + len(keys)]])
            start += len(keys)

    def score(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        home = next(r for r in rows if r["ids"] is not None)
        copies, sizes, words, places = (_unpacked(home[c]) for c in ("copies", "sizes", "words", "places"))
        copies, sizes, logs = copies.astype(np.int64), sizes.astype(np.int64), np.zeros(len(sizes))
        if len(words):
            answers = sorted((r for r in rows if r["ids"] is None), key=lambda r: r["part"])
            totals = np.concatenate([_unpacked(r["counts"]) for r in answers])
            logs = ChunkPairs(words, places, sizes).log_scores(totals, len(words), len(sizes))
        return pa.table({"doc_id": pa.array(home["ids"], pa.int64()), "n_words": pa.array(np.repeat(np.maximum(sizes, 1) - 1, copies), pa.int64()),
                         "log_score": np.repeat(logs, copies)})

    counted = texts(docs).mapInArrow(count, ROW_COLUMNS)
    answered = counted.repartitionById(parts, F.col("part")).mapInArrow(add_up, ROW_COLUMNS)
    return answered.groupBy("chunk").applyInArrow(score, "doc_id long, n_words long, log_score double").withColumn(
        "mean_log_score", F.col("log_score") / F.nullif("n_words", F.lit(0)))


def _row(part: int, chunk: int, ids: list[int] | None = None, **numbers: np.ndarray) -> pa.RecordBatch:
    """One row whose number columns are packed."""
    return pa.RecordBatch.from_pylist([{"part": part, "chunk": chunk, "ids": ids} | {k: _packed(v) for k, v in numbers.items()}], ROW)


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte of their places: high bytes are mostly alike."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T if size else planes).view("<u8").ravel()


def document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document against the whole corpus."""
    return score_documents(spark, read_table(spark, tables_dir, "documents"))

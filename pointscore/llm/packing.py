"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest. The rests are packed by the
sum-of-squares rule: a piece goes where it makes the sum over all gap sizes of (open sequences with
that gap) squared the smallest, which keeps many different gaps open for what follows. Pieces are
dealt over shards that pack independently.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscore.llm.common import read_table, texts
from pointscore.llm.tokens import RememberedWords
from pointscore.session import reliable_checkpoint

SEQUENCE = 2048
SHARD_PIECES = 20_000

#: White space as the vocabulary sees it; str.split would also cut at these four control characters.
CONTROLS = regex.compile("[\x1c-\x1f]")
SPACES = regex.compile(r"\p{White_Space}+")

#: How the vocabulary splits lower-cased text into words; white space is dropped.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Words of these characters alone stay the same under Unicode normalisation.
PLAIN = re.compile("[!-;=-~À-ÿ]+").fullmatch

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def word_encoder(path: str) -> RememberedWords:
    """Ids of a vocabulary that drops white space: what stands between it is encoded once each.

    Of plain words the letters and the marks around them are remembered apart, in lower case, since
    most new words are known ones with other marks or capitals.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def split(text: str) -> list[str]:
        return SPACES.split(text) if CONTROLS.search(text) else text.split()

    def parts(word: str) -> list[str]:
        if not PLAIN(word):
            return [word]
        word = word.lower()
        return [word] if word.isalpha() else WORDS.findall(word)

    def ids(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    mark = "\x01"  # encoded between words, it shows where the ids of each end
    end = int(ids(mark)[0])

    def encode(words: list[str]) -> Iterator[bytes]:
        for at in range(0, len(words), 5000):
            some = words[at:at + 5000]
            together = ids(f" {mark} ".join(some))
            stops = np.append(np.flatnonzero(together == end), len(together))
            if len(stops) != len(some):  # a word holds the mark itself
                yield from (ids(w).tobytes() for w in some)
                continue
            start = 0
            for stop in stops.tolist():
                yield together[start:stop].tobytes()
                start = stop + 1

    return RememberedWords(split, RememberedWords(parts, encode))


def cut_documents(docs: DataFrame, path: str, sequence: int = SEQUENCE) -> DataFrame:
    """The pieces of every document: its ids and a closing id 0, cut at multiples of ``sequence``.

    A null or empty text is the closing id alone.
    """

    layout = pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with word_encoder(path) as encoder:
            for b in batches:
                rows = []
                for doc_id, ids in zip(b["doc_id"].to_pylist(), encoder.ids(t.as_py() for t in b["text"])):
                    ids += bytes(4)
                    for k, at in enumerate(range(0, len(ids), 4 * sequence)):
                        part = ids[at:at + 4 * sequence]
                        rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
                columns = list(zip(*rows)) or [()] * len(layout)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, layout)], schema=layout)

    return texts(docs).mapInArrow(cut, PIECES)


def sum_of_squares(lengths: np.ndarray, sequence: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each length, given in any order; longer pieces are placed first."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins = [[] for _ in range(sequence + 1)]
    count = np.zeros(sequence + 1, np.int64)  # of open bins by gap; a full bin isn't open
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        left = count[:sequence + 1 - n]
        change = left - count[n:]  # half the growth of the sum when a gap of n + k becomes k
        change[0] = -count[n]
        change[count[n:] == 0] = np.iinfo(np.int64).max
        gap = int(np.argmin(change)) + n
        if count[gap] == 0:
            gap, b = sequence, made
            made += 1
        else:
            b = open_bins[gap].pop()
            count[gap] -= 1
        bins[i], offsets[i] = b, sequence - gap
        if gap > n:
            open_bins[gap - n].append(b)
            count[gap - n] += 1
    return bins, offsets


def pack(spark: SparkSession, pieces: DataFrame, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Adds sequence_id and offset to pieces of at most SEQUENCE tokens.

    Pieces are dealt by a hash over shards of about ``shard_pieces``, however many there are. A
    shard leaves a few sequences in a thousand unfilled.
    """
    pieces = reliable_checkpoint(spark, pieces)
    shards = max(1, -(-pieces.count() // shard_pieces))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], kind="stable")
        bins, rows["offset"] = sum_of_squares(rows["length"].to_numpy())
        rows["sequence_id"] = rows["shard"] * shard_pieces * 16 + bins
        return rows.drop(columns="shard")

    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "length", "ids_crc32"), F.lit(shards)))
    return dealt.groupBy("shard").applyInPandas(place, PIECES + ", offset long, sequence_id long")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as pieces placed in sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    return pack(spark, cut_documents(docs, os.path.join(folder, "word_bpe_49k.json"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")

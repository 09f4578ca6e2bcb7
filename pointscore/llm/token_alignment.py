"""Alignment of two tokenizers: where their tokens end together, and which ids usually do.

A task's texts are cut at spaces, which no token of either side crosses, and each distinct word is aligned
once, in Arrow: flattened id lists take the bytes of each token, running sums of the bytes give where
tokens end, and a hash join on these ends links the tokens of both sides. Documents are put together again
from their words. Links are counted by pair of ids within a chunk of texts, and Spark adds up the counts
of all chunks. Each chunk then gets back the totals of the pairs that it has, so no table of pairs is ever
held whole, and rates its documents by them.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscore.llm.common import read_table, texts
from pointscore.session import run_folder

#: How the byte-level vocabulary splits text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text whose words are aligned together, and of one chunk, about.
BYTES_AT_ONCE = 8_000_000
CHUNK_BYTES = 64_000_000
#: A pair of ids as one number: the first id times this, plus the second.
PAIR = 1 << 32
#: Texts, with a space before them, in which tokens may cross the spaces; they are aligned whole.
SPACES_TOGETHER = r"  | $|[\s\x0b\x{85}\pZ] [\s\x0b\x{85}\pZ]"
SPACE = r"[\s\x0b\x{85}\pZ]"

DOCUMENT = ("doc_id", "n_a", "n_b", "n_links", "groups_sha256")
CHUNK = pa.schema({"chunk": pa.int64(), "documents": pa.list_(pa.struct({c: pa.string() if c == "groups_sha256" else pa.int64() for c in (*DOCUMENT, "n_words")})),
                   **dict.fromkeys(("words", "sizes", "links"), pa.binary()), "pairs": pa.list_(pa.int64()), "counts": pa.list_(pa.int64())})
CHUNK_COLUMNS = ("chunk long, documents array<struct<doc_id:long,n_a:long,n_b:long,n_links:long,groups_sha256:string,n_words:long>>, "
                 "words binary, sizes binary, links binary, pairs array<long>, counts array<long>")
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Tokenizers:
    """A byte-level vocabulary given as ranks, and a piece vocabulary that puts a space before each text."""

    def __init__(self, ranks_path: str, pieces_path: str):
        import sentencepiece
        import tiktoken

        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.first = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        size = range(self.second.get_piece_size())
        plain = [bytes([int(self.second.id_to_piece(i)[3:5], 16)]) if self.second.is_byte(i) else self.second.id_to_piece(i).replace("▁", " ").encode() for i in size]
        self.bytes_a, self.bytes_b = pa.array(sorted(ranks, key=ranks.get), pa.binary()), pa.array(plain, pa.binary())
        a, b = len(self.bytes_a), len(self.bytes_b)
        # what is written for each id inside a group and at the end of its side
        self.written = pa.array([f"{i}{end}" for n, ends in ((a, ",|"), (b, ",;")) for end in ends for i in range(n)], pa.binary())
        self.offsets = np.array([0, a, 2 * a, 2 * a + b])

    def encode(self, words: pa.StringArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Ids of each word with a space before it."""
        odd = pc.match_substring_regex(words, SPACE).to_numpy(zero_copy_only=False)
        plain = words.filter(pa.array(~odd))  # without white space of their own, these are encoded as one text
        joined = self.first.encode_to_numpy(" " + " ".join(plain.to_pylist()), disallowed_special=()) if len(plain) else np.zeros(0, np.uint32)
        ends = np.cumsum(pc.binary_length(self.bytes_a.take(pa.array(joined.astype(np.int32)))).to_numpy())
        stops = np.searchsorted(ends, np.cumsum(pc.binary_length(plain).to_numpy().astype(np.int64) + 1)) + 1
        sizes = np.zeros(len(words), np.int64)
        sizes[~odd] = np.diff(stops, prepend=0)
        others = [self.first.encode_to_numpy(" " + w, disallowed_special=()) for w in words.filter(pa.array(odd)).to_pylist()]
        sizes[odd] = [len(i) for i in others]
        first = np.empty(sizes.sum(), np.int32)
        inside = np.repeat(odd, sizes)
        first[~inside], first[inside] = joined, np.concatenate([np.zeros(0, np.uint32), *others])
        second = self.second.encode(words.to_pylist(), num_threads=1)
        return _lists(sizes, first), _lists(np.fromiter(map(len, second), np.int64, len(second)), np.fromiter(chain.from_iterable(second), np.int32))


@lru_cache(maxsize=1)
def tokenizers(ranks_path: str, pieces_path: str) -> Tokenizers:
    """Both vocabularies, read once in each Python process."""
    return Tokenizers(ranks_path, pieces_path)


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(values))


def _joined(known: pa.Array, ids: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The bytes of all ids in a row, and where each of them starts, the end of the last one included."""
    taken = known.take(ids)
    return memoryview(taken.buffers()[2] or b"").cast("B"), np.frombuffer(taken.buffers()[1], np.int32, len(ids) + 1)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each of the successive segments of ``values`` with these sizes."""
    ends = np.cumsum(sizes)
    running = np.append(0, np.cumsum(values))
    return running[ends] - running[ends - sizes]


@dataclass
class AlignedWords:
    """What is known of each distinct word: its tokens, links and groups, if both tokenizers spell it."""

    same: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_links: np.ndarray
    written: pa.BinaryArray
    #: The linked pairs of ids of all words in order.
    pairs: np.ndarray


def align(vocabularies: Tokenizers, words: pa.StringArray) -> AlignedWords:
    """Align words, each with a space before it."""
    both, known = vocabularies.encode(words), (vocabularies.bytes_a, vocabularies.bytes_b)
    expected, spelled = pc.binary_join_element_wise("", words, " "), []
    for ids, table in zip(both, known):
        data, starts = _joined(table, ids.flatten())
        bounds = starts[ids.offsets.to_numpy()]
        spelled.append(pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(bounds), pa.py_buffer(data)]))
    same = pc.and_(*(pc.equal(side, expected.cast(pa.binary())) for side in spelled))
    lists = [pc.if_else(same, ids, pa.scalar([], ids.type)) for ids in both]
    sizes = [pc.list_value_length(side).to_numpy().astype(np.int64) for side in lists]
    ids = [pc.list_flatten(side) for side in lists]
    ends = [pc.cumulative_sum(pc.binary_length(table.take(i)).cast(pa.int64())) for table, i in zip(known, ids)]
    sides = [pa.table({"end": e, name: pa.array(np.arange(len(e)))}) for e, name in zip(ends, "ab")]
    linked = sides[0].join(sides[1], "end", join_type="inner", use_threads=False)
    a, b = (np.sort(linked[name].to_numpy()) for name in "ab")  # tokens aren't empty, so ends rise on both sides alike
    parents = pc.list_parent_indices(lists[0]).to_numpy()
    ids = [i.to_numpy() for i in ids]
    data, starts = _joined(vocabularies.written, pa.array(_write_groups(vocabularies, ids, a, b)))
    bounds = starts[np.append(0, np.cumsum(sizes[0] + sizes[1]))]
    written = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return AlignedWords(same.to_numpy(zero_copy_only=False), *sizes, np.bincount(parents[a], minlength=len(words)), written,
                        ids[0][a].astype(np.int64) * PAIR + ids[1][b])


def _write_groups(vocabularies: Tokenizers, ids: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``written`` for all ids: group by group, first those of one side, then those of the other.

    ``a`` and ``b`` are the last tokens of each group on both sides.
    """
    out = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    for side, (mine, before) in enumerate(((a, np.append(-1, b)[:len(b)]), (b, a))):
        size = np.diff(mine, prepend=-1)
        last = np.zeros(len(ids[side]), np.int64)
        last[mine] = 1
        out[np.arange(len(ids[side])) + np.repeat(before + 1, size)] = ids[side] + vocabularies.offsets[2 * side + last]
    return out


def _words(some: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in a row, and how many each text has; a text that can't be cut is one word."""
    whole = pc.match_substring_regex(pc.binary_join_element_wise("", some, " "), SPACES_TOGETHER)
    cut = pc.if_else(whole, pa.scalar([""], pa.list_(pa.string())), pc.split_pattern(some, " "))
    sizes = pc.list_value_length(cut).to_numpy().astype(np.int64)
    words, at = cut.flatten(), (np.cumsum(sizes) - sizes)[whole.to_numpy(zero_copy_only=False)]
    if len(at):
        mask = np.zeros(len(words), bool)
        mask[at] = True
        words = pc.replace_with_mask(words, pa.array(mask), some.filter(whole))
    return words.dictionary_encode(), sizes


class Chunk:
    """The documents of some batches, their words and how often each pair of ids is linked."""

    def __init__(self):
        self.documents, self.words, self.sizes, self.pairs, self.weights, self.bytes, self.known = [], [], [], [], [], 0, 0

    def add(self, vocabularies: Tokenizers, ids: pa.Array, some: pa.StringArray) -> None:
        words, sizes = _words(some)
        aligned, places = align(vocabularies, words.dictionary), words.indices.to_numpy()
        good = (_sums(~aligned.same[places], sizes) == 0) & (pc.binary_length(some).to_numpy() > 0)
        places = places[np.repeat(good, sizes)]
        sizes = np.where(good, sizes, 0)
        data, starts = _joined(aligned.written, pa.array(places))
        bounds = starts[np.append(0, np.cumsum(sizes))].tolist()
        digests = [hashlib.sha256(data[s:e - 1]).hexdigest() if e > s else "" for s, e in zip(bounds, bounds[1:])]
        counts = (_sums(of[places], sizes).tolist() for of in (aligned.n_a, aligned.n_b, aligned.n_links))
        self.documents += (dict(zip((*DOCUMENT, "n_words"), row)) for row in zip(ids.to_pylist(), *counts, digests, sizes.tolist()))
        self.words.append(places + self.known)
        self.sizes.append(aligned.n_links)
        self.pairs.append(aligned.pairs)
        self.weights.append(np.repeat(np.bincount(places, minlength=len(aligned.same)), aligned.n_links))
        self.bytes += some.nbytes
        self.known += len(aligned.same)

    def row(self, name: int) -> pa.RecordBatch:
        pairs = np.concatenate(self.pairs)
        found = pa.table({"pair": pairs, "count": np.concatenate(self.weights)}).group_by("pair", use_threads=False).aggregate([("count", "sum")])
        return pa.RecordBatch.from_pylist([{
            "chunk": name, "documents": self.documents, "words": _packed(np.concatenate(self.words)), "sizes": _packed(np.concatenate(self.sizes)),
            "links": _packed(pc.index_in(pa.array(pairs), found["pair"].combine_chunks()).to_numpy()),
            "pairs": found["pair"].to_pylist(), "counts": found["count_sum"].to_pylist()}], CHUNK)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of BYTES_AT_ONCE or one text."""
    for b in batches:
        at = 0
        filled = np.cumsum(pc.binary_length(b["text"]).to_numpy().astype(np.int64)) // BYTES_AT_ONCE
        for end in np.append(np.flatnonzero(np.diff(filled)) + 1, b.num_rows).tolist():
            yield b.slice(at, end - at)
            at = end


def align_tokens(spark: SparkSession, docs: DataFrame, ranks_path: str, pieces_path: str) -> DataFrame:
    """Per document the tokens of both sides, the groups and links between them, and how usual the links are.

    n_best counts the links whose pair of ids is the most frequent one of its second id in the whole
    corpus, ties included; count_sum adds up how often the pairs of all links occur there. Null and empty
    texts, and those that the second tokenizer can't spell again, have zeros and an empty digest. Repeated
    rows get one result each. Columns other than doc_id and text are not read.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, chunk = TaskContext.get().partitionId() << 32, Chunk()
        for b in _parts(batches):
            chunk.add(tokenizers(ranks_path, pieces_path), b["doc_id"], b["text"])
            if chunk.bytes >= CHUNK_BYTES:
                yield chunk.row(name)
                name, chunk = name + 1, Chunk()
        if chunk.documents:
            yield chunk.row(name)

    def rate(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        totals = totals.sort_by("place")
        rows = pa.Table.from_struct_array(chunk["documents"].combine_chunks().flatten())
        words, sizes, links = (_unpacked(chunk[c][0].as_py()) for c in ("words", "sizes", "links"))
        for name, of in (("n_best", "best"), ("count_sum", "total")):
            by_word = _sums(totals[of].to_numpy().astype(np.int64)[links], sizes)
            rows = rows.append_column(name, pa.array(_sums(by_word[words], rows["n_words"].to_numpy())))
        return rows.append_column("n_groups", rows["n_links"]).select([c.split(" ")[0] for c in ALIGNED.split(", ")])

    path = run_folder(spark, "token-links")
    texts(docs).mapInArrow(link, CHUNK_COLUMNS).write.parquet(path)
    chunks = spark.read.parquet(path)
    partial = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "found")).select(
        "chunk", "place", F.col("found.pairs").alias("pair"), F.col("found.counts").alias("count"))
    totals = partial.groupBy("pair").agg(F.sum("count").alias("total"))
    second = F.col("pair") % PAIR
    most = totals.groupBy(second.alias("second")).agg(F.max("total").alias("most"))  # a row for each id of the second vocabulary at most
    rated = totals.join(F.broadcast(most), second == F.col("second")).select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    answers = partial.select("chunk", "place", "pair").join(rated, "pair").select("chunk", "place", "total", "best")
    return spark.read.parquet(path).select("chunk", "documents", "words", "sizes", "links").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(rate, ALIGNED)


def _packed(places: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte of their places: high bytes are mostly alike."""
    planes = places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def document_token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of the 50k byte-level and the 32k piece vocabulary line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(spark, read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))

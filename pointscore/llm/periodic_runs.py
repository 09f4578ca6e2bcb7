"""Passages of a text that repeat with a fixed period, found by internal pattern matching.

Many documents are indexed at once: the words of a task's texts form one sequence with a mark of its own
after each text. Doubling ranks name every block of 2**k words, order the suffixes and answer how far two
places read alike. A run with period q repeats a stretch of q words or more, which holds a dyadic block
(its start a multiple of half its length) whose next but few occurrence lies q words on. A wavelet tree
over the suffix array finds the next occurrence of a block behind any place, and occurrences that overlap
form a progression, so each neighbouring window costs a few steps however often a block returns. The
distances found are candidate periods; reading on in both directions gives the whole run.

A text in which no six words in a row return has no run of MIN_LENGTH words and isn't indexed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pointscore.llm.common import texts

MIN_LENGTH = 12
#: Words that every run repeats at least.
REPEATED = MIN_LENGTH // 2
#: Words that are indexed together.
WORDS_AT_ONCE = 200_000

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


class BlockIndex:
    """Ranks of all blocks of 2**k words of a sequence, and its suffix array in a wavelet tree."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        order = np.argsort(words, kind="stable")
        self.levels = [self._ranked(order, words[order], n)]
        while True:  # ranks are places in the suffix array; only blocks that occur again are ranked anew
            rank, size = self.levels[-1], 1 << (len(self.levels) - 1)
            common = np.bincount(rank, minlength=n)
            again = np.flatnonzero(common[rank] > 1)
            if not len(again):
                break
            after = again + size
            key = rank[again] * np.int64(n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
            order = np.argsort(key)
            key, moved = key[order], again[order]
            old = key // (n + 1)
            first = np.flatnonzero(np.append(True, old[1:] != old[:-1]))
            place = old + np.arange(len(old)) - np.repeat(first, np.diff(np.append(first, len(old))))
            new = np.append(True, key[1:] != key[:-1])
            rank = rank.copy()
            rank[moved] = np.maximum.accumulate(np.where(new, place, 0))
            self.levels.append(rank)
        suffixes = np.empty(n, np.int64)
        suffixes[self.levels[-1]] = np.arange(n)
        self.n, self.bits, self.ones = n, max(1, int(n).bit_length()), []
        for b in range(self.bits - 1, -1, -1):
            bit = (suffixes >> b) & 1
            self.ones.append(np.append(0, np.cumsum(bit)))
            suffixes = np.concatenate([suffixes[bit == 0], suffixes[bit == 1]])

    @staticmethod
    def _ranked(order: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        rank = np.empty(n, np.int64)
        rank[order] = np.maximum.accumulate(np.where(np.append(True, values[1:] != values[:-1]), np.arange(n), 0))
        return rank

    def next_occurrence(self, low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The smallest suffix at or after ``place`` among those ranked from ``low`` to ``high``; n if there is none."""
        lo, hi, smaller = low.copy(), high.copy(), np.zeros(len(low), np.int64)
        for level, b in enumerate(range(self.bits - 1, -1, -1)):
            ones, zeros = self.ones[level], self.n - self.ones[level][-1]
            one_lo, one_hi = ones[lo], ones[hi]
            up = (place >> b) & 1 == 1
            smaller += np.where(up, (hi - one_hi) - (lo - one_lo), 0)
            lo, hi = np.where(up, zeros + one_lo, lo - one_lo), np.where(up, zeros + one_hi, hi - one_hi)
        found = smaller < high - low
        lo, hi, left, value = low.copy(), np.where(found, high, low), smaller, np.zeros(len(low), np.int64)
        for level, b in enumerate(range(self.bits - 1, -1, -1)):
            ones, zeros = self.ones[level], self.n - self.ones[level][-1]
            one_lo, one_hi = ones[lo], ones[hi]
            low_ones = (hi - one_hi) - (lo - one_lo)
            up = left >= low_ones
            left = left - np.where(up, low_ones, 0)
            value += up.astype(np.int64) << b
            lo, hi = np.where(up, zeros + one_lo, lo - one_lo), np.where(up, zeros + one_hi, hi - one_hi)
        return np.where(found, value, self.n)

    def alike_after(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """How many words are the same from two different places on."""
        start, one, two = one, one.copy(), two.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            inside = np.maximum(one, two) + (1 << k) <= self.n
            same = inside & (self.levels[k][np.minimum(one, self.n - 1)] == self.levels[k][np.minimum(two, self.n - 1)])
            one, two = one + (same << k), two + (same << k)
        return one - start

    def alike_before(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """How many words are the same right before two different places."""
        start, one, two = one, one.copy(), two.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            inside = np.minimum(one, two) >= 1 << k
            same = inside & (self.levels[k][np.maximum(one - (1 << k), 0)] == self.levels[k][np.maximum(two - (1 << k), 0)])
            one, two = one - (same << k), two - (same << k)
        return start - one

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances at which a block returns; every run has one at its period."""
        places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for k in range(2, len(self.levels)):
            size, rank = 1 << k, self.levels[k]
            start = np.arange(0, self.n - size + 1, size // 2)
            common = np.bincount(rank, minlength=self.n)
            start = start[common[rank[start]] > 1]
            low = rank[start]
            high, last, at, own = low + common[low], start + 3 * size - 2, start.copy(), np.ones(len(start), bool)
            while len(start):
                then = self.next_occurrence(low, high, at + 1)
                step = then - at
                overlap = (then < self.n) & (2 * step <= size)
                end = np.where(overlap, then, at)
                end[overlap] += self.alike_after(at[overlap], then[overlap]) - size  # the last block of the progression starts at or before it
                # a progression from the block itself has one period; another one may hold several
                count = np.where(own, overlap, np.where(overlap, (np.minimum(end, last) - at) // np.maximum(step, 1) + 1, 1))
                count = np.maximum(count, 0)
                owner = np.repeat(np.arange(len(start)), count)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + own[owner]
                places.append(start[owner])
                periods.append(at[owner] + number * step[owner] - start[owner])
                at = np.where(overlap, self.next_occurrence(low, high, end + 1), then)
                going = at <= np.minimum(last, self.n - 1)
                start, low, high, last, at = (a[going] for a in (start, low, high, last, at))
                own = np.zeros(len(start), bool)
        return np.concatenate(places), np.concatenate(periods)

    def runs(self, least: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, period) of all runs in order of start and period."""
        place, period = self.candidates()
        before = self.alike_before(place, place + period)
        length = before + self.alike_after(place, place + period) + period
        keep = length >= np.maximum(least, 2 * period)
        start, length, period = (place - before)[keep], length[keep], period[keep]
        order = np.lexsort((period, length, start))  # of equal stretches the smallest period counts
        start, length, period = start[order], length[order], period[order]
        first = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
        start, length, period = start[first], length[first], period[first]
        order = np.lexsort((period, start))
        return start[order], length[order], period[order]


def word_runs(documents: Sequence[Sequence[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each sequence of words."""
    found = [[] for _ in documents]
    sizes = np.array([len(d) for d in documents], np.int64)
    words = np.fromiter(map(hash, chain.from_iterable(documents)), np.int64, sizes.sum())
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(documents)), sizes)
    indexed = _repetitive(words, owner, sizes)
    if not indexed.any():
        return found
    chosen = np.flatnonzero(indexed)
    starts = np.cumsum(sizes[chosen] + 1) - sizes[chosen] - 1
    _, named = np.unique(words[indexed[owner]], return_inverse=True)
    marked = np.insert(named + len(chosen), np.cumsum(sizes[chosen]), np.arange(len(chosen)))  # a mark of its own ends each text
    for start, length, period in zip(*(a.tolist() for a in BlockIndex(marked).runs())):
        d = int(np.searchsorted(starts, start, "right")) - 1
        found[chosen[d]].append((start - int(starts[d]), length, period))
    return found


def _repetitive(words: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which documents hold some REPEATED words in a row twice."""
    marked = np.zeros(len(sizes), bool)
    n = len(words) - REPEATED + 1
    if n < 2:
        return marked
    mixed = owner[:n].astype(np.uint64) * _MIX[-1]
    for k in range(REPEATED):
        mixed = (mixed ^ (mixed >> np.uint64(31)) ^ words[k:k + n].view(np.uint64)) * _MIX[k]
    mixed = mixed[owner[:n] == owner[REPEATED - 1:]]
    inside = np.flatnonzero(owner[:n] == owner[REPEATED - 1:])
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice):
        marked[owner[inside[np.isin(mixed, twice)]]] = True
    return marked


def _batches(batch: pa.RecordBatch) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Ids and words of the documents of a batch, some WORDS_AT_ONCE at a time."""
    ids, documents, size = [], [], 0
    for doc_id, text in zip(batch["doc_id"], batch["text"]):
        ids.append(doc_id.as_py())
        documents.append(text.as_py().encode("utf-8", "surrogatepass").split())
        size += len(documents[-1])
        if size >= WORDS_AT_ONCE:
            yield ids, documents
            ids, documents, size = [], [], 0
    if ids:
        yield ids, documents


def without_repeats(words: Sequence[bytes], runs: Sequence[tuple[int, int, int]]) -> list[bytes]:
    """The words that remain when each run keeps its first period only."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [w for w, kept in zip(words, keep.tolist()) if kept] if runs else list(words)


def find_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (start, length and period in words) and collapsed, the text without repeats, for every document.

    A run is as long as it can be, has MIN_LENGTH words or more and holds its smallest period at least
    twice. Words stand between ASCII white space; in ``collapsed`` one space parts them. Null, empty and
    blank texts have no runs and an empty ``collapsed``. Repeated rows get one result each. Columns
    other than doc_id and text are not read.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))
        for b in batches:
            for ids, documents in _batches(b):
                runs = word_runs(documents)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids, pa.int64()), "runs": pa.array([[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs], kind),
                    "collapsed": pa.array([b" ".join(without_repeats(w, r)) for w, r in zip(documents, runs)], pa.binary()).cast(pa.string())})

    return texts(docs).mapInArrow(find, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first with the smallest period is shown; without runs its columns are null.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc_id, runs, collapsed in zip(b["doc_id"].to_pylist(), b["runs"].to_pylist(), b["collapsed"]):
                runs = [(r["start"], r["length"], r["period"]) for r in runs]
                start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
                rows.append((doc_id, len(runs), start, length, period, 1000 * length // period if runs else None,
                             hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest(),
                             hashlib.sha256(collapsed.as_buffer()).hexdigest()))
            yield pa.RecordBatch.from_pylist([dict(zip(SUMMARY.names, r)) for r in rows], SUMMARY)

    return find_runs(docs).mapInArrow(digest, ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in SUMMARY))


SUMMARY = pa.schema({**dict.fromkeys(("doc_id", "n_runs", "start", "length", "period", "exponent_milli"), pa.int64()),
                     **dict.fromkeys(("runs_sha256", "collapsed_sha256"), pa.string())})

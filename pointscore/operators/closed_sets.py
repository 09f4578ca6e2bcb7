"""Closed frequent sets of flags: which flags are often set together, and in how many rows.

A set is closed if no further flag is set in all of its rows. Each closed set is reached once, from a
smaller one, by adding a flag with a higher number than the last one added, and then all flags that its
rows share; it is dropped if they share a lower-numbered one that the smaller set lacks. So subsets that
say the same are never listed, and a pass over the rows counts all sets that are one step further.

Rows are packed into numbers of 63 flags. Every task counts the sets over its own rows and only sends the
counts; the rows are never grouped or sent elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = 63
#: So many rows are unpacked at once.
BLOCK_ROWS = 200_000
#: So many sets are counted in one pass.
SETS_A_PASS = 50_000


def packed(flags: Sequence[Column]) -> list[Column]:
    """The flags as bits of bigint columns; NULL counts as not set."""
    words = [flags[i:i + WORD] for i in range(0, len(flags), WORD)]
    return [reduce(lambda a, b: a.bitwiseOR(b), [F.when(f, F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, f in enumerate(word)]).alias(f"word{w}")
            for w, word in enumerate(words)]


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    """The rows as 0 and 1, a column per flag."""
    def unpacked() -> np.ndarray:
        table = pa.Table.from_batches(held)
        words = [np.unpackbits(c.to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :WORD] for c in table.columns]
        return np.hstack(words)[:, :size].astype(np.float32)

    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK_ROWS:
            yield unpacked()
            held = []
    if held:
        yield unpacked()


def _count_further(rows: DataFrame, sets: Sequence[tuple], size: int) -> np.ndarray:
    """For each set and each flag that may be added to it: in how many of their rows every flag is set."""
    starts = np.cumsum([0, *(len(more) for _, _, more in sets)])
    steps = rows.sparkSession.sparkContext.broadcast([(added, more, start) for (added, _, more), start in zip(sets, starts.tolist())])
    names, total = [f"n{i}" for i in range(size)], int(starts[-1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((total, size), np.int64)
        for block in _blocks(batches, size):
            having, last = [block], ()  # the rows that have the first 0, 1, 2 ... flags of the last set
            for added, more, start in steps.value:
                same = next((i for i, (a, b) in enumerate(zip(last, added)) if a != b), min(len(last), len(added)))
                del having[same + 1:]
                for flag in added[same:]:
                    having.append(having[-1][having[-1][:, flag] > 0])
                last = added
                counts[start:start + len(more)] += (having[-1][:, more].T @ having[-1]).astype(np.int64)
        seen = np.flatnonzero(counts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(counts[seen, i]) for i in range(size))], ["step", *names])

    parts = rows.mapInArrow(count, ", ".join(f"{c} bigint" for c in ["step", *names]))
    sums = parts.groupBy("step").agg(*(F.sum(c).alias(c) for c in names)).toArrow()
    steps.unpersist()
    out = np.zeros((total, size), np.int64)
    out[sums["step"].to_numpy()] = np.column_stack([sums[c].to_numpy() for c in names])
    return out


def closed_sets(rows: DataFrame, size: int, least: int) -> list[tuple[list[int], int]]:
    """Every closed set of flags that at least ``least`` rows have (one or more), with their number.

    ``rows`` holds the columns of ``packed`` for ``size`` flags and is read once for each step, so it
    should be checkpointed. The sets are held by the driver, the rows are not.
    """
    found, least = [], max(1, least)
    sets = [((), np.zeros(size, bool), list(range(size)))]  # flags added, all shared flags, flags that may be added
    while sets:
        room = np.searchsorted(np.cumsum([len(more) for _, _, more in sets]), SETS_A_PASS) + 1
        now, sets = sets[:room], sets[room:]
        counts = iter(_count_further(rows, now, size))
        for added, shared, more in now:
            for flag, having in zip(more, counts):
                n = having[flag]
                closure = having == n
                if n < least or (closure[:flag] != shared[:flag]).any():
                    continue
                found.append((np.flatnonzero(closure).tolist(), int(n)))
                further = [i for i in range(flag + 1, size) if having[i] >= least and not closure[i]]
                if further:
                    sets.append(((*added, flag), closure, further))
    return found

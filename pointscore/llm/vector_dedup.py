"""Near-duplicate vectors by cosine, found through randomly rotated binary codes.

Each unit vector is turned by a few random rotations and reduced to the signs of its coordinates.
With every code goes its correction factor, the inner product of the rotated vector and its signs.
The inner product of one vector's signs and another rotated vector, divided by that factor, estimates
the inner product of both vectors without bias. What the signs leave out of their own vector bounds
the error: only pairs whose estimate may reach the threshold are computed in full. Pairs to look at
share all bits of one of several bands of the code. A label with more vectors has wider bands, and
more of them for the same recall, so unrelated vectors seldom meet however large it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscore.llm.common import linked_groups, read_table
from pointscore.session import reliable_checkpoint, shuffle_partitions

THRESHOLD = 0.93
CODE_BITS = 256
#: Two vectors at the threshold share a band of their codes with this chance, closer ones more often. Wide bands
#: use some bits of the code again, which lowers the measured chance to 0.97 at 20 bits and 0.93 at 30.
RECALL = 0.993
#: Bits of a band in labels of up to 2 ** (BAND_BITS + 1) vectors; each doubling beyond adds one.
BAND_BITS = 12
#: Standard errors that an estimate may lie below the true value.
CONFIDENCE = 5.0
#: Vectors of one band value that a task compares at once; larger groups are split into pairs of chunks.
CHUNK = 1000


@lru_cache(8)
def rotations(size: int) -> np.ndarray:
    """Random orthogonal directions of vectors with ``size`` parts, CODE_BITS columns in all."""
    rng = np.random.default_rng(size)
    return np.hstack([np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(-(-CODE_BITS // size))])[:, :CODE_BITS]


def codes(turned: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign bits (packed into bytes), correction factors and standard errors of rotated unit vectors of ``size`` parts.

    The error is that of an estimate for a vector at a right angle; it shrinks with the sine of the angle.
    """
    factors = np.add.reduceat(np.abs(turned), np.arange(0, CODE_BITS, size), axis=1)  # of each rotation
    left_out = np.maximum(CODE_BITS - (factors ** 2).sum(1), 0)
    factor = factors.sum(1)
    return np.packbits(turned > 0, axis=1), factor, np.sqrt(left_out / max(1, size - 1)) / factor


def estimate(code: np.ndarray, factor: np.ndarray, turned: np.ndarray) -> np.ndarray:
    """Inner products of the vectors behind ``code`` and the rotated vectors ``turned``, row by row."""
    signs = np.unpackbits(code, axis=1).astype(turned.dtype) * 2 - 1
    return np.einsum("ij,ij->i", signs, turned) / factor


@lru_cache(64)
def band_places(bits: int) -> np.ndarray:
    """The places in a code of each band's bits: first all places once, then drawn anew for further bands."""
    shared = (1 - np.arccos(THRESHOLD) / np.pi) ** bits
    bands, rng = int(np.ceil(np.log(1 - RECALL) / np.log(1 - shared))), np.random.default_rng(bits)
    whole = np.arange(CODE_BITS // bits * bits).reshape(-1, bits)[:bands]
    return np.vstack([whole, *(rng.choice(CODE_BITS, (1, bits), replace=False) for _ in range(bands - len(whole)))])


def band_values(code: np.ndarray, bits: int) -> np.ndarray:
    """The number that each band of ``bits`` bits holds in a code."""
    held, places = np.unpackbits(code, axis=1), band_places(bits)
    return np.stack([held[:, p] @ (1 << np.arange(bits)) for p in places], 1)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        kinds = np.stack([b["size"].to_numpy(), b["bits"].to_numpy()], 1)
        for size, bits in np.unique(kinds, axis=0).tolist():
            part = b.filter(pa.array((kinds == (size, bits)).all(1)))
            vectors = part["vector"].flatten().to_numpy().reshape(-1, size)
            unit = vectors / np.abs(vectors).max(1, keepdims=True)
            unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
            code, factor, error = codes(unit @ rotations(size), size)
            bands = band_values(code, bits)
            yield pa.RecordBatch.from_pydict({
                **{c: part[c] for c in ("vec_id", "label", "size", "bits", "copies")},
                "unit": pa.array([u.tobytes() for u in unit], pa.binary()), "code": pa.array([c.tobytes() for c in code], pa.binary()),
                "factor": pa.array(factor), "error": pa.array(error),
                "bands": pa.ListArray.from_arrays(np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32), bands.ravel())})


def _link_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each run of rows with one block key; a run is complete before it is compared."""
    held = None
    for b in batches:
        t = pa.Table.from_batches([b]) if held is None else pa.concat_tables([held, pa.Table.from_batches([b])])
        keys = t["block"].to_numpy()
        last = int(np.searchsorted(-(keys == keys[-1]).astype(int)[::-1], 0)) if len(keys) else 0
        held = t.slice(len(t) - last)
        yield from _links_by_bits(t.slice(0, len(t) - last))
    if held is not None:
        yield from _links_by_bits(held)


def _links_by_bits(t: pa.Table) -> Iterator[pa.RecordBatch]:
    """Links inside the runs of ``t``, whose labels may have bands of different widths; rows alone in their run are left out."""
    block, bits = t["block"].to_numpy(), t["bits"].to_numpy()
    next_same = np.append(block[1:] == block[:-1], False)[:len(t)]
    company = next_same | np.append(False, next_same[:-1])[:len(t)]
    for width in np.unique(bits[company]).tolist():
        yield _links(t.filter(pa.array(company & (bits == width))), width)


def _links(t: pa.Table, bits: int) -> pa.RecordBatch:
    block, ids, side = t["block"].to_numpy(), t["vec_id"].to_numpy(), t["side"].to_numpy()
    band, copies, factor, error = (t[c].to_numpy() for c in ("band", "copies", "factor", "error"))
    label = np.stack([t["label"].to_numpy(), t["size"].to_numpy()], 1)
    code = np.frombuffer(b"".join(t["code"].to_pylist()), np.uint8).reshape(len(t), -1)
    unit, bands = t["unit"].to_pylist(), band_values(code, bits)
    turned = np.empty((len(t), CODE_BITS), np.float32)
    for size in np.unique(label[:, 1]).tolist():
        rows = np.flatnonzero(label[:, 1] == size)
        turned[rows] = np.frombuffer(b"".join(map(unit.__getitem__, rows)), np.float64).reshape(-1, size) @ rotations(size)
    lowest = THRESHOLD - CONFIDENCE * error * np.sqrt(1 - THRESHOLD ** 2) - 1e-5
    links, least = np.zeros(len(t), np.int64), ids.copy()
    found = []
    for step in range(1, len(t)):
        i = np.flatnonzero(block[step:] == block[:-step])
        if not len(i):
            break
        j = i + step
        fits = ((side[i] < 0) | (side[i] != side[j])) & (label[i] == label[j]).all(1) & (bands[i, band[i]] == bands[j, band[i]]) & (ids[i] != ids[j])
        i, j = i[fits], j[fits]
        first = (bands[i] == bands[j]).argmax(1) == band[i]  # a pair counts in the first band that it shares
        i, j = i[first], j[first]
        near = estimate(code[i], factor[i], turned[j]) >= lowest[i]
        i, j = i[near], j[near]
        if len(i):
            x = np.frombuffer(b"".join(map(unit.__getitem__, i)), np.float64)
            y = np.frombuffer(b"".join(map(unit.__getitem__, j)), np.float64)
            widths = label[i, 1]
            exact = np.add.reduceat(x * y, np.cumsum(widths) - widths) >= THRESHOLD
            found.append((i[exact], j[exact]))
    i, j = (np.concatenate(k) for k in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))
    np.add.at(links, i, copies[j])
    np.add.at(links, j, copies[i])
    while True:
        lower = np.minimum(least[i], least[j])
        if (lower == least[i]).all() and (lower == least[j]).all():
            break
        np.minimum.at(least, i, lower)
        np.minimum.at(least, j, lower)
    some = links > 0
    return pa.RecordBatch.from_pydict({"vec_id": ids[some], "links": links[some], "least": least[some]})


def near_vectors(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Vectors are linked when their labels are equal and not null and their cosine is THRESHOLD or more.
    A vector that is null, empty or zero, or holds a null or non-finite part, is linked with nothing.
    Equal vectors are compared once. Rows that repeat an id are one vector. Other columns are not read.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
                        & F.forall("vector", finite) & F.exists("vector", lambda v: v != 0)).dropDuplicates(["vec_id"])
    print_of = F.xxhash64("label", "vector"), F.xxhash64("vector", F.lit(1))
    marked = usable.select("vec_id", "label", "vector", *(p.alias(n) for p, n in zip(print_of, ("p", "q"))))
    same = reliable_checkpoint(spark, marked.groupBy("p", "q").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    # Labels with wider bands are at most one for every 2 ** (BAND_BITS + 1) vectors, few enough to send to every task.
    wide = usable.groupBy(F.col("label").alias("wide_label")).count().where(F.col("count") > 2 ** (BAND_BITS + 1)).select(
        "wide_label", F.ceil(F.log2("count") - 1).cast("long").alias("bits"))
    firsts = marked.join(same.select(F.col("first_id").alias("vec_id"), "copies"), "vec_id").join(
        F.broadcast(wide), F.col("label") == F.col("wide_label"), "left").select(
        "vec_id", "label", F.size("vector").cast("long").alias("size"), F.coalesce("bits", F.lit(BAND_BITS)).alias("bits"), "copies", "vector")
    encoded = reliable_checkpoint(spark, firsts.mapInArrow(_encode, "vec_id long, label long, size long, bits long, copies long, "
                                                           "unit binary, code binary, factor double, error double, bands array<long>"))
    keys = encoded.select("vec_id", F.posexplode("bands").alias("band", "value"), "label", "size")
    block = F.xxhash64("label", "size", "band", "value")
    large = keys.groupBy(block.alias("block")).count().where(F.col("count") > CHUNK).select(
        "block", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    large = reliable_checkpoint(spark, large)
    banded = encoded.select("*", F.posexplode("bands").alias("band", "value")).drop("bands").withColumn("block", block).drop("value")
    split = banded.join(large, "block", "left").withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.coalesce("chunks", F.lit(1))))
    other = F.explode(F.sequence(F.lit(0), F.coalesce("chunks", F.lit(1)) - 1)).alias("other")
    dealt = split.select("*", other).withColumn("side", F.when(F.col("chunk") == F.col("other"), -1).otherwise(F.col("chunk"))) \
        .withColumn("block", F.xxhash64("block", F.least("chunk", "other"), F.greatest("chunk", "other"))).drop("chunk", "chunks", "other")
    linked = dealt.repartition(shuffle_partitions(spark), "block").sortWithinPartitions("block").mapInArrow(
        _link_runs, "vec_id long, links long, least long")
    linked = reliable_checkpoint(spark, linked)
    counts = linked.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = linked_groups(spark, linked.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    firsts = same.join(counts.withColumnRenamed("vec_id", "first_id"), "first_id", "left").join(
        groups.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "p", "q", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first_id").alias("component"))
    firsts = reliable_checkpoint(spark, firsts)
    members = marked.select("vec_id", "p", "q").join(firsts, ["p", "q"]).drop("p", "q")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").join(reliable_checkpoint(spark, members), "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and the vector to keep for every row of the embeddings."""
    return near_vectors(spark, read_table(spark, tables_dir, "embeddings"))

"""Near-duplicate documents by the Jaccard similarity of their word 5-grams, in full.

Documents and 5-grams form a sparse 0/1 matrix, whose columns are dealt by hash into blocks, about one
for four of a document's 5-grams. Two sets of n and m 5-grams that are similar enough differ in at most
(n + m) / 9 of them, and each difference spoils one block, so the other blocks are equal in both. Equal
blocks of two documents are counted, and pairs with fewer than their sizes call for are dropped; the
overlaps of the others are counted over their whole rows. Blocks need the same number of columns on both
sides, so sizes fall into classes, and a document that could resemble one of the next class takes part
there too. Blocks of nothing but frequent 5-grams, such as license lines, aren't compared. A document
left with too few blocks to be sure also shows its first fifth of 5-grams in a common order, of which
two similar documents share one.

Large groups of near-duplicates have the same blocks, which aren't expanded into all their pairs: first
each of their documents is compared with leaders of its blocks, and documents found similar form a
group. Then pairs are made across groups only.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from pointscore.llm.common import linked_groups, read_table, texts
from pointscore.session import reliable_checkpoint

WORDS = 5
PERCENT = 80
#: The largest set of each size class, in a ratio above that of two similar sets.
CLASS_LIMITS = [int(4 * 1.5**k) for k in range(60)]
#: A key's top bits hold its size class, or this mark for a single 5-gram.
CLASS_SHIFT = 58
SINGLE = 63
#: 5-grams seen at least so often beside another document that has them are frequent.
FREQUENT_DOCUMENTS = 8
FREQUENT_BITS = 24
#: Keys of more documents are long, and so many times their documents are compared with a leader.
LONG = 16
LEADER_ROUNDS = 8
#: Slots of the bitmap that marks documents whose whole sets are compared.
WANTED_SLOTS = 1 << 23

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def ngram_hashes(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the 5-grams of ASCII-lower-cased words.

    A text of fewer words is one sequence; a text without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if len(words) < WORDS:
        return np.array([xxh3_64_intdigest(b" ".join(words), len(words))] if words else [], np.uint64)
    single = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - WORDS + 1
    mixed = single[:n] * _MIX[0]
    for k in range(1, WORDS):
        mixed += single[k:k + n] * _MIX[k]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX[1]
    mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def frequent_slots(docs: DataFrame) -> np.ndarray:
    """A bitmap of 2**FREQUENT_BITS slots that marks the hashes of frequent 5-grams.

    It only decides which keys are compared, so a slot marked by chance costs nothing but time.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(sets):
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= 2
            return pa.RecordBatch.from_pydict({"ngram": values[often].view(np.int64), "documents": counts[often]})

        sets, size = [], 0
        for b in batches:
            for text in b["text"]:
                sets.append(ngram_hashes(text.as_py()))
                size += len(sets[-1])
                if size > 3_000_000:
                    yield counted(sets)
                    sets, size = [], 0
        if sets:
            yield counted(sets)

    # few tasks that read much each see a 5-gram beside its repeats more often
    tasks = 4 * docs.sparkSession.sparkContext.defaultParallelism
    found = texts(docs).select("text").coalesce(tasks).mapInArrow(repeated, "ngram long, documents long").groupBy("ngram").agg(
        F.sum("documents").alias("documents")).where(F.col("documents") >= FREQUENT_DOCUMENTS)
    return _bitmap(found.select((F.shiftrightunsigned("ngram", 64 - FREQUENT_BITS) + 1).alias("slot")), 1 << FREQUENT_BITS)


def _key(values: np.ndarray, size_class: int) -> np.ndarray:
    return ((values * _MIX[0]) >> np.uint64(64 - CLASS_SHIFT)) | np.uint64(size_class << CLASS_SHIFT)


def block_keys(hashes: np.ndarray, late: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The keys of a set, and how many of them are blocks of its own size class and of the next.

    ``late`` marks frequent 5-grams. Of two sets similar enough at least one key is the same.
    """
    n = len(hashes)
    if n == 0:
        return hashes, [0, 0]
    rare, often = hashes[~late], hashes[late]
    own, largest = bisect_left(CLASS_LIMITS, n), 100 * n // PERCENT
    keys, counts, sure = [], [0, 0], True
    for k in range(1 + (largest > CLASS_LIMITS[own])):
        limit = CLASS_LIMITS[own + k]
        blocks = np.uint64(limit // 4 + 2)
        at, other = (((h >> np.uint64(32)) * blocks) >> np.uint64(32) for h in (rare, often))
        starts = np.flatnonzero(np.append(True, at[1:] != at[:-1])) if len(at) else np.array([], np.int64)
        if len(starts):
            filled, sums = at[starts], np.add.reduceat(rare, starts)
            place = np.minimum(np.searchsorted(filled, other), len(filled) - 1)
            inside = filled[place] == other
            np.add.at(sums, place[inside], often[inside])
            keys.append(_key(sums, own + k))
        counts[k] = len(starts)
        sure &= len(starts) > _differences(n, min(largest, limit))
    if not sure:
        keys.append(_key(np.concatenate([rare, often])[:n - -(-PERCENT * n // 100) + 1], SINGLE))
    return np.concatenate(keys), counts


def _differences(n: int, m: int) -> int:
    """The most 5-grams that only one of two similar sets of these sizes can have."""
    return (n + m) * (100 - PERCENT) // (100 + PERCENT)


def _slot():
    return F.pmod(F.xxhash64("doc_id"), F.lit(WANTED_SLOTS)) + 1


def wanted_slots(documents: DataFrame) -> np.ndarray:
    """A bitmap of WANTED_SLOTS bits (1 MB) with a bit for each doc_id; unwanted documents can share one."""
    return _bitmap(documents.select(_slot().alias("slot")), WANTED_SLOTS)


def _bitmap(slots: DataFrame, size: int) -> np.ndarray:
    """A bitmap of ``size`` bits, packed from the lowest bit, with those of ``slots`` (from 1) set."""
    marked = slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    parts = np.zeros((size >> 15, 4096), np.uint8)
    for row in marked.collect():
        parts[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return parts.ravel()


def keyed_sets(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """doc_id, n, set_id (a digest of the whole set), size_class, and keys with their counts by ``block_keys``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(frequent, bitorder="little").astype(bool)
        for b in batches:
            for at in range(0, b.num_rows, 512):
                part = b.slice(at, 512)
                sets = [ngram_hashes(t.as_py()) for t in part["text"]]
                keys, counts = zip(*(block_keys(s, marked[s >> np.uint64(64 - FREQUENT_BITS)]) for s in sets))
                own, further = zip(*counts)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n": pa.array(map(len, sets), pa.int64()),
                    "set_id": pa.array([xxh3_128_hexdigest(s.tobytes()) for s in sets], pa.string()),
                    "size_class": pa.array([bisect_left(CLASS_LIMITS, len(s)) for s in sets], pa.int64()),
                    "blocks": pa.array(own, pa.int64()), "next_blocks": pa.array(further, pa.int64()), "keys": _lists(keys)})

    return texts(docs).mapInArrow(extract, "doc_id long, n long, set_id string, size_class long, blocks long, next_blocks long, keys array<long>")


def _lists(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(arrays).view(np.int64))


def _whole_sets(spark: SparkSession, docs: DataFrame, documents: DataFrame) -> DataFrame:
    """doc_id and ngrams, the whole set, of at least the documents named."""
    wanted = wanted_slots(documents)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            slot = b["slot"].to_numpy() - 1
            b = b.filter(pa.array((wanted[slot >> 3] >> (slot & 7)) & 1 == 1))
            for at in range(0, b.num_rows, 512):
                part = b.slice(at, 512)
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "ngrams": _lists([ngram_hashes(t.as_py()) for t in part["text"]])})

    return reliable_checkpoint(spark, texts(docs).withColumn("slot", _slot()).mapInArrow(extract, "doc_id long, ngrams array<long>"))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets have a Jaccard similarity of PERCENT or more."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, y = b["x"], b["y"]
            keep = []
            for i in range(b.num_rows):
                p, q = x[i].values.to_numpy(), y[i].values.to_numpy()
                both = np.sort(np.concatenate([p, q]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= PERCENT * (len(both) - common))
            yield pa.RecordBatch.from_pydict({"a": b["a"], "b": b["b"]}).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("doc_id").alias("a"), F.col("ngrams").alias("x"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("ngrams").alias("y"))
    return pairs.select("a", "b").join(one, "a").join(two, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _regroup(columns: DataFrame, found: DataFrame) -> DataFrame:
    """The columns after each group joined that of the leader which one of its documents resembles.

    Groups only spare comparisons, so a chain of groups may take more than one turn to become one.
    """
    joined = found.groupBy(F.col("ga").alias("group")).agg(F.min("gb").alias("leading"))
    return columns.join(joined, "group", "left").withColumn("group", F.coalesce("leading", "group")).drop("leading")


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every document.

    component_id is the smallest doc_id that similar documents lead to, the document's own id
    included. Null, empty and blank texts have no 5-grams and are linked with nothing. Rows that
    repeat an id are one document. Columns other than doc_id and text are not read.
    """
    sets = reliable_checkpoint(spark, keyed_sets(docs, frequent_slots(docs)))
    alike = reliable_checkpoint(spark, sets.where("n > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id")))
    firsts = sets.join(alike.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    columns = firsts.select("doc_id", F.explode("keys").alias("key")).withColumn("size", F.count("*").over(Window.partitionBy("key"))).where("size > 1")
    columns = reliable_checkpoint(spark, columns.select("key", "doc_id", (F.col("size") > LONG).alias("long")))
    members = columns.groupBy("doc_id").agg(F.count(F.when(F.col("long"), 1)).alias("in_long"))
    members = members.join(sets.select("doc_id", "n", "size_class", "blocks", "next_blocks").dropDuplicates(["doc_id"]), "doc_id")
    shift = F.shiftrightunsigned("key", CLASS_SHIFT) - F.col("size_class")
    blocks = F.when(shift == 0, F.col("blocks")).when(shift == 1, F.col("next_blocks")).otherwise(0)
    columns = reliable_checkpoint(spark, columns.join(members, "doc_id").select(
        "key", "doc_id", "long", "in_long", "n", blocks.alias("blocks"), F.col("doc_id").alias("group")))
    columns, links = _group_long(spark, docs, columns)
    rest = reliable_checkpoint(spark, _pairs_across(columns))
    links = links.unionByName(_similar(rest, _whole_sets(spark, docs, rest.select(F.explode(F.array("a", "b")).alias("doc_id")))))
    found = linked_groups(spark, links).select(F.col("id").alias("first_id"), "component")
    named = alike.join(found, "first_id", "left").select("set_id", F.coalesce("component", "first_id").alias("component"))
    return sets.select("doc_id", "n", "set_id").join(reliable_checkpoint(spark, named), "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def _group_long(spark: SparkSession, docs: DataFrame, columns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The columns with a group for each document of a long one, and the links that made the groups."""
    every, columns = columns, reliable_checkpoint(spark, columns.where("long"))
    whole = _whole_sets(spark, docs, columns.select("doc_id"))
    links = spark.createDataFrame([], "a long, b long")
    for turn in range(LEADER_ROUNDS):
        rank = F.struct((-F.col("in_long") if turn == 0 else F.xxhash64("doc_id", F.lit(turn))).alias("rank"), "doc_id", "n", "group")
        led = columns.withColumn("lead", F.min(rank).over(Window.partitionBy("key"))).where(
            (F.col("group") != F.col("lead.group")) & _sized("n", "lead.n"))
        pairs = led.groupBy(F.col("doc_id").alias("a"), F.col("lead.doc_id").alias("b"), F.col("group").alias("ga"), F.col("lead.group").alias("gb")).count()
        best = pairs.groupBy("a").agg(F.max(F.struct("count", "b", "ga", "gb")).alias("p")).select("a", "p.*")
        best = reliable_checkpoint(spark, best)
        found = reliable_checkpoint(spark, _similar(best, whole).join(best, ["a", "b"]).select("a", "b", "ga", "gb"))
        if found.isEmpty():
            break
        links = links.unionByName(found.select("a", "b"))
        columns = reliable_checkpoint(spark, _regroup(columns, found))
    groups = columns.groupBy("doc_id").agg(F.min("group").alias("joined"))
    return reliable_checkpoint(spark, every.join(groups, "doc_id", "left").withColumn("group", F.coalesce("joined", "group")).drop("joined")), links


def _sized(one: str, two: str):
    return F.least(one, two) * 100 >= F.greatest(one, two) * PERCENT


def _least_singles(n: Column, m: Column) -> Column:
    """How many single 5-grams two similar sets of these sizes show alike at least.

    Beyond those shown by both, at most the longer set's last four fifths can overlap.
    """
    return F.ceil((n + m) * PERCENT / (100 + PERCENT)) - F.ceil(F.greatest(n, m) * PERCENT / 100) + 1


def _spoilt(n: Column, m: Column) -> Column:
    """How many blocks of two similar sets of these sizes can differ."""
    return F.floor((n + m) * (100 - PERCENT) / (100 + PERCENT))


def _pairs_across(columns: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents in different groups with enough equal keys for their sizes.

    Each document first counts its keys that occur anywhere in a larger group; fewer than any member
    would have to share rule out the whole group, without a row for each of its members. A pair whose
    blocks are too few to promise an equal one is judged by its single 5-grams alone.
    """
    members = columns.select("group", "doc_id").distinct().groupBy("group").agg(F.count("*").alias("members")).where("members > 1")
    mixed = columns.groupBy("key").agg(F.min("group").alias("home"), F.max("group").alias("last")).where("home <> last").select("key")
    ranked = columns.join(mixed, "key").join(members, "group", "left").select(
        "key", F.shiftrightunsigned("key", CLASS_SHIFT).alias("class"), "doc_id", "n", "blocks", "group", F.struct(F.coalesce("members", F.lit(1)), "group").alias("rank"))
    ranked = reliable_checkpoint(columns.sparkSession, ranked)
    there = ranked.groupBy("key", F.col("group").alias("group_b"), F.col("rank").alias("rank_b")).agg(F.min("n").alias("low"), F.max("n").alias("high"))
    n = F.col("n")
    met = ranked.join(there, "key").where((F.col("rank") < F.col("rank_b")) & (F.col("low") * PERCENT <= n * 100) & (F.col("high") * 100 >= n * PERCENT))
    shared = met.groupBy("doc_id", "class", "n", "blocks", "group_b").agg(F.count("*").alias("count"), F.min("low").alias("low"), F.max("high").alias("high"))
    low, high = F.greatest(F.col("low"), F.floor(n * PERCENT / 100)), F.least(F.col("high"), F.ceil(n * 100 / PERCENT))
    bound = F.when(F.col("class") == SINGLE, F.least(_least_singles(n, low), _least_singles(n, high)) - 1).otherwise(F.col("blocks") - _spoilt(n, high))
    open_ = shared.where(F.col("count") >= bound).select("doc_id", "class", "group_b")
    looking = ranked.select("key", "class", "doc_id", "n", "blocks").join(open_, ["doc_id", "class"]).toDF("doc_a", "class", "key", "n_a", "blocks_a", "group_b")
    others = ranked.select("key", F.col("group").alias("group_b"), F.col("doc_id").alias("doc_b"), F.col("n").alias("n_b"), F.col("blocks").alias("blocks_b"))
    pairs = looking.join(others, ["key", "group_b"]).where(_sized("n_a", "n_b"))
    blocks = F.greatest("blocks_a", "blocks_b") - _spoilt(F.col("n_a"), F.col("n_b"))
    single = F.col("class") == SINGLE
    pairs = pairs.withColumn("least", F.when(single, _least_singles(F.col("n_a"), F.col("n_b"))).otherwise(blocks)).where(single | (F.col("least") > 0))
    equal = pairs.groupBy(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"), "class", "least").count()
    return equal.where("count >= least").select("a", "b").distinct()


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(spark, read_table(spark, tables_dir, "documents"))

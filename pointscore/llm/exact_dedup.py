"""Exact deduplication through an extendible-hash index kept in shared files.

Every text has a 64-bit hash. A directory over the first bits of the hash names the bucket of a
text; a bucket with more distinct hashes than it may hold is split by one more bit, and the
directory doubles when a bucket needs more bits than the directory has. Buckets follow the order
of the hashes, so each owner task gets one range of them. It compares the texts of equal hash byte
by byte, chains different texts under one hash as separate entries, and writes its part of the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscore.llm.common import read_table, texts
from pointscore.session import run_folder, shuffle_partitions

MAX_BITS = 14
BUCKET_HASHES = 4096

#: The same result stated for any SQL engine with a sha256 function over text.
EXACT_COPIES_SQL = """
WITH d AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(text) AS text_sha256
FROM d WINDOW w AS (PARTITION BY text)
"""


def directory(sizes: dict[int, int], capacity: int, most_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """(bits, bucket) for each of the 2**d directory slots, from hash counts per ``most_bits`` prefix.

    A bucket is named by the first slot it covers at ``most_bits``. Buckets that would need more
    than ``most_bits`` stay overfull, which costs their owner time and loses nothing.
    """
    slots, depth = [(0, 0)], 0
    load = {(0, 0): sum(sizes.values())}
    while True:
        full = [b for b in dict.fromkeys(slots) if load[b] > capacity and b[0] < most_bits]
        if not full:
            return slots
        if max(b[0] for b in full) == depth:
            slots, depth = [b for b in slots for _ in (0, 1)], depth + 1
        for bits, start in full:
            middle = start + (1 << (most_bits - bits - 1))
            halves = [(bits + 1, start), (bits + 1, middle)]
            load.update(dict.fromkeys(halves, 0))
            for prefix in range(start, start + (1 << (most_bits - bits))):
                load[halves[prefix >= middle]] += sizes.get(prefix, 0)
            shift = most_bits - depth
            for slot in range(start >> shift, (start + (1 << (most_bits - bits))) >> shift):
                slots[slot] = halves[(slot << shift) >= middle]


def _keyed(docs: DataFrame) -> DataFrame:
    key = F.xxhash64("text")
    return texts(docs).select("doc_id", "text", key.alias("key"), F.shiftrightunsigned(key, 64 - MAX_BITS).cast("int").alias("prefix"))


def _merge_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of a batch, so that a much copied text is sent once per batch."""
    for b in batches:
        found = pa.Table.from_batches([b]).group_by(["owner", "bucket", "key", "text"]).aggregate([("doc_id", "max"), ("doc_id", "count")])
        yield from found.select(["owner", "bucket", "key", "text", "doc_id_max", "doc_id_count"]).rename_columns(
            ["owner", "bucket", "key", "text", "keep_id", "copies"]).to_batches()


def build_index(spark: SparkSession, docs: DataFrame, path: str, capacity: int = BUCKET_HASHES) -> DataFrame:
    """Write the index of all texts to ``path``: bucket, key, text_sha256, keep_id, group_size."""
    keyed = _keyed(docs)
    counted = keyed.groupBy("key", "prefix").agg(F.lit(1)).groupBy("prefix").count()  # at most 2**MAX_BITS rows
    sizes = {r["prefix"]: r["count"] for r in counted.collect()}
    slots = directory(sizes, capacity)
    owners = max(1, shuffle_partitions(spark))
    share, before, rows = max(1, sum(sizes.values())) / owners, 0, []
    for prefix in range(1 << MAX_BITS):
        if prefix in sizes:
            bucket = slots[prefix * len(slots) >> MAX_BITS][1]
            rows.append((prefix, bucket, min(owners - 1, int(before / share))))
            before += sizes[prefix]
    listed = spark.createDataFrame(rows, "prefix int, bucket int, owner int")
    placed = keyed.join(F.broadcast(listed), "prefix").select("owner", "bucket", "key", "text", "doc_id")
    merged = placed.mapInArrow(_merge_repeats, "owner int, bucket int, key long, text string, keep_id long, copies long")
    entries = merged.repartitionById(owners, F.col("owner")).groupBy("owner", "bucket", "key", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    entries.select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size").write.parquet(path)
    return spark.read.parquet(path)


def exact_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every document.

    Texts are equal when all their bytes are; a null text equals an empty one. The largest doc_id
    of a group stays. Rows that repeat an id count in group_size and are kept or dropped together.
    """
    index = build_index(spark, docs, run_folder(spark, "text-index"))
    prints = texts(docs).select("doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"))
    return prints.join(index.drop("bucket"), ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical documents and the one that stays."""
    return exact_copies(spark, read_table(spark, tables_dir, "documents"))

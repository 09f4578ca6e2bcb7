"""A text corpus made ready for training: clean, without copies and secrets, packed into sequences.

Each stage takes the documents that the stage before it kept and returns those that go on, with the
columns they came with. The last stage returns where each piece of a document lies in the training
sequences. ``run`` writes every stage's result to the shared checkpoint folder and reads it back, so
that a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscore.llm.common import read_table
from pointscore.llm.exact_dedup import exact_copies
from pointscore.llm.ngram_join import near_duplicates
from pointscore.llm.packing import cut_documents, pack
from pointscore.llm.secret_scan import find_secrets, redact
from pointscore.llm.toxicity import fit_toxicity, without_toxic
from pointscore.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted to the labelled ones, doesn't reject."""
    return without_toxic(docs, fit_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group with the same text, also where rows repeat an id or have none."""
    kept = exact_copies(spark, docs).where("kept").select(F.concat_ws(":", "text_sha256", "doc_id").alias("kept_key"))
    keyed = docs.select(_row(docs), F.concat_ws(":", _text_hash(docs), docs["doc_id"].cast("long")).alias("row_key"))
    return keyed.join(kept, keyed["row_key"] == kept["kept_key"], "left_semi").dropDuplicates(["row_key"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Rows without an id, and different texts under one id, are told apart by a number made from the text.
    """
    shared = _stored(spark, docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("shared_id")))
    own = F.xxhash64("row.text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    number = F.when(F.col("row.doc_id").isNull() | F.col("shared_id").isNotNull(), own).otherwise(F.col("row.doc_id").cast("long"))
    numbered = docs.select(_row(docs)).join(shared, F.col("row.doc_id") == F.col("shared_id"), "left").select("row", number.alias("row_number"))
    found = near_duplicates(spark, numbered.select(F.col("row_number").alias("doc_id"), "row.text"))
    gone = _stored(spark, found.where("component_id <> doc_id").select(F.col("doc_id").alias("dropped_number")))
    return numbered.join(gone, F.col("row_number") == F.col("dropped_number"), "left_anti").select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents; secrets in their texts are replaced by a mark, and n_chars follows the text."""
    found = find_secrets(spark, docs).where(F.size("spans") > 0).select(F.col("blob").alias("found_blob"), F.col("spans").alias("found_spans"))
    joined = docs.select(_row(docs), _text_hash(docs).alias("blob")).join(found.dropDuplicates(["found_blob"]), F.col("blob") == F.col("found_blob"), "left")
    hidden = F.when(F.col("found_blob").isNotNull(), redact(F.col("row.text"), F.col("found_spans"))).otherwise(F.col("row.text"))
    size = F.when(F.col("found_blob").isNotNull(), F.length(hidden).cast("long")).otherwise(F.col("row.n_chars"))
    changed = {"text": hidden, "n_chars": size}
    return joined.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as pieces placed in sequences of 2048 tokens."""
    return pack(spark, cut_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def _stored(spark: SparkSession, ids: DataFrame) -> DataFrame:
    """The ids, written and read back: joins are planned by their size, so few of them move no texts."""
    path = run_folder(spark, "ids")
    ids.write.parquet(path)
    return spark.read.parquet(path)


def _row(docs: DataFrame) -> Column:
    """All columns as one, so that no name of theirs meets one used here."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")


def _text_hash(docs: DataFrame) -> Column:
    return F.sha2(F.coalesce(docs["text"], F.lit("")), 256)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; the result is the packing plan."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs

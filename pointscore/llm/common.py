"""Helpers shared by the corpus operators: table reading, labelled samples, linked groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscore.session import reliable_checkpoint


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id and text (a null text reads as empty), with any further columns named."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"),
                       *(docs[c] for c in more))


def held_out(doc_id: str = "doc_id"):
    """True for the third of documents whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` documents of each label value, outside the held-out third.

    Rows are chosen by a hash of their id, so the sample is the same on every run. The
    chosen ids are at most ``2 * per_class`` rows and are broadcast to the text scan.
    """
    usable = labels.select(F.col("doc_id").cast("long").alias("sample_id"), F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("sample_id").isNotNull() & ~held_out("sample_id"))
    chosen = None
    for value in (0, 1):
        part = usable.where(F.col("label") == value).orderBy(F.xxhash64("sample_id"), "sample_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    return docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["sample_id"]).drop("sample_id")


def linked_groups(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (long columns a, b): the smallest id it reaches.

    Each pass hooks every id to its smallest linked id, follows those hooks to their ends
    and replaces the ids of the remaining links by the groups found, so links inside a group
    vanish and the number of groups left to join at least halves. Nothing is collected; every
    pass is cut with a checkpoint. Links with a null end are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where(
        "a is not null and b is not null and a <> b").distinct()
    links = reliable_checkpoint(spark, links)
    found = reliable_checkpoint(spark, links.select(F.explode(F.array("hi", "lo")).alias("id")).distinct()
                                .withColumn("component", F.col("id")))
    while not links.isEmpty():
        hooks = reliable_checkpoint(spark, links.groupBy("hi").agg(F.min("lo").alias("to")))
        while True:
            further = hooks.select(F.col("hi").alias("to"), F.col("to").alias("next"))
            jumped = reliable_checkpoint(spark, hooks.join(further, "to", "left").select(
                "hi", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved")))
            hooks = jumped.select("hi", "to")
            if jumped.where("moved").isEmpty():
                break
        found = reliable_checkpoint(spark, _follow(found, hooks, "component"))
        links = _follow(_follow(links, hooks, "hi"), hooks, "lo")
        links = reliable_checkpoint(spark, links.select(F.greatest("hi", "lo").alias("hi"), F.least("hi", "lo").alias("lo"))
                                    .where("hi <> lo").distinct())
    return found.select("id", "component")


def _follow(rows: DataFrame, hooks: DataFrame, column: str) -> DataFrame:
    ends = hooks.select(F.col("hi").alias(column), F.col("to").alias("end_of_hook"))
    return rows.join(ends, column, "left").withColumn(column, F.coalesce("end_of_hook", column)).drop("end_of_hook")

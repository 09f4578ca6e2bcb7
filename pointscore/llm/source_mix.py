"""A mix of sources with a set share for each, drawn by weighted sampling without replacement.

The words of the corpus are shared out over its sources by weight. A source may be repeated a few
times at most; what it can't fill goes to the others. A source's share is then taken in whole passes
over its documents first, and the rest of it by Efraimidis-Spirakis sampling: each document draws an
exponential key that shrinks with its quality weight, and the smallest keys go in until the budget is
full. Keys fall into ranges of known density, so only the range in which the budget ends is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointscore.llm.common import read_table
from pointscore.session import reliable_checkpoint, run_folder

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
#: Documents in one range of keys, about; the largest quality weight is the most it can be exceeded by.
RANGE_ROWS = 50_000
MOST_QUALITY = 4.0
FILL_ROUNDS = 4

WORD = r"[^\x20\x09-\x0D]++"
#: A word of letters alone, with at most one mark after it.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}++[.,;:!?]?+(?![^\x20\x09-\x0D])"


def quality_weight(text: Column, size: Column) -> Column:
    """1 for text without plain words up to MOST_QUALITY for text of nothing else."""
    return 1 + (MOST_QUALITY - 1) * F.coalesce(F.try_divide(F.regexp_count(text, F.lit(PLAIN_WORD)), size), F.lit(0.0))


def sampling_keys(docs: DataFrame, seed: int) -> DataFrame:
    """doc_id, source, size (words) and key (exponential, smaller for better text) of every document."""
    text = F.coalesce(docs["text"], F.lit(""))
    sized = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["source"].cast("string").alias("source"), text.alias("text"),
                        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"))
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return sized.select("doc_id", "source", "size", (-F.log(chance) / quality_weight(F.col("text"), F.col("size"))).alias("key"))


def source_targets(sizes: DataFrame, repeats: int = MOST_REPEATS) -> DataFrame:
    """Adds target to (source, source_size): the words that the mix takes from each source.

    All words are shared out by WEIGHTS, given in the order of names by code point with null last. A
    target stops at ``repeats`` times its source's size; the excess goes to the others by weight. With
    one level of words per weight for all sources below their limit, that level is found from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1).cast("double")
    weighted = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(repeats))
    every = Window.partitionBy()
    fullest = Window.orderBy(F.col("limit") / F.col("weight"))
    total, weights = F.sum("source_size").over(every), F.sum("weight").over(every)
    needed = F.sum("limit").over(fullest) + F.col("limit") / F.col("weight") * (weights - F.sum("weight").over(fullest))
    levelled = weighted.select("*", total.alias("total"), (needed <= total).alias("full"))
    left = F.max("total").over(every) - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(every)
    level = F.try_divide(left, F.sum(F.when(~F.col("full"), F.col("weight"))).over(every))
    return levelled.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight")).alias("target"))


def mix_sources(spark: SparkSession, docs: DataFrame, repeats: int = MOST_REPEATS, seed: int = 42, range_rows: int = RANGE_ROWS) -> DataFrame:
    """doc_id, source, size, source_size, target, repeats (how often the mix holds it) and taken (words) for every document.

    Null and empty texts have no words and are taken in whole passes only. Documents without a source
    form a source of their own. Rows that repeat an id count one by one. The words taken from a source
    miss its target by what no document near the end of the budget fills. The same table
    gives the same mix, however it is partitioned. Columns other than doc_id, text and source are not read.
    """
    rows = reliable_checkpoint(spark, sampling_keys(docs, seed))
    ranges = max(1, rows.count() // range_rows)
    place = F.floor((1 - F.exp(-F.col("key"))) * ranges)
    sums = reliable_checkpoint(spark, rows.groupBy("source", place.alias("place")).agg(F.sum("size").alias("words")))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), repeats)
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budgets = targets.withColumn("passes", passes).withColumn("left", F.col("target") - F.col("passes") * F.col("source_size"))
    inside = F.sum("words").over(Window.partitionBy("source").orderBy("place")) - F.col("words")
    ends = sums.withColumn("before", inside).join(budgets.select(F.col("source").alias("of"), "left"), F.col("source").eqNullSafe(F.col("of"))).where(
        (F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("words"))).select(F.col("source").alias("of"), F.col("place").alias("last"), "before")
    plan = budgets.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "passes", (F.col("left") - F.col("before")).alias("left"), F.coalesce("last", F.lit(-1)).alias("last"))
    path = run_folder(spark, "source-mix")  # read back, its size is known when joins are planned
    plan.write.parquet(path)
    dealt = rows.withColumn("place", place).join(spark.read.parquet(path), F.col("source").eqNullSafe(F.col("of")))
    whole = dealt.where("place <> last").withColumn("repeats", F.col("passes") + (F.col("place") < F.col("last")).cast("long"))
    columns = "doc_id", "source", "size", "source_size", "target", "repeats"
    mixed = whole.select(*columns).unionByName(_fill(dealt.where("place = last")).select(*columns))
    return mixed.withColumn("taken", F.col("size") * F.col("repeats"))


def _fill(rows: DataFrame) -> DataFrame:
    """The range in which each source's budget ends, with repeats for every row.

    Documents go in by their keys while they fit. The next one is too long, so those after it that fit
    into what is left are tried in turn, FILL_ROUNDS times in all. Then one more goes in whose size is
    nearest to the rest, unless leaving it out is nearer. Equal rows are counted first and written out again.
    """
    source = Window.partitionBy("source")
    before = source.orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    filled = rows.groupBy(*(c for c in rows.columns if c != "of")).agg(F.count("*").alias("rows")).withColumn("chosen", F.lit(0).cast("long"))
    for _ in range(FILL_ROUNDS):
        offered = F.when(F.col("size") <= F.col("left"), F.col("rows") - F.col("chosen")).otherwise(0)
        room = F.col("left") - F.coalesce(F.sum(F.col("size") * F.col("offered")).over(before), F.lit(0))
        fitting = F.greatest(F.lit(0), F.least("offered", F.coalesce(F.floor(F.try_divide(room, "size")), F.lit(0))))
        filled = filled.withColumn("offered", offered).withColumn("fitting", fitting).withColumn(
            "left", F.col("left") - F.sum(F.col("size") * F.col("fitting")).over(source)).withColumn("chosen", F.col("chosen") + F.col("fitting"))
    miss = F.abs(F.col("size") - F.col("left"))
    filled = filled.withColumn("miss", F.when((F.col("chosen") < F.col("rows")) & (miss < F.col("left")), F.struct(miss, "key", "doc_id", "size")))
    chosen = F.col("chosen") + F.coalesce(F.col("miss") == F.min("miss").over(source), F.lit(False)).cast("long")
    numbered = filled.select("*", chosen.alias("taken_rows"), F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("number"))
    return numbered.withColumn("repeats", F.col("passes") + (F.col("number") <= F.col("taken_rows")).cast("long"))


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, as often as the mix holds them; ids must be unique."""
    often = mix.where("repeats > 0").select(F.col("doc_id").alias("mixed_id"), F.col("repeats").cast("int").alias("times"))
    joined = docs.join(often, docs["doc_id"] == often["mixed_id"])
    return joined.select(F.explode(F.array_repeat(F.struct(*(docs[c] for c in docs.columns)), F.col("times"))).alias("copy")).select("copy.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mix_sources(spark, read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")

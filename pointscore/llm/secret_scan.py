"""Secret scanning with a ledger of the texts that each version of the rules has seen.

Texts are addressed by their content. Only a text that the ledger doesn't hold for the current
rules is scanned, once however many documents carry it, and the findings are joined back to all
of those documents. A later run passes the ledger in again and scans just what is new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscore.llm.common import read_table, texts
from pointscore.llm.spans import match_spans, span_list
from pointscore.session import run_folder

RULES_VERSION = 1
#: Kinds in their order within a list of spans that start at the same place.
KINDS = ("assign", "access", "hex")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]++"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"

LEDGER = "blob string, rules int, spans array<struct<start:int,place:int,kind:string,end:int>>"


def secret_spans(text: Column) -> Column:
    """Assigned passwords and tokens of 8 characters or more, access keys of 16 or more, hex strings of 32 or more."""
    value = lambda s: F.length(F.regexp_extract(s["value"], "^" + ASSIGN, 1))
    found = F.concat(
        F.filter(match_spans(text, ASSIGN, "assign"), lambda s: value(s) >= 8),
        F.filter(match_spans(text, ACCESS, "access"), lambda s: s["end"] - s["start"] >= 16),
        match_spans(text, HEX, "hex"))
    place = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).cast("int")
    return F.array_sort(F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), place(s).alias("place"), s["kind"].alias("kind"), s["end"].alias("end"))))


def scan_new_texts(docs: DataFrame, ledger: DataFrame, rules: int = RULES_VERSION) -> DataFrame:
    """One ledger row for each text of ``docs`` that ``ledger`` lacks under these rules."""
    blobs = texts(docs).groupBy(F.sha2("text", 256).alias("blob")).agg(F.first("text").alias("text"))
    unseen = blobs.join(ledger.where(F.col("rules") == rules).select("blob"), "blob", "left_anti")
    return unseen.select("blob", F.lit(rules).alias("rules"), secret_spans(F.col("text")).alias("spans"))


def find_secrets(spark: SparkSession, docs: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """doc_id, blob and spans for every document, adding what is new to the ledger at ``ledger_path``.

    Without a path the run starts a ledger of its own. Null and empty texts have no spans; repeated
    rows get one result each. Columns other than doc_id and text are not read.
    """
    path = ledger_path or run_folder(spark, "secret-ledger")
    seen = spark.createDataFrame([], LEDGER)
    if ledger_path and _exists(spark, path):
        seen = spark.read.schema(LEDGER).parquet(path)
    scan_new_texts(docs, seen).write.mode("append").parquet(path)
    known = spark.read.schema(LEDGER).parquet(path).where(F.col("rules") == RULES_VERSION).dropDuplicates(["blob"]) \
        if ledger_path else spark.read.schema(LEDGER).parquet(path)
    hits = known.where(F.size("spans") > 0).select("blob", "spans")
    blobs = texts(docs).select("doc_id", F.sha2("text", 256).alias("blob"))
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")
    return blobs.join(hits, "blob", "left").select("doc_id", "blob", F.coalesce("spans", none).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cut(state: Column, span: Column) -> Column:
        before = F.concat(state["text"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], before).otherwise(state["text"]).alias("text"))

    whole = F.aggregate(spans, start, cut, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def _exists(spark: SparkSession, path: str) -> bool:
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind and the spans in order."""
    found = find_secrets(spark, read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.withColumn("listed", span_list(F.col("spans"))).select(
        "doc_id", *map(count, KINDS), F.sha2("listed", 256).alias("base_sha256"), F.col("listed").alias("spans"))

"""Readers for the isolate extract, the record feed, the drug catalogue and saved cards.

Metadata columns get declared types; every other column of an extract is a
test result kept as text, with the export's missing-value markers turned into
NULL and everything else kept byte for byte.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointscore import preset

# Declared types of the record metadata columns.
ISOLATE_METADATA_TYPES = {
    "isolate_id": T.LongType(),
    "date": T.DateType(),
    "patient": T.StringType(),
    "age": T.IntegerType(),
    "gender": T.StringType(),
    "ward": T.StringType(),
    "mo": T.StringType(),
}

# Declared types of the feed's message columns, which precede the record columns.
FEED_MESSAGE_TYPES = {
    "feed_id": T.LongType(),
    "isolate_id": T.LongType(),
    "op": T.StringType(),
    "received_at": T.TimestampType(),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def missing_to_null(col: Column, markers=preset.MISSING_MARKERS) -> Column:
    """NULL for the export's missing-value markers, the cell unchanged otherwise."""
    return F.when(col.isin(list(markers)), F.lit(None).cast("string")).otherwise(col.cast("string"))


def apply_record_schema(df: DataFrame, leading: dict | None = None, mark_missing: bool = True) -> DataFrame:
    """Cast declared columns to their types and clean the test-result columns (unless ``mark_missing`` is off).

    ``leading`` maps extra declared columns (such as a feed's message columns)
    to their types. Casts are ``try_cast`` so a malformed text cell in a CSV
    becomes NULL instead of failing the job.
    """
    declared = dict(leading or {})
    declared.update(ISOLATE_METADATA_TYPES)
    cols = []
    for field in df.schema.fields:
        name = field.name
        ref = F.col(f"`{name}`")
        if name in declared:
            target = declared[name]
            cols.append(ref if field.dataType == target else ref.try_cast(target).alias(name))
        else:
            cols.append((missing_to_null(ref) if mark_missing else ref.cast("string")).alias(name))
    return df.select(*cols)


def read_isolates(spark: SparkSession, path: str, fmt: str = "parquet", partitions: int | None = None,
                  mark_missing: bool = True) -> DataFrame:
    """Read an isolate extract (Parquet or headed CSV) with the declared schema.

    In a CSV the missing-value markers mean a missing cell in every column. An extract of one
    row group is scanned by a single task; ``partitions`` spreads its rows at the price of a shuffle.
    Without ``mark_missing`` test results keep the markers, which saves time if only certain texts are looked for.
    """
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).option("emptyValue", "").csv(path)
        raw = raw.select(*(missing_to_null(F.col(f"`{c}`")).alias(c) for c in raw.columns))
    else:
        raw = spark.read.parquet(path)
    return apply_record_schema(raw.repartition(partitions) if partitions else raw, mark_missing=mark_missing)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the record feed as a batch, with declared message and record types."""
    return apply_record_schema(spark.read.parquet(path), FEED_MESSAGE_TYPES)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, in any store that Spark reads, is a folder."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory()


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the record feed as a stream of Parquet files.

    ``path`` is a folder of feed files or a single file; a single file is read
    through its folder with a file-name filter, as the file source needs a folder.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_folder(spark, path):
        folder, name = path.rsplit("/", 1)
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(path)
    return apply_record_schema(stream, FEED_MESSAGE_TYPES)


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "drug_catalog")


def read_scorecards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scorecards")

"""Import of a CSV delivery of the isolate extract, with unreadable lines set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointscore.session import reliable_checkpoint
from pointscore.sources.tables import ISOLATE_METADATA_TYPES

#: Holds the text of a line that doesn't fit the columns or their types.
LINE = "rejected_line"
#: Quotes inside a quoted field are doubled; empty fields, quoted or not, and NA are missing.
FORMAT = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "nullValue": "NA", "emptyValue": "NA", "dateFormat": "yyyy-MM-dd",
          "mode": "PERMISSIVE", "columnNameOfCorruptRecord": LINE}


def delivery_schema(spark: SparkSession, path: str, line_breaks: bool) -> T.StructType:
    """The columns named in the header: those of the record typed, every other one text."""
    names = spark.read.options(**FORMAT, multiLine=line_breaks).csv(path).columns
    return T.StructType([T.StructField(c, ISOLATE_METADATA_TYPES.get(c, T.StringType())) for c in names])


def rejection_reason(line: str, schema: T.StructType):
    """Why a line was rejected: a wrong number of fields, or the first typed field that can't be read."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema] + [T.StructField(LINE, T.StringType())])
    fields = F.from_csv(line, text.simpleString()[len("struct<"):-1].replace(":", " "), {k: v for k, v in FORMAT.items() if k != "header"})
    reason = F.when(fields[LINE].isNotNull(), F.lit("wrong number of fields"))
    for f in schema:
        if f.dataType != T.StringType():
            reason = reason.when(fields[f.name].isNotNull() & fields[f.name].try_cast(f.dataType).isNull(), F.lit(f"{f.name} can't be read"))
    return reason.otherwise(F.lit("unreadable"))


def import_csv_extract(spark: SparkSession, path: str, table: str, rejected: str, line_breaks: bool = True) -> DataFrame:
    """Write the readable rows of a headed CSV file or folder to ``table`` and the others to ``rejected``; return the former.

    Both are Parquet. A line is rejected whole, and kept as it came with the reason, if its fields are too
    few or too many or if isolate_id, date or age can't be read. All other text stays as it is, with case,
    spaces, quotes and line breaks. A delivery of many files is read in parallel. A single large file is so
    only without ``line_breaks``, which must be false just where no quoted field holds one.
    """
    schema = delivery_schema(spark, path, line_breaks)
    rows = spark.read.options(**FORMAT, multiLine=line_breaks).schema(T.StructType([*schema, T.StructField(LINE, T.StringType())])).csv(path)
    rows = reliable_checkpoint(spark, rows)
    rows.where(F.col(LINE).isNull()).drop(LINE).write.parquet(table)
    rows.where(F.col(LINE).isNotNull()).select(F.col(LINE).alias("line"), rejection_reason(LINE, schema).alias("reason")).write.parquet(rejected)
    return spark.read.parquet(table)

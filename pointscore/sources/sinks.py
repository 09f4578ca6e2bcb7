"""Writers: ordered CSV reports, per-isolate CSV files and Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_report_csv(df: DataFrame, path: str, order_by: Sequence | None = None) -> None:
    """Write a small result table as one ordered CSV file with a header.

    NULL values become empty cells. Only for report tables whose size is fixed
    by their definition (a few rows per level or tier).
    """
    out = df.orderBy(*order_by) if order_by else df
    (
        out.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", "")
        .csv(path)
    )


def write_rows_csv(df: DataFrame, path: str) -> None:
    """Write a per-isolate table as headed CSV parts, one per partition; NULL as empty."""
    df.write.mode("errorifexists").option("header", True).option("nullValue", "").csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)

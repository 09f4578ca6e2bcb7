"""Categorising expressions: right-closed bands and lookup-list groups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def right_closed_band(value: Column, bands: Sequence[tuple[float, float, str]]) -> Column:
    """Label of the first band (lo, hi] holding the value; NULL outside all bands.

    Spark's Bucketizer closes bands on the left, so the chain is written out.
    """
    expr = None
    for lo, hi, label in bands:
        cond = (value > F.lit(lo)) & (value <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def list_group(value: Column, groups: Iterable[tuple[str, Sequence[str]]], default: str) -> Column:
    """Label of the first group whose list holds the value exactly; default otherwise."""
    expr = None
    for label, members in groups:
        cond = value.isin(list(members))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))

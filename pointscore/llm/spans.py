"""Column expressions that find pattern matches with their positions in a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Characters in front of a match that are kept as its context, and earlier matches that it may reach back over.
BEFORE = 60
NEIGHBOURS = 6


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sums_of_part(sizes: Column) -> Column:
    """Running sums, gathered as text: an array that grows in a fold is copied element by element at each step."""
    add = lambda s, n: F.struct((s["sum"] + n).alias("sum"), F.concat_ws(" ", s["sums"], s["sum"] + n).alias("sums"))
    start = F.struct(F.lit(0).alias("sum"), F.lit(None).cast("string").alias("sums"))
    return F.split(F.aggregate(sizes, start, add, lambda s: s["sums"]), " ").cast("array<int>")


def running_sums(sizes: Column) -> Column:
    """For each number of a non-empty array the sum of all up to it, in time proportional to the array.

    Sums are made in parts of some hundred numbers and moved by what lies before them.
    """
    def parts(every: Column) -> Column:
        length = F.lit(512) + F.floor(F.size(every) / 64).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(every), length), lambda at: _sums_of_part(F.slice(every, at, length)))

    def moved(found: Column) -> Column:
        totals = _sums_of_part(F.transform(found, lambda part: F.element_at(part, -1)))
        return F.flatten(F.zip_with(found, totals, lambda part, upto: _with(upto - F.element_at(part, -1), lambda before: F.transform(part, lambda n: n + before))))

    return _with(_with(sizes, parts), moved)


def match_spans(text: Column, pattern: str, kind: str) -> Column:
    """array<struct<kind, start, end, value, before>> of the non-overlapping matches, leftmost first.

    Positions count code points; the end is exclusive. ``before`` holds up to BEFORE characters of
    the text in front of the match, earlier matches included. A match starts where the text before it
    ends, and the texts between matches come from splitting by the same pattern.
    """
    def placed(pairs: Column) -> Column:
        def span(pair: Column, i: Column, ends: Column) -> Column:
            near = [F.get(pairs, F.greatest(i - k, F.lit(-1)))[part] for k in range(NEIGHBOURS, 0, -1) for part in ("gap", "value")]
            end = F.get(ends, i)
            return F.struct(F.lit(kind).alias("kind"), (end - F.length(pair["value"])).alias("start"), end.alias("end"), pair["value"].alias("value"),
                            F.right(F.concat_ws("", *near, pair["gap"]), F.lit(BEFORE)).alias("before"))

        sizes = F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["value"]))
        return _with(running_sums(sizes), lambda ends: F.transform(pairs, lambda pair, i: span(pair, i, ends)))

    pairs = F.filter(F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                                lambda g, v: F.struct(g.alias("gap"), v.alias("value"))), lambda p: p["value"].isNotNull())
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>")
    return F.when(text.rlike(pattern), _with(pairs, placed)).otherwise(none)


def span_list(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")

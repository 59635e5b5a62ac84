"""Finding patterns in texts with their positions, in SQL expressions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters on either side of a match that count as its context.
CONTEXT = 48

_SPAN = "array<struct<kind:string,nth:int,match:string,gap:int,before:string,after:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def with_matches(docs: DataFrame, text: str, pattern: str, name: str) -> DataFrame:
    """Add the array column ``name``: each match ``m``, the text ``g`` since the last one and ``n`` up to the next.

    ``before`` and ``after`` are the ``CONTEXT`` characters of the text on
    either side, other matches included.  Matches are the leftmost ones that
    do not overlap, and none may be empty.  The array is empty where nothing
    matches.
    """
    docs = docs.withColumn(name, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    docs = docs.withColumn(f"{name}_gaps", F.when(F.size(name) > 0, F.split(text, pattern, -1)))
    gaps, n = F.coalesce(f"{name}_gaps", F.array(F.lit(""))), F.size(name)
    zipped = F.arrays_zip(F.col(name).alias("m"), F.slice(gaps, F.lit(1), n).alias("g"), F.slice(gaps, F.lit(2), n).alias("n"))
    # As a match has at least one character, CONTEXT neighbours always cover the context.
    def before(found: Column, x: Column, i: Column) -> Column:
        last = F.slice(found, F.greatest(i - (CONTEXT - 1), F.lit(1)), F.least(i, F.lit(CONTEXT)))
        pieces = F.transform(last, lambda y: F.concat(F.right(y["g"], F.lit(CONTEXT)), F.right(y["m"], F.lit(CONTEXT))))
        return F.when((i == 0) | (F.length(x["g"]) >= CONTEXT), F.right(x["g"], F.lit(CONTEXT))).otherwise(
            F.right(F.concat(F.array_join(pieces, ""), x["g"]), F.lit(CONTEXT))
        )

    def after(found: Column, x: Column, i: Column) -> Column:
        following = F.slice(found, i + 2, F.lit(CONTEXT))
        pieces = F.transform(following, lambda y: F.concat(F.left(y["m"], F.lit(CONTEXT)), F.left(y["n"], F.lit(CONTEXT))))
        return F.when(F.length(x["n"]) >= CONTEXT, F.left(x["n"], F.lit(CONTEXT))).otherwise(
            F.left(F.concat(x["n"], F.array_join(pieces, "")), F.lit(CONTEXT))
        )

    return docs.withColumn(name, let(zipped, lambda found: F.transform(found, lambda x, i: F.struct(
        x["m"].alias("m"), x["g"].alias("g"), x["n"].alias("n"), before(found, x, i).alias("before"), after(found, x, i).alias("after")
    ))))


def find_spans(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Every match of each pattern with its place in the text.

    Returns ``doc_id, kind, start, end, match, before, after``; positions
    count code points from 0, ``end`` is exclusive.  A document without any
    match has one row whose ``kind`` is NULL.  NULL texts are empty.
    """
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in patterns.items():
        found = with_matches(found, "text", pattern, kind)

    def rows(kind: str) -> Column:
        return F.transform(kind, lambda x, i: F.struct(
            F.lit(kind), i, x["m"], F.length(x["g"]), x["before"], x["after"]
        )).cast(_SPAN)

    found = found.select("doc_id", F.explode_outer(F.concat(*map(rows, patterns))).alias("x")).select("doc_id", "x.*")
    so_far = Window.partitionBy("doc_id", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    found = found.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(so_far))
    return found.select(
        "doc_id", "kind", (F.col("end") - F.length("match")).alias("start"), "end", "match", "before", "after"
    )


def joined_spans(spans: Column, *order: str) -> Column:
    """``kind:start:end`` of an array of spans, in order of the named fields, with commas between."""
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(*(x[f].alias(f) for f in order), x["kind"].alias("name"), x["end"].alias("until"))))
    return F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["name"], x["start"], x["until"])), ",")

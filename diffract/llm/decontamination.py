"""Passages of benchmark items in documents, found by winnowing.

Of the hashes of all five-word grams, the least one in every window of six is
kept as a fingerprint.  Ten equal words hold six equal grams in a row, so
their fingerprint is the same in both texts: no shared span of ten words is
missed.  Each common fingerprint is then extended word by word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diffract.llm.spans import let
from diffract.operators.lookup import bounded_broadcast
from diffract.sources.sinks import fresh_folder, write_and_read

SPAN_WORDS = 10
GRAM_WORDS = 5
WINDOW = SPAN_WORDS - GRAM_WORDS + 1
#: Enough for the place of every word of the longest possible string; the other 34 bits hold the gram's hash.
PLACE_BITS = 30

#: Ways an item lies over a text that are compared as one row.
WAYS_PER_ROW = 1024

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_hashes(text: Column) -> Column:
    """A hash of every word: letters, digits and all characters beyond ASCII, ``A``-``Z`` as lower case."""
    words = F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    small = lambda w: F.when(F.octet_length(w) == F.length(w), F.lower(w)).otherwise(F.translate(w, _CAPITALS, _SMALL))
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(small(w)))


def _runs(values: Column, size: int, combine: Callable[[Column, Column, int], Column]) -> Column:
    """One value for every ``size`` neighbours of a non-empty array, from values of ever longer runs."""
    def longer(runs: Column, width: int) -> Column:
        if width == size:
            return F.slice(runs, F.lit(1), F.greatest(F.size(runs) - size + 1, F.lit(0)))
        step = min(width, size - width)
        later = F.slice(runs, F.lit(step + 1), F.size(runs))
        return let(F.zip_with(runs, later, lambda x, y: combine(x, y, width + step)), lambda r: longer(r, width + step))
    return longer(values, 1)


def _grams(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words; the size is part of the hash."""
    return _runs(words, size, lambda x, y, width: F.xxhash64(x, y, F.lit(width)))


def fingerprints(words: Column, short: list[int]) -> Column:
    """Fingerprints of an array of word hashes, each a number with the gram's hash above its place.

    The least number of a window is then its least gram, the first of equal
    ones.  For lengths in ``short``, those of items below ten words, every
    gram of that length is a fingerprint.
    """
    def placed(grams: Column) -> Column:
        return F.transform(grams, lambda g, i: F.shiftleft(g, PLACE_BITS).bitwiseOR(i))

    none = F.array().cast("array<long>")
    least = let(placed(_grams(words, GRAM_WORDS)), lambda g: _runs(g, WINDOW, lambda x, y, width: F.least(x, y)))
    every = [F.when(F.size(words) >= SPAN_WORDS, F.array_distinct(least)).otherwise(none)]
    return F.concat(*every, *(placed(_grams(words, size)) for size in short))


def _exploded(docs: DataFrame, words: str, short: list[int], place: str) -> DataFrame:
    """A row for each fingerprint of ``words``, as ``gram`` and its place."""
    prints = docs.withColumn("print", F.explode(fingerprints(F.col(words), short)))
    at = F.col("print").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    return prints.withColumns({"gram": F.shiftright("print", PLACE_BITS), place: at}).drop("print")


def shared_places(words: Column, item: Column, shift: Column) -> Column:
    """Places in the document where at least ten words in a row (or a whole shorter item) equal the item's.

    Word ``i`` of the item lies at ``i + shift``.  Equal words are written as
    a string of ones, in which a pattern marks the runs that are long enough.
    """
    equal = F.concat(F.lit("0"), F.array_join(F.transform(item, lambda w, i: F.when(
        (i + shift >= 0) & (F.get(words, F.greatest(i + shift, F.lit(0))) == w), "1"
    ).otherwise("0")), ""))
    long = F.regexp_replace(equal, rf"1(?=1{{{SPAN_WORDS - 1}}})|(?<!^)\G1", "x")
    marked = F.when(F.size(item) >= SPAN_WORDS, long).when(~F.contains(F.substring(equal, 2, SPAN_WORDS), F.lit("0")), F.translate(equal, "1", "x"))
    return let(marked, lambda m: F.filter(
        F.transform(item, lambda w, i: F.when(F.substring(m, i + 2, F.lit(1)) == "x", i + shift)), lambda x: x.isNotNull()
    ))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, places`` for ``docs(doc_id, text)``: places of words in spans shared with an item.

    A document and an item of ``benchmark(item_id, text)`` that share spans
    have one or more rows; a place may be in several.  NULL and empty texts
    share none.  ``doc_id`` must be unique; other columns are ignored.
    """
    folder = fresh_folder(docs.sparkSession, "benchmark")
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("item")).where(F.size("item") > 0).distinct()
    items = write_and_read(items, f"{folder}/items")
    short = [r[0] for r in items.select(F.size("item")).distinct().where(F.size("item") < SPAN_WORDS).collect()]
    prints = write_and_read(_exploded(items, "item", short, "item_at"), f"{folder}/prints")

    found = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    found = _exploded(found, "words", short, "at").drop("words")
    found = found.join(bounded_broadcast(prints.select("gram", "item_id", "item_at")), "gram")
    found = found.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    # However often an item's words repeat in a text, a row holds a bounded number of the ways it lies over it.
    block = F.floor(F.col("shift") / WAYS_PER_ROW)
    found = found.groupBy("doc_id", "item_id", block.alias("block")).agg(F.collect_list("shift").alias("shifts"))
    found = write_and_read(found.drop("block"), f"{folder}/found")

    # Only texts with a common fingerprint move to where their items are.
    ids = bounded_broadcast(write_and_read(found.select("doc_id").distinct(), f"{folder}/ids"))
    met = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").select("doc_id", word_hashes(F.col("text")).alias("words"))
    met = met.join(found, "doc_id").join(bounded_broadcast(items), found["item_id"].eqNullSafe(items["item_id"])).drop(items["item_id"])
    places = F.flatten(F.transform("shifts", lambda shift: shared_places(F.col("words"), F.col("item"), shift)))
    return met.select("doc_id", "item_id", F.array_distinct(places).alias("places")).where(F.size("places") > 0)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those in benchmark passages, and the items they come from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_hits(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    found = write_and_read(found, f"{fresh_folder(spark, 'contaminated')}/hits")
    words = found.select("doc_id", F.explode("places").alias("place")).distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    # In a struct, so that an item without id counts as well.
    items = found.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct(F.col("item_id").cast("string").alias("id"))).getField("id")).alias("items"))
    found = docs.select("doc_id", F.size(word_hashes(F.col("text"))).cast("long").alias("n_words"))
    found = found.join(bounded_broadcast(words.join(items, "doc_id")), "doc_id", "left")
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )

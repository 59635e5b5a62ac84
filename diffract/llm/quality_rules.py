"""Document quality rules whose limits follow what is usual for a language and source.

Each document gets a few measures of its text.  Quantile sketches, which can
be merged, describe every measure for each language and source; a document
far outside the usual range of its group is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diffract.llm.spans import let
from diffract.sources.sinks import fresh_folder, write_and_read

SYMBOLS = "#*$%&|<>"
#: Measures that speak against a document when high, with the least spread assumed where most of a group is equal.
SPREADS = {"symbol_share": 0.005, "capital_share": 0.005, "repeat_share": 0.01, "duplicate_line_share": 0.01, "mean_word_chars": 0.1}
#: The spread of a group is the distance from its median to this quantile: one standard deviation if it were normal.
UPPER = 0.84
#: The limit is the median plus so many times the spread.
FENCE = 6.0
#: Groups of fewer documents use the merged sketches of their language.
SMALL_GROUP = 200


def repeated_words(words: Column, size: int = 5) -> Column:
    """Number of words in ``size``-word windows that occur more than once in the text."""
    def covered(windows: Column) -> Column:
        sorted_windows = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(sorted_windows, lambda s: F.transform(s, lambda x, i: F.when(
            (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]), x["i"]
        )))
        places = F.sort_array(F.array_compact(again))
        total = let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(size), F.coalesce(F.get(p, i + 1) - x, F.lit(size)))), F.lit(0), lambda a, x: a + x
        ))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(total)

    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - size), lambda i: F.xxhash64(*(F.get(h, i + j) for j in range(size))))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < size, 0).otherwise(let(hashes, lambda h: let(windows(h), covered)))


def measures(docs: DataFrame) -> DataFrame:
    """Per document its id, language, source, counts and the measures of ``SPREADS``; no text."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", "lang", "source", text.alias("text"))
    docs = docs.withColumn("words", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    docs = docs.withColumn("lines", F.filter(F.split("text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    docs = docs.select(
        "doc_id", "lang", "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.length(F.regexp_replace("text", "[^A-ZÀ-ÖØ-Þ]+", "")).alias("capitals"),
        F.size("lines").alias("n_lines"),
    )
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return docs.select(
        "*", share("n_symbols", "word_chars").alias("symbol_share"), share("capitals", "word_chars").alias("capital_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"), share("n_dup_lines", "n_lines").alias("duplicate_line_share"),
        share("word_chars", "n_words").alias("mean_word_chars"),
    ).drop("capitals", "n_lines")


def base_failed() -> Column:
    """Whether a document is too short or repeats itself too much to be usual anywhere."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def group_limits(measured: DataFrame) -> DataFrame:
    """The limits ``max_<measure>`` for every ``lang_key, source_key``, from its documents that pass ``base_failed``."""
    folder = fresh_folder(measured.sparkSession, "limits")
    sketches = measured.where(~base_failed()).groupBy("lang_key", "source_key").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in SPREADS)
    )
    sketches = write_and_read(sketches, f"{folder}/sketches")
    whole = sketches.groupBy("lang_key").agg(*(F.kll_merge_agg_double(m).alias(f"all_{m}") for m in SPREADS))

    def limit(measure: str) -> Column:
        sketch = F.when(F.col("n") < SMALL_GROUP, F.col(f"all_{measure}")).otherwise(F.col(measure))
        middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, UPPER))
        return (middle + FENCE * F.greatest(F.lit(SPREADS[measure]), high - middle)).alias(f"max_{measure}")

    limits = sketches.join(whole, "lang_key").select("lang_key", "source_key", *map(limit, SPREADS))
    return write_and_read(limits, f"{folder}/limits")


def judge(docs: DataFrame) -> DataFrame:
    """Measures of every document of ``docs(doc_id, text, lang, source)`` and whether to keep it.

    ``base_failed`` marks texts of fewer than 10 words and those with more
    than a fifth of their words in repeated five-word windows; ``kept`` is
    false for them and for documents beyond a limit of their language and
    source.  A NULL text has no words; NULL languages and sources are groups
    of their own.  Rows with a NULL or repeated ``doc_id`` are judged each.
    """
    folder = fresh_folder(docs.sparkSession, "quality")
    keys = {f"{c}_key": F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in ("lang", "source")}
    measured = write_and_read(measures(docs).withColumns(keys), f"{folder}/measures")
    judged = measured.join(group_limits(measured), ["lang_key", "source_key"], "left")
    usual = F.lit(True)
    for measure in SPREADS:
        usual = usual & (F.col(measure) <= F.col(f"max_{measure}"))
    failed = base_failed()
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & usual).alias("kept"),
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge(spark.read.parquet(f"{tables_dir}/documents.parquet"))

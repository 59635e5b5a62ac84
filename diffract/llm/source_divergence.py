"""How much the word frequencies of a language's sources differ, between sources and term by term.

Most terms occur equally often, mostly never, in a given source.  The terms
are therefore put in an order that brings equal counts together, the counts of
each source are stored as runs, and two sources are compared run by run: the
difference at one term times the number of terms for which both counts stay
the same.  The result is exactly that of comparing every term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diffract.llm.text import Words, chunks, mix, slices
from diffract.sources.sinks import fresh_folder, write_and_read

#: Documents of a language that a term must occur in.
LEAST_DOCUMENTS = 30
#: Added to every count.
SMOOTHING = 5
#: Frequencies are whole parts of this.
UNIT = 1_000_000_000
#: Most terms that are listed per source.
TOP_TERMS = 50
#: Most counts of terms that one task turns into runs, about.
BLOCK_COUNTS = 1 << 18

_GAPS = np.zeros(256, bool)
_GAPS[[*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents``: occurrences of every term and the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pc.dictionary_encode(pc.binary_join_element_wise(batch["lang"], batch["source"], "\x00"))
            # The first row of each group stands for its language and source.
            group = groups.indices.to_numpy().astype(np.uint64)
            _, example = np.unique(group, return_index=True)
            for part, data, ends in chunks(batch["text"]):
                words = Words(data, ends, _GAPS)
                owner = group[part][words.row]
                key = mix(words.hashes() ^ mix(owner + np.uint64(1)))
                order = np.argsort(key, kind="stable")
                key, row = key[order], words.row[order]
                new = np.ones(len(key), bool)
                new[1:] = key[1:] != key[:-1]
                first, fresh = np.flatnonzero(new), new.copy()
                fresh[1:] |= row[1:] != row[:-1]
                bounds = np.append(first, len(key))
                documents = np.diff(np.concatenate([[0], np.cumsum(fresh)])[bounds])
                place, rows = order[first], example[owner[order[first]].astype(np.int64)]
                yield pa.RecordBatch.from_pydict({
                    "lang": batch["lang"].take(pa.array(rows)), "source": batch["source"].take(pa.array(rows)),
                    "term": slices(words.data, words.start[place], words.end[place]),
                    "n": np.diff(bounds).astype(np.int64), "documents": documents.astype(np.int64),
                })

    found = docs.mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def parts_per_unit(n: np.ndarray, total: int) -> np.ndarray:
    """``1 + floor(UNIT * n / total)`` for whole numbers ``n <= total``, three decimals at a time to stay exact."""
    result, rest = np.zeros(len(n), np.int64), n.astype(np.int64)
    for _ in range(3):
        rest = rest * 1000
        result, rest = result * 1000 + rest // total, rest % total
    return result + 1


def runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends and values of the stretches of equal numbers."""
    ends = np.append(np.flatnonzero(column[1:] != column[:-1]) + 1, len(column)) if len(column) else np.zeros(0, np.int64)
    return ends, column[ends - 1]


def run_distance(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> int:
    """Sum of ``|a - b|`` over all places of two columns stored as runs."""
    ends = np.union1d(a[0], b[0])
    differ = np.abs(a[1][np.searchsorted(a[0], ends)] - b[1][np.searchsorted(b[0], ends)])
    return int((differ * np.diff(ends, prepend=0)).sum())


def _block_distances(table: pa.Table) -> pa.Table:
    """Distances between all sources of a language over the terms of one block.

    A row with a term is its count in a source; the one row without a term of
    each source gives the total by which its counts are divided.
    """
    marks = table.filter(pc.is_null(table["term"]))
    sources, totals = marks["source"].combine_chunks(), marks["total"].to_numpy()
    counts = table.filter(pc.is_valid(table["term"]))
    owner = pc.index_in(counts["source"], sources).to_numpy()
    terms, term = np.unique(counts["term"].to_numpy(), return_inverse=True)
    n = counts["n"].to_numpy()

    # Terms with equal counts in the sources that use most of them come together.
    largest = np.argsort(-np.bincount(owner, minlength=len(sources)), kind="stable")[:8]
    columns = np.zeros((len(largest), len(terms)), np.int64)
    for i, source in enumerate(largest):
        columns[i, term[owner == source]] = n[owner == source]
    place = np.empty(len(terms), np.int64)
    place[np.lexsort(columns[::-1])] = np.arange(len(terms))

    by_source = np.argsort(owner, kind="stable")
    bounds = np.searchsorted(owner[by_source], np.arange(len(sources) + 1))
    stored = []
    for i, total in enumerate(totals):
        mine, column = by_source[bounds[i] : bounds[i + 1]], np.zeros(len(terms), np.int64)
        column[place[term[mine]]] = n[mine]
        ends, values = runs(column)
        stored.append((ends, parts_per_unit(values + SMOOTHING, total) if len(values) else values))
    a, b = np.triu_indices(len(sources), 1)
    values = np.fromiter((run_distance(stored[i], stored[j]) for i, j in zip(a, b)), np.int64, len(a))
    lang = pa.array([marks["lang"][0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "a": sources.take(pa.array(a)), "b": sources.take(pa.array(b)), "value": values})


def source_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, a, b, value`` for each pair of a language's sources: the summed difference of their frequencies.

    ``counts(lang, source, term, n)`` holds the kept terms that occur,
    ``groups(lang, source, total)`` every source with its divisor.  The terms
    are dealt over blocks, so that one language is compared by many tasks.
    """
    blocks = max(1, -(-counts.count() // BLOCK_COUNTS))
    marks = groups.select(
        "lang", "source", F.lit(None).cast("long").alias("term"), F.lit(0).cast("long").alias("n"), "total",
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    # The block comes from other bits of the hash than those that tell terms apart within it.
    terms = counts.select(
        "lang", "source", F.xxhash64("term").alias("term"), "n", F.lit(0).cast("long").alias("total"),
        F.expr(f"int(pmod(xxhash64(term, 1), {blocks}))").alias("block"),
    )
    compared = marks.union(terms).groupBy("lang", "block").applyInArrow(
        _block_distances, "lang string, a string, b string, value long"
    )
    return compared.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source's word frequencies differ from others.

    Terms are runs of ``A-Z``, ``a-z`` and all characters beyond ASCII, with
    ``A-Z`` lower-cased.  A language keeps those in at least
    ``least_documents`` of its documents.  A kept term's frequency in a
    source, or in the language, is ``1 + floor(10**9 * (n + 5) / (N + 5 * V))``
    with ``n`` its occurrences there, ``N`` those of all kept terms and ``V``
    the number of kept terms.

    Rows of part ``pair`` name every other source of the language, with the
    sum of the differences over all kept terms.  Rows of part ``term`` name
    the ``top_terms`` terms that are most overrepresented against the
    language.  Larger values rank first, then smaller items.

    ``docs`` has ``text, lang, source``, in each of which NULL is empty;
    repeated rows count as documents of their own, and other columns are
    ignored.  A source without terms still has its pairs.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    folder = fresh_folder(docs.sparkSession, "divergence")
    counts = write_and_read(term_counts(docs), f"{folder}/counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"))
    kept = kept.where(F.col("documents") >= least_documents).drop("documents")
    counts = write_and_read(counts.drop("documents").join(kept, ["lang", "term"]), f"{folder}/kept")

    sums = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        (SMOOTHING * F.count("*")).alias("smoothing"), F.sum("n").alias("lang_total")
    )
    groups = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = write_and_read(groups.select(
        "lang", "source", F.expr("coalesce(total, 0L) + coalesce(smoothing, 0L)").alias("total"),
        F.expr("lang_total + smoothing").alias("lang_total"),
    ), f"{folder}/groups")

    pairs = write_and_read(source_distances(counts.select("lang", "source", "term", "n"), groups.drop("lang_total")), f"{folder}/pairs")
    pairs = pairs.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value").union(
        pairs.select("lang", F.col("b").alias("source"), F.col("a").alias("item"), "value")
    )

    def frequency(n: str, total: str) -> str:
        return f"({UNIT}BD * ({n} + {SMOOTHING})) div {total}"

    terms = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"),
        F.expr(f"{frequency('n', 'total')} - {frequency('lang_n', 'lang_total')}").alias("value"),
    )
    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(first))
    terms = terms.where("value > 0").withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(terms.withColumn("part", F.lit("term")).select(columns))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the word frequencies of the documents' sources differ, per language."""
    return divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))

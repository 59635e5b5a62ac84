"""Near-duplicate texts: every pair whose word shingles overlap enough, found by prefix filtering.

A text's shingles are put in one order for all texts, rare ones first.  Two
texts that overlap enough share a shingle in the short *prefix* of that order,
so only texts with a common prefix shingle are compared.  Pairs that their
lengths, the place of the shared shingle or a bound on their difference
already exclude are dropped inside the join; the others are compared once,
shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diffract.llm.linking import SKETCH_BITS, least_overlap, similar_groups, sketches_allow
from diffract.llm.text import Words, chunks, distinct, list_column, parity_sketch, set_identity
from diffract.sources.sinks import fresh_folder, write_and_read

#: Shingles whose frequency decides their order; the rest count as equally rare.
FREQUENT_SHINGLES = 1 << 17
#: A shingle is a candidate for that list from so many texts of one batch on.
FREQUENT_IN_BATCH = 8

_SETS = "doc_id long, n_shingles int, set1 long, set2 long, bits array<long>, sketch array<long>, prefix array<long>"


def frequent_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """The most frequent shingles and the power of two of their document counts, sorted by shingle.

    Only the order in which shingles are tried depends on it, never a result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [distinct(*Words(data, ends).shingles(size))[1] for _, data, ends in chunks(batch["text"])]
            values, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            often = n >= FREQUENT_IN_BATCH
            yield pa.RecordBatch.from_pydict({"shingle": values[often].view(np.int64), "n": n[often].astype(np.int64)})

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).toArrow()
    table = np.stack([top["shingle"].to_numpy().view(np.uint64), np.log2(top["n"].to_numpy()).astype(np.uint64)])
    return table[:, np.argsort(table[0])]


def _ordered(values: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Shingles as numbers that grow with their frequency: its power of two (15 at most), then 60 bits of the hash."""
    rank = np.zeros(len(values), np.uint64)
    if frequent.shape[1]:
        at = np.minimum(np.searchsorted(frequent[0], values), frequent.shape[1] - 1)
        rank = np.where(frequent[0][at] == values, np.minimum(frequent[1][at], np.uint64(15)), np.uint64(0))
    return (rank << np.uint64(60)) | (values >> np.uint64(4))


def shingle_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per text: number of shingles, 128-bit identity of the set, parity sketches and rare-first prefix.

    Bit ``i`` of a sketch tells whether an odd number of shingles falls in
    class ``i`` of 256 or ``SKETCH_BITS``, so two sketches differ in at most as
    many bits as the sets do in shingles.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, ends in chunks(batch["text"]):
                rows, values = Words(data, ends).shingles(size)
                rows, values = distinct(rows, _ordered(values, frequent.value))
                texts = len(ends) - 1
                n = np.bincount(rows, minlength=texts)
                first = np.cumsum(n) - n
                ids = set_identity(first, n, values)
                sketch = parity_sketch(rows, values, texts, SKETCH_BITS)
                # Classes of 256 are those of the finer sketch taken together.
                bits = np.bitwise_xor.reduce(sketch.reshape(texts, -1, 4), axis=1)
                keep = np.where(n > 0, n + 1 - -(-n * percent // 100), 0)
                chosen = np.arange(len(rows)) - first[rows] < keep[rows]
                bounds = np.concatenate([[0], np.cumsum(keep)]).astype(np.int32)
                columns = {
                    "doc_id": batch["doc_id"][part], "n_shingles": n.astype(np.int32),
                    "set1": ids[0], "set2": ids[1], "bits": list_column(bits), "sketch": list_column(sketch),
                    "prefix": pa.ListArray.from_arrays(pa.array(bounds), pa.array(values[chosen].view(np.int64))),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(describe, _SETS)


def prefix_entries(nodes: DataFrame) -> DataFrame:
    """``key, node, pos, before``: every text under each shingle of its prefix, with the shingle before it."""
    return nodes.select(F.col("doc_id").alias("node"), "prefix", F.posexplode("prefix").alias("pos", "key")).select(
        "key", "node", "pos", F.when(F.col("pos") > 0, F.expr("prefix[pos - 1]")).alias("before")
    )


def prefixes_allow(percent: int) -> str:
    """SQL for whether two entries of one shingle can be of texts that overlap enough.

    Their lengths, the shingles left from this one on and the coarse sketches
    leave room for the overlap.  A pair meets at each shingle that both
    prefixes hold; it counts where their preceding shingles differ, which is
    always so at the first one, so few pairs are met twice.
    """
    return (
        f"least(a.n_shingles, b.n_shingles) * 100L >= greatest(a.n_shingles, b.n_shingles) * {percent}L"
        f" and not (a.before <=> b.before and a.before is not null)"
        f" and least(a.n_shingles - a.pos, b.n_shingles - b.pos) >= {least_overlap(percent)}"
        f" and {sketches_allow(percent, 'bits', 4)}"
    )


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    Two texts are linked if their sets of distinct ``size``-word shingles
    overlap by at least ``percent`` of their union; ``component_id`` is the
    smallest ``doc_id`` that links reach.  Equal sets are one node, however
    many texts have them.  A text of fewer words is one shingle; one without
    words, or NULL, has none and is linked with nothing.  ``doc_id`` must be
    unique and not NULL; other columns are ignored.
    """
    folder = fresh_folder(docs.sparkSession, "near-duplicates")
    sets = write_and_read(shingle_sets(docs, size, percent), f"{folder}/sets")
    identity = ["set1", "set2", "n_shingles"]
    filled = sets.where("n_shingles > 0")
    first = write_and_read(filled.groupBy(*identity).agg(F.min("doc_id").alias("node")), f"{folder}/first")
    nodes = sets.join(first.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    traits = nodes.select(F.col("doc_id").alias("node"), "n_shingles", "bits", "sketch")
    links = similar_groups(docs, prefix_entries(nodes), traits, prefixes_allow(percent), size, percent)
    groups = first.join(links, "node", "left")
    groups = groups.select(*identity, F.coalesce("component", "node").alias("component_id"))
    found = sets.select("doc_id", *identity).join(groups, identity, "left")
    return found.select("doc_id", F.col("n_shingles").cast("long"), F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 90 percent or more."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=3, percent=90)

"""Near-duplicate texts: short signatures, and every pair of them that differs in few places.

A signature holds 48 values of 16 bits.  Each is the low part of the smallest
hash among a text's word shingles under its own hash function, so two texts
agree in a value about as often as their shingle sets overlap.  All pairs of
signatures that differ in at most 23 values are found: of 12 chunks with 4
values each, at least one then differs in one value or none, so the two agree
in a key made of a chunk with one of its values left out.  Of texts that
overlap by 80 percent, 3 pairs in a million differ in more values.  Pairs
found are confirmed on their full shingle sets.

A passage that very many texts hold gives them equal values, and so keys that
say little.  The texts of such keys meet at their rare shingles instead, of
which any two that overlap enough share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diffract.llm.jaccard_join import prefix_entries, prefixes_allow, shingle_sets
from diffract.llm.linking import SKETCH_BITS, similar_groups, sketches_allow
from diffract.llm.text import Words, chunks, distinct, list_column, parity_sketch, set_identity
from diffract.sources.sinks import fresh_folder, write_and_read

#: Parts of a signature; each is four values of 16 bits, one 64-bit number.
CHUNKS = 12
VALUES = 4
#: Values in which two signatures may differ: one more would allow two errors in every chunk.
MOST_ERRORS = 2 * CHUNKS - 1

_MULTIPLIERS = np.random.default_rng(7).integers(1 << 31, 1 << 32, CHUNKS * VALUES, dtype=np.uint32) | np.uint32(1)
_LANES = [(0xFFFF << 16 * i) - (1 << 64 if i == VALUES - 1 else 0) for i in range(VALUES)]
_SETS = "doc_id long, n_shingles int, set1 long, set2 long, bits array<long>, sketch array<long>, signature array<long>"


def signatures(first: np.ndarray, n: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A row of ``CHUNKS`` 64-bit numbers per set; set ``i`` is ``n[i]`` shingles from ``first[i]`` on."""
    found = np.zeros((len(n), CHUNKS * VALUES), np.uint16)
    filled = n > 0
    if filled.any():
        short, starts = (values >> np.uint64(32)).astype(np.uint32), first[filled]
        for i, multiplier in enumerate(_MULTIPLIERS):
            found[filled, i] = np.minimum.reduceat(short * multiplier, starts) & np.uint32(0xFFFF)
    return found.view(np.int64)


def shingle_signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per text: number of shingles, 128-bit identity of their set, parity sketches and signature."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, ends in chunks(batch["text"]):
                rows, values = distinct(*Words(data, ends).shingles(size))
                n = np.bincount(rows, minlength=len(ends) - 1)
                first = np.cumsum(n) - n
                ids, sketch = set_identity(first, n, values), parity_sketch(rows, values, len(n), SKETCH_BITS)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"][part], "n_shingles": n.astype(np.int32), "set1": ids[0], "set2": ids[1],
                    # Every eighth 64-bit number of the sketch added up without carry gives one of 512 bits.
                    "bits": list_column(np.bitwise_xor.reduce(sketch.reshape(len(n), -1, 8), axis=1)),
                    "sketch": list_column(sketch), "signature": list_column(signatures(first, n, values)),
                })

    return docs.select("doc_id", "text").mapInArrow(describe, _SETS)


def chunk_entries(nodes: DataFrame) -> DataFrame:
    """``key, node, value, left_out``: every text under each chunk of its signature with one value left out."""
    masks = F.array(*(F.lit(~lane) for lane in _LANES))
    chunk = nodes.select(F.col("doc_id").alias("node"), F.posexplode("signature").alias("chunk", "value"))
    kept = chunk.select("node", "chunk", "value", F.posexplode(masks).alias("left_out", "mask"))
    return kept.select(F.expr("xxhash64(chunk, left_out, value & mask)").alias("key"), "node", "value", "left_out")


def entries_allow(percent: int) -> str:
    """SQL for whether two entries of one key can be of texts that overlap enough.

    Equal chunks share a key for each value left out, and count at the first.
    Whole signatures are compared later: here, where the texts of a key meet,
    the condition must stay short to be fast.
    """
    return f"(a.left_out = 0 or a.value <> b.value) and {sketches_allow(percent, 'bits', 8)}"


def signatures_allow() -> str:
    """SQL for whether the signatures of two texts differ in few enough values."""
    errors = (f"int((a.signature[{i}] ^ b.signature[{i}]) & {lane}L <> 0)" for i in range(CHUNKS) for lane in _LANES)
    return f"{' + '.join(errors)} <= {MOST_ERRORS}"


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    Two texts are linked if their sets of distinct ``size``-word shingles
    overlap by at least ``percent`` (80 or more) of their union;
    ``component_id`` is the smallest ``doc_id`` that links reach, and the
    document that has it is ``kept``.  Equal sets are one node, however many
    texts have them.  A text of fewer words is one shingle; one without
    words, or NULL, has none, is linked with nothing and kept.  ``doc_id``
    must be unique and not NULL; other columns are ignored.
    """
    folder = fresh_folder(docs.sparkSession, "signatures")
    sets = write_and_read(shingle_signatures(docs, size), f"{folder}/sets")
    identity = ["set1", "set2", "n_shingles"]
    first = sets.where("n_shingles > 0").groupBy(*identity).agg(F.min("doc_id").alias("node"))
    first = write_and_read(first, f"{folder}/first")
    nodes = sets.join(first.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    traits = nodes.select(F.col("doc_id").alias("node"), "n_shingles", "bits", "signature", "sketch")

    def rare_shingles(texts: DataFrame) -> DataFrame:
        some = docs.join(texts.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
        return prefix_entries(write_and_read(shingle_sets(some, size, percent), f"{folder}/crowded"))

    similar = f"if(a.pos is null, {entries_allow(percent)}, {prefixes_allow(percent)})"
    links = similar_groups(
        docs, chunk_entries(nodes), traits, similar, size, percent, signatures_allow(), ("signature",), rare_shingles
    )
    groups = first.join(links, "node", "left")
    groups = groups.select(*identity, F.coalesce("component", "node").alias("component_id"))
    found = sets.select("doc_id", *identity).join(groups, identity, "left")
    found = found.select("doc_id", F.col("n_shingles").cast("long"), F.coalesce("component_id", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.expr("doc_id = component_id"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 80 percent or more, and which one of each stays."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=4, percent=80)

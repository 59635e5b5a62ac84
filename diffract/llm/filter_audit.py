"""What each of five document filters removes, for every order in which they could run.

Every document becomes one 32-bit word with a bit for each set of filters,
which tells whether the document survives all of that set.  The number of
documents that survive a set is then the count of one bit over all words, and
every figure of every order is a difference of such counts: no order is run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diffract.llm.text import Words, chunks, distinct

FILTERS = "ABCDE"
SETS = 1 << len(FILTERS)

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#$%&*|")] = True

#: For each set of failed filters, the word of the sets that a document survives: those without any of them.
SURVIVED = np.array([sum(1 << s for s in range(SETS) if not s & failed) for failed in range(SETS)], np.uint32)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """In how many of the 32-bit words each bit is set.

    Three words at a time are added bit by bit, which leaves one word of sums
    and one of carries that count twice; carries are added up the same way.
    """
    counts, weight = np.zeros(32, np.int64), 0
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c, rest = np.split(words, [third, 2 * third, 3 * third])
            carries.append((a & b) | ((a ^ b) & c))
            words = np.concatenate([a ^ b ^ c, rest])
        counts += ((words[:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(0, dtype=np.int64) << weight
        words, weight = np.concatenate(carries), weight + 1
    return counts


def failed_on_text(docs: DataFrame) -> DataFrame:
    """``doc_id, part, digest, failed``: the filters A to D that each text fails, as bits 0 to 3, and its SHA-256."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, ends in chunks(batch["text"]):
                words = Words(data, ends, fold=False)
                different = np.bincount(distinct(words.row, words.hashes())[0], minlength=words.rows)

                def count(found: np.ndarray) -> np.ndarray:
                    return np.diff(np.concatenate([[0], np.cumsum(found)])[ends])

                letters, symbols = count((data >= 0x41) & (data <= 0x5A)), count(_SYMBOLS[data])
                characters = count((data & 0xC0) != 0x80)
                failed = (
                    (words.per_row < 200) * 1 + (100 * different < 50 * words.per_row) * 2
                    + (100 * letters > 2 * characters) * 4 + (symbols > 0) * 8
                )
                yield pa.RecordBatch.from_pydict(
                    {c: batch[c][part] for c in ("doc_id", "part", "digest")} | {"failed": failed.astype(np.int32)}
                )

    texts = docs.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"), "text",
    )
    return texts.mapInArrow(judge, "doc_id long, part string, digest binary, failed int")


def survivors(judged: DataFrame) -> DataFrame:
    """Per ``part``: arrays ``kept``, ``good`` and ``toxic`` of how many documents survive each set of filters.

    ``judged`` has ``part``, ``failed`` (bits of filters), ``good`` and ``toxic``.
    """
    counted = [f"n{i}" for i in range(SETS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = pc.dictionary_encode(batch["part"])
            label = parts.indices.to_numpy() * 4 + pc.add(batch["good"], batch["toxic"]).to_numpy()
            order = np.argsort(label, kind="stable")
            labels, starts = np.unique(label[order], return_index=True)
            words = np.split(SURVIVED[batch["failed"].to_numpy()[order]], starts[1:])
            counts = np.array([bit_counts(w) for w in words], np.int64).reshape(-1, SETS)
            yield pa.RecordBatch.from_pydict(
                {"part": parts.dictionary.take(pa.array(labels // 4)), "label": (labels % 4).astype(np.int32)}
                | {c: np.ascontiguousarray(counts[:, i]) for i, c in enumerate(counted)}
            )

    labels = judged.select("part", "failed", F.expr("int(good)").alias("good"), F.expr("2 * int(toxic)").alias("toxic"))
    words = labels.mapInArrow(count, "part string, label int, " + ", ".join(f"{c} long" for c in counted))

    def total(name: str, wanted: str) -> F.Column:
        return F.array(*(F.expr(f"sum(if({wanted}, {c}, 0L))") for c in counted)).alias(name)

    return words.groupBy("part").agg(total("kept", "true"), total("good", "label & 1 > 0"), total("toxic", "label & 2 > 0"))


def order_figures(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the part's counts per set of filters."""
    steps = [
        f"struct('{''.join(order)}' as filter_order, {step + 1} as step, {before} as before, {1 << FILTERS.index(name)} as own)"
        for order in permutations(FILTERS)
        for step, name in enumerate(order)
        for before in [sum(1 << FILTERS.index(f) for f in order[:step])]
    ]
    rows = counts.select("*", F.explode(F.expr(f"array({', '.join(steps)})")).alias("at")).select("*", "at.*")

    def removed(counts: str) -> str:
        return f"{counts}[before] - {counts}[before | own]"

    rows = rows.select(
        "part", "filter_order", "step", "own", F.expr("kept[before | own]").alias("kept"), F.expr(removed("kept")).alias("removed"),
        F.expr(f"kept[0] - kept[own] - ({removed('kept')})").alias("redundant"),
        F.expr(f"kept[{SETS - 1} ^ own] - kept[{SETS - 1}]").alias("unique_fails"),
        F.expr(removed("good")).alias("good_lost"), F.expr(removed("toxic")).alias("toxic_lost"),
    )
    # 120 rows per part and filter.
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part of ``docs``, order of the filters and step: what the step keeps and removes, and of which labels.

    The filters remove a document with A fewer than 200 words, B fewer
    distinct words than half, C capitals ``A-Z`` for over 2 percent of its
    characters, D any of ``#$%&*|``, E the text of a document with a smaller
    ``doc_id``, removed or not.  ``docs`` has ``doc_id, text, source`` and
    ``labels`` has ``doc_id, quality, toxic``; other columns are ignored.

    ``part`` is the source, empty if NULL; a NULL text is empty.  A row
    without ``doc_id`` is no copy of another and has no labels.  Of rows with
    the same ``doc_id`` none is a copy of the others, and a label holds if
    any row of ``labels`` gives it.  Without documents there are no rows.
    """
    judged = failed_on_text(docs)
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(
        F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic")
    )
    # Joined on the document first: however many share a text, no key is frequent.
    judged = judged.join(firsts, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
    copy = "if(doc_id is null or first is not null, 0, 16)"
    return order_figures(survivors(judged.select(
        "part", F.expr(f"failed | {copy}").alias("failed"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source of the documents, in all 120 orders."""
    return audit(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))

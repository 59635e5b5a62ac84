"""Groups of similar texts from keys that similar texts share, without comparing all members of a group.

Whether two texts belong together is decided on their full sets of word
shingles.  What is saved are comparisons whose outcome no longer matters:
texts that are already in one group are not compared again.  So that this
happens early, the texts of a key are first compared with a few of them, the
groups are merged, and only texts outside the key's largest group go on to
the next round, which compares them with eight times as many, until it is
all of them.  A group of near copies thus costs a few comparisons a member,
while no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diffract.llm.components import connected_components
from diffract.llm.text import Words, chunks, distinct
from diffract.sources.sinks import fresh_folder, write_and_read

#: Texts of a key that all its others are compared with in the first round.
PIVOTS = 4
#: How many times as many they are in each further round.
GROWTH = 8
#: Texts of a key from which on finer keys, if there are any, take its place.
CROWD = PIVOTS * GROWTH + 1
#: Bits of the sketches by which pairs are judged before their texts are read.
SKETCH_BITS = 2048
#: Comparisons of one key that one task makes; a key with more is dealt over several.
TASK_PAIRS = 1 << 22


def least_overlap(percent: int, a: str = "a", b: str = "b") -> str:
    """SQL for the fewest common shingles that two sets need to overlap by ``percent`` of their union."""
    return f"((({a}.n_shingles + {b}.n_shingles) * {percent}L + {99 + percent}) div {100 + percent})"


def sketches_allow(percent: int, sketch: str, numbers: int) -> str:
    """SQL for whether parity sketches, arrays of so many ``numbers``, leave room for that overlap."""
    differ = " + ".join(f"bit_count(a.{sketch}[{i}] ^ b.{sketch}[{i}])" for i in range(numbers))
    return f"{differ} <= a.n_shingles + b.n_shingles - 2 * {least_overlap(percent)}"


def verified_pairs(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose texts' shingle sets overlap by ``percent`` of their union or more."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, ends in chunks(batch["text_a"]):
                n = part.stop - part.start
                sets = [distinct(*Words(data, ends).shingles(size))]
                other = batch["text_b"][part]
                sets += [
                    (rows + rest.start, values)
                    for rest, data, ends in chunks(other)
                    for rows, values in [distinct(*Words(data, ends).shingles(size))]
                ]
                rows, values = (np.concatenate(x) for x in zip(*sets))
                union = np.bincount(distinct(rows, values)[0], minlength=n)
                shared = np.bincount(rows, minlength=n) - union
                yield batch.select(["a", "b"])[part].filter(pa.array(shared * 100 >= union * percent))

    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def _contested(entries: DataFrame, groups: DataFrame | None, pivots: int) -> DataFrame:
    """Entries of keys whose texts are not all in one group yet, with their part in the next round."""
    component = F.col("node")
    if groups is not None:
        entries, component = entries.join(groups, "node", "left"), F.coalesce("component", "node")
    entries = entries.withColumn("component", component)
    keys = entries.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.sum("n").alias("members"), F.max(F.struct("n", "component"))["component"].alias("major"), F.count("*").alias("parts")
    )
    place = F.pmod(F.xxhash64("node"), F.lit(1 << 30)).cast("double")
    return entries.join(keys.where("parts > 1").drop("parts"), "key").withColumns({
        "minor": F.col("component") != F.col("major"),
        "pivot": place * F.col("members") < float(pivots << 30),
        "tasks": F.ceil(F.col("members") * F.least(F.col("members"), F.lit(pivots)) / TASK_PAIRS),
    }).drop("major")


def similar_groups(
    docs: DataFrame, entries: DataFrame, traits: DataFrame, similar: str, size: int, percent: int,
    alike: str = "true", details: tuple[str, ...] = (), finer: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``node, component`` for the texts that a link joins with others: the smallest ``doc_id`` that links reach.

    ``entries(key, node, ...)`` names the texts that share a key; every pair
    that must be found has a key in common.  ``traits(node, n_shingles,
    sketch, ...)`` describes each text.  ``similar`` is an SQL condition on
    two entries ``a`` and ``b`` with their traits other than ``sketch`` and
    ``details``.  ``alike`` is one on the ``details`` of the pairs it leaves,
    each looked at once.  Pairs that either or the sketches exclude are not
    compared.  ``finer``, if given, takes the texts ``node`` of all keys with
    ``CROWD`` texts or more and returns entries that replace those of such
    keys: again, every pair of these texts that must be found has one in common.
    """
    details = ("sketch", *details)
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "links")
    columns, groups, pivots, level = entries.columns, None, PIVOTS, 0
    while True:
        contested = _contested(entries, groups, pivots)
        if level == 0:
            columns = columns + [c for c in traits.columns if c not in ("node", *details)]
            contested = contested.join(traits.drop(*details), "node")
        contested = write_and_read(contested, f"{folder}/keys{level}")
        if level == 0 and finer is not None:
            others = finer(contested.where(F.col("members") >= CROWD).select("node").distinct())
            columns = columns + [c for c in others.columns if c not in columns]
            others = _contested(others, None, pivots).join(traits.drop(*details), "node")
            contested = contested.where(F.col("members") < CROWD).unionByName(others, allowMissingColumns=True)
            contested = write_and_read(contested, f"{folder}/finer-keys")
        a = contested.where("minor").withColumn("task", F.expr("pmod(xxhash64(node, 1), tasks)"))
        b = contested.where("pivot").withColumn("task", F.explode(F.expr("sequence(0L, tasks - 1)")))
        meet = F.expr(
            "a.key = b.key and a.task = b.task and a.component <> b.component"
            " and (a.node < b.node or not (a.pivot and b.minor))"
        )
        pairs = a.alias("a").join(b.alias("b"), meet & F.expr(similar))
        pairs = pairs.select(F.expr("least(a.node, b.node) a"), F.expr("greatest(a.node, b.node) b")).distinct()
        pairs = write_and_read(pairs, f"{folder}/pairs{level}").alias("p")
        fine = traits.select("node", "n_shingles", *details)
        close = pairs.join(fine.alias("a"), F.expr("p.a = a.node")).join(fine.alias("b"), F.expr("p.b = b.node"))
        close = close.where(sketches_allow(percent, "sketch", SKETCH_BITS // 64)).where(alike)
        close = write_and_read(close.select("p.a", "p.b"), f"{folder}/close{level}")
        # A list of ids is small enough to be sent to the texts, so that only theirs are shuffled.
        wanted = close.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
        links = write_and_read(verified_pairs(texts, close, size, percent), f"{folder}/links{level}")
        if groups is None:
            groups = connected_components(links)
        elif not links.isEmpty():
            groups = connected_components(links.union(groups.select("node", "component")))
        entries = contested.where(F.col("members") > pivots).select(*columns)
        if entries.isEmpty():
            return groups
        pivots, level = pivots * GROWTH, level + 1

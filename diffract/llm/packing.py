"""Packing tokenized documents into sequences of a fixed length with hardly any padding.

Documents longer than a sequence are cut into full pieces and a rest.  How to
combine pieces is a cutting-stock problem over their lengths alone: a linear
program over patterns of lengths that fit one sequence, in which a knapsack
problem finds each further pattern worth adding.  Its size depends on the
sequence length, not on the number of documents.  The rounded patterns are
then handed to the pieces by their rank among those of the same length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diffract.llm.text import Words, chunks, slices
from diffract.operators.lookup import bounded_broadcast
from diffract.sources.sinks import fresh_folder, write_and_read

#: Different lengths that patterns are planned for; others count as the next larger one.
PLANNED_LENGTHS = 96
#: Planning stops when a better plan could save at most this share of the sequences.
PLAN_GAP = 0.005
#: Words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000

_BREAKS, _CAPITALS, _LETTERS, _MARKS = np.zeros((4, 256), bool)
_BREAKS[list(b" \n")] = True
_CAPITALS[0x41:0x5B] = True
_LETTERS[0x61:0x7B] = _LETTERS[0x41:0x5B] = True
_MARKS[list(b".,;:!?#$%&*|")] = True
_PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def tokenizer_words(data: np.ndarray, ends: np.ndarray) -> Words:
    """The words of texts between blanks and line ends, in fewer different forms.

    Letters with only punctuation after them, the usual word, become two words,
    and ``A``-``Z`` count as lower case in them.  A tokenizer that ignores case
    and keeps letters and punctuation apart gives the same ids for both forms.
    """
    words = Words(data, ends, _BREAKS, fold=False)
    # Letters are those of ASCII and, in two bytes of which the first is C3, those from U+00C0 to U+00FF.
    second = np.zeros(len(data), bool)
    second[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    letter = _LETTERS[data] | second
    letter[:-1] |= second[1:]
    mark = _MARKS[data]
    back = np.zeros(len(data), bool)
    back[1:] = mark[:-1] & letter[1:]

    def count(found: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(found)])
        return sums[words.end] - sums[words.start]

    letters, marks = count(letter), count(mark)
    usual = (letters > 0) & (letters + marks == words.end - words.start) & letter[words.start] & (count(back) == 0)
    change = np.zeros(len(data) + 1, np.int8)
    change[words.start[usual]] += 1
    change[words.end[usual]] -= 1
    words.data = np.where(np.cumsum(change[:-1], dtype=np.int8) > 0, words.data | (_CAPITALS[data] * np.uint8(0x20)), words.data)
    parts = 1 + (usual & (marks > 0))
    tail = np.cumsum(parts)[parts == 2] - 1
    border = (words.start + letters)[parts == 2]
    words.start, words.end, words.row = (np.repeat(x, parts) for x in (words.start, words.end, words.row))
    words.start[tail], words.end[tail - 1] = border, border
    return words


class WordTokenizer:
    """Ids of texts whose tokenizer drops white space, so that each different word is tokenized once."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(file)
        self.mark = self._encode("\0")[0]
        self._forget()

    def _forget(self) -> None:
        """Hashes of the known words, ascending, where the ids of each begin, and how many they are."""
        self.known, self.at, self.n = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Tokenize many words as one text, with a mark after each; the few that hold the mark themselves alone."""
        odd = np.array(["\0" in word for word in words])
        usual = [word for word in words if "\0" not in word] if odd.any() else words
        found, at, n, size = [self.ids], [self.at], [self.n], len(self.ids)
        for i in range(0, len(usual), 20_000):
            ids = self._encode(" \0 ".join(usual[i : i + 20_000]) + " \0")
            ends = np.flatnonzero(ids == self.mark)
            found.append(ids)
            n.append(np.diff(ends, prepend=-1) - 1)
            at.append(size + ends - n[-1])
            size += len(ids)
        for i in np.flatnonzero(odd):
            found.append(self._encode(words[i]))
            n.append(np.array([len(found[-1])]))
            at.append(np.array([size]))
            size += len(found[-1])
        known = np.concatenate([self.known, hashes[~odd], hashes[odd]])
        order = np.argsort(known, kind="stable")
        self.ids, self.known = np.concatenate(found), known[order]
        self.at, self.n = np.concatenate(at)[order], np.concatenate(n)[order]

    def encode(self, data: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of consecutive texts, each followed by ``end_id``, and how many each text has."""
        words = tokenizer_words(data, ends)
        hashes, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > REMEMBERED_WORDS:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self.known, assume_unique=True))
        if len(new):
            self._learn(hashes[new], slices(words.data, words.start[first[new]], words.end[first[new]]).to_pylist())
        place = np.searchsorted(self.known, hashes)[which]
        n = self.n[place]
        # The ids of a word follow those of all earlier words and the ends of all earlier texts.
        before = np.cumsum(n) - n
        inside = np.arange(n.sum())
        per_text = np.bincount(words.row, n, words.rows).astype(np.int64) + 1
        ids = np.full(per_text.sum(), end_id, np.uint32)
        ids[np.repeat(words.row, n) + inside] = self.ids[np.repeat(self.at[place] - before, n) + inside]
        return ids, per_text


def shared_tokenizer(file: str) -> WordTokenizer:
    """The tokenizer of this Python process, which keeps the words it knows from one task to the next."""
    import tokenizers

    kept = vars(tokenizers).setdefault("_word_tokenizers", {})
    if file not in kept:
        kept[file] = WordTokenizer(file)
    return kept[file]


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Every document's ids, cut into pieces of at most ``capacity``.

    Returns ``doc_id, start, length, doc_tokens, ids``: where the piece starts
    in its document, its length, the document's length and the piece's ids as
    little-endian unsigned 32-bit numbers.  Each document ends with
    ``end_id``; a NULL or empty text has that id alone.  ``doc_id`` may repeat
    or be NULL: every row is cut for itself.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_file)
        for batch in batches:
            for part, data, ends in chunks(batch["text"]):
                ids, n = tokenizer.encode(data, ends, end_id)
                pieces = -(-n // capacity)
                row = np.repeat(np.arange(len(n)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(capacity, n[row] - start)
                bounds = pa.py_buffer(np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"][part].take(pa.array(row)), "start": start, "length": length, "doc_tokens": n[row],
                    "ids": pa.Array.from_buffers(pa.binary(), len(row), [None, bounds, pa.py_buffer(ids.astype("<u4"))]),
                })

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def planned_lengths(counts: np.ndarray) -> np.ndarray:
    """For each length, the one that it counts as when patterns are planned: itself or the next larger one kept.

    ``counts`` has the number of pieces of every length from 0 on.  Of all
    lengths that occur, those whose pieces would lose least by counting as
    the next larger one are given up, until ``PLANNED_LENGTHS`` are left.
    """
    lengths = np.flatnonzero(counts)
    n = counts[lengths].astype(float)
    while len(lengths) > PLANNED_LENGTHS:
        least = int((n[:-1] * np.diff(lengths)).argmin())
        n[least + 1] += n[least]
        lengths, n = np.delete(lengths, least), np.delete(n, least)
    return lengths[np.searchsorted(lengths, np.arange(lengths[-1] + 1))] if len(lengths) else lengths


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits the capacity, by dynamic programming.

    Sizes come in one after another.  How many pieces of one are best for
    every room follows from running maxima over rooms that are its multiples apart.
    """
    values = [np.zeros(capacity + 1)]
    for size, price in zip(sizes.tolist(), prices.tolist()):
        rows = capacity // size + 1
        earlier = np.full(rows * size, -np.inf)
        earlier[: capacity + 1] = values[-1]
        spent = np.arange(rows)[:, None] * price
        values.append((np.maximum.accumulate(earlier.reshape(rows, size) - spent) + spent).ravel()[: capacity + 1])
    pattern, room = np.zeros(len(sizes)), capacity
    for i in range(len(sizes) - 1, -1, -1):
        options = values[i][room % sizes[i] : room + 1 : sizes[i]][::-1]
        pattern[i] = (options + np.arange(len(options)) * prices[i]).argmax()
        room -= int(pattern[i] * sizes[i])
    return float(pattern @ prices), pattern


def plan_patterns(demand: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """How many sequences to fill by each pattern, so that all pieces have a place.

    ``demand`` has the number of pieces of each size.  Returns pairs of a
    number of sequences and a pattern (pieces by size).  Whole parts of the
    linear program's solution are taken as they are; the pieces left over, at
    most a few for every size, go first-fit from the largest.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n > 0), int)
    if not len(sizes):
        return []
    need = np.array([demand[s] for s in sizes.tolist()], float)
    basis = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / basis.diagonal())
    for _ in range(20 * len(sizes) + 100):
        amounts, prices = inverse @ need, inverse.sum(axis=0)
        worth, pattern = best_pattern(sizes, np.maximum(prices, 0), capacity)
        if worth <= 1 + PLAN_GAP:
            break
        direction = inverse @ pattern
        limits = np.where(direction > 1e-9, np.maximum(amounts, 0) / np.maximum(direction, 1e-9), np.inf)
        out = int(limits.argmin())
        basis[:, out] = pattern
        row = inverse[out] / direction[out]
        inverse -= np.outer(direction, row)
        inverse[out] = row
    plan, left = [], need.copy()
    for amount, pattern in zip(inverse @ need, basis.T):
        times = int(min(amount + 1e-6, *(left[pattern > 0] // pattern[pattern > 0])))
        if times > 0:
            left -= times * pattern
            plan.append((times, {int(s): int(k) for s, k in zip(sizes, pattern) if k}))
    rest: list[tuple[int, dict[int, int]]] = []
    for size, n in zip(sizes[::-1].tolist(), left[::-1].astype(int).tolist()):
        for _ in range(n):
            at = next((i for i, (room, _) in enumerate(rest) if room >= size), len(rest))
            room, pattern = rest[at] if at < len(rest) else (capacity, {})
            rest[at : at + 1] = [(room - size, pattern | {size: pattern.get(size, 0) + 1})]
    return plan + [(1, pattern) for _, pattern in rest]


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every row of ``pieces(length, ...)`` a ``sequence_id`` and its ``offset`` there.

    Lengths are 1 to ``capacity``.  The pieces of a sequence follow one
    another without gaps from 0 and never exceed it.  All other columns stay
    as they are; their names must not be ``sequence_id``, ``offset``,
    ``block`` or ``place``.
    """
    folder = fresh_folder(pieces.sparkSession, "packing")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the pieces of each length within this task."""
        block, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch["length"].to_numpy(zero_copy_only=False)
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=len(seen))
            rank = np.empty(len(length), np.int64)
            rank[order] = np.arange(len(length)) - (np.cumsum(counts) - counts)[length[order]]
            columns = [pa.array(np.full(len(length), block, np.int32)), pa.array(rank + seen[length])]
            seen += counts
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "block", "place"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    placed = write_and_read(pieces.mapInArrow(place, f"{schema}, block int, place long"), f"{folder}/pieces")

    counts = write_and_read(placed.groupBy("length", "block").agg(F.count("*").alias("n")), f"{folder}/counts")
    found = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        found[row["length"]] = row["n"]
    size_of = planned_lengths(found)
    demand = np.bincount(size_of, found[: len(size_of)]).astype(np.int64)
    demand = {size: int(demand[size]) for size in np.flatnonzero(demand).tolist()}
    runs, sequence = [], 0
    served = dict.fromkeys(demand, 0)
    for times, pattern in plan_patterns(demand, capacity):
        for size, each in pattern.items():
            runs.append((size, served[size], served[size] + times * each, each, sequence))
            served[size] += times * each
        sequence += times
    spark = placed.sparkSession
    plan = spark.createDataFrame(runs, "size int, from_rank long, to_rank long, each int, first_sequence long")
    sizes = spark.createDataFrame([(i, int(s)) for i, s in enumerate(size_of.tolist())], "length long, size int")

    before = Window.partitionBy("size").orderBy("length", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.join(F.broadcast(sizes), "length").withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
    # A block's pieces of one length are a range of ranks; it meets the patterns that serve part of it.
    ranges = starts.join(F.broadcast(plan), "size").where("earlier < to_rank and earlier + n > from_rank")
    ranges = ranges.groupBy("length", "block", "size", "earlier").agg(
        F.array_sort(F.collect_list(F.struct("from_rank", "to_rank", "each", "first_sequence"))).alias("runs")
    )
    # The ranges go to the pieces if they are small, so that the pieces are shuffled only once, by sequence.
    ranges = bounded_broadcast(write_and_read(ranges, f"{folder}/ranges"), max_bytes=8 << 20)
    ranked = placed.join(ranges, ["length", "block"]).withColumn("rank", F.col("earlier") + F.col("place"))
    run = F.expr("filter(runs, r -> rank >= r.from_rank and rank < r.to_rank)[0]")
    ranked = ranked.withColumn("run", run).withColumn(
        "sequence_id", F.expr("run.first_sequence + (rank - run.from_rank) div run.each")
    )
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    offset = F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    return ranked.select(*pieces.columns, "sequence_id", F.coalesce(offset, F.lit(0)).alias("offset"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of 2048-token sequences, each piece with a checksum of its ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))

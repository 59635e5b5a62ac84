"""Packed pieces hold every token once, fit their sequences and leave little room."""

import os

import numpy as np
import pytest
from samples import ODD_TEXTS, documents, prose

from diffract.llm.packing import best_pattern, pack, plan_patterns, planned_lengths, tokenized_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(FILE)
    texts = ODD_TEXTS + ["a<|endoftext|>b <|STARTOFTEXT|> <|startoftext|>,", "don't we'll 3rd <|endoftext|> CAFÉ, Straße! é"] + [prose(i, 10 + 7 * i) for i in range(150)]
    packed = pack(tokenized_pieces(documents(spark, texts), FILE, end_id=1)).toPandas()
    for doc_id, pieces in packed.groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in pieces.sort_values("start").ids])
        assert ids.tolist() == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        assert (pieces.doc_tokens == len(ids)).all()
    assert packed.doc_id.nunique() == len(texts)
    packed = packed.sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (ends - packed.length == packed.offset).all() and ends.max() <= 2048
    sequences = packed.sequence_id.nunique()
    assert sequences <= packed.length.sum() / 2048 * 1.03 + 2


@pytest.mark.parametrize("length", [1, 20, 50, 100, 200])
def test_equal_short_pieces_fill_their_sequences(spark, length):
    pieces = spark.range(30_000).selectExpr("id", f"{length}L as length")
    used = pack(pieces).groupBy("sequence_id").agg({"length": "sum"}).toPandas()
    assert used.iloc[:, 1].max() <= 2048 and 30_000 * length >= 0.95 * 2048 * (len(used) - 1)


def test_many_lengths_are_planned_as_few():
    counts = np.random.default_rng(4).integers(0, 50, 2049) * (np.arange(2049) > 0)
    size_of = planned_lengths(counts)
    assert (size_of >= np.arange(2049)).all() and len(set(size_of[counts > 0].tolist())) == 96
    assert (counts * size_of).sum() < 1.02 * (counts * np.arange(2049)).sum()


def test_empty_table(spark):
    assert pack(tokenized_pieces(documents(spark, []), FILE, end_id=1)).count() == 0


def test_best_pattern_is_the_best_of_all():
    sizes, prices = np.array([3, 5, 7]), np.array([0.3, 0.56, 0.75])
    best = max(
        a * 0.3 + b * 0.56 + c * 0.75 for a in range(8) for b in range(5) for c in range(4) if 3 * a + 5 * b + 7 * c <= 22
    )
    value, pattern = best_pattern(sizes, prices, 22)
    assert abs(value - best) < 1e-9 and pattern @ sizes <= 22 and abs(pattern @ prices - best) < 1e-9


def test_plan_serves_all_pieces_in_few_sequences():
    demand = {1: 40, 30: 500, 47: 333, 64: 100, 81: 250, 128: 7}
    plan = plan_patterns(demand, 128)
    for size, n in demand.items():
        assert sum(times * pattern.get(size, 0) for times, pattern in plan) == n
    assert all(sum(s * k for s, k in pattern.items()) <= 128 for _, pattern in plan)
    assert plan_patterns({}, 128) == []

"""The trained models: exact counts, gradients against differences, and accuracy on texts held out of learning."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from samples import ODD_TEXTS, documents, prose, words

from diffract.llm import language_id, line_quality
from diffract.llm.text import LOWER


def gibberish(seed, n):
    """Made-up words of random letters, which no other text holds."""
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("bcdfghjklmnpqrstvwxyz"), 7)) for _ in range(n))


def test_recurrent_network_gradients():
    reader = language_id.Reader.fresh(3)
    reader.weights = {k: v.astype(float) for k, v in reader.weights.items()}
    data = np.frombuffer(b"Ab xyzzyq", np.uint8)
    windows = language_id.read_windows(data, np.array([0, 3, 8]), np.array([3, 8, 9]))
    assert [bytes(w[w < 256].tolist()) for w in windows.T] == [b"ab ", b"xyzzy", b"q"]
    label, letters = np.array([0, 2, 1]), language_id.LETTER[windows]

    def loss():
        return -(np.log(reader.labels(windows)[:, label, np.arange(3)]) * letters).sum() / 8

    slopes = reader.slopes(windows, label)
    places = ("gates_f", (5, 2)), ("gates_b", (14, 1)), ("new_f", (3, 4)), ("bytes_f", (ord("z"), 14)), ("bytes_b", (ord("x"), 3)), ("out_b", (1, 4))
    for name, at in places:
        before = reader.weights[name][at]
        reader.weights[name][at] = before + 1e-3
        up = loss()
        reader.weights[name][at] = before - 1e-3
        assert abs((up - loss()) / 2e-3 - slopes[name][at]) < 1e-6
        reader.weights[name][at] = before


def test_windows_cover_texts_and_see_their_surroundings():
    reader = language_id.Reader.fresh(3)
    texts = [prose(1, 200), "", "a", "é" * 300, "1 2 3", prose(2, 40), "word " * 200]
    raw = [text.encode() for text in texts]
    offsets = np.cumsum([0, *map(len, raw)])
    got = reader.pooled(np.frombuffer(b"".join(raw), np.uint8), offsets)
    for text, found in zip(raw, got):
        total, letters = np.zeros(3), 0
        for low in range(0, len(text), language_id.LABELLED):
            start = max(low - language_id.AROUND, 0)
            part = np.frombuffer(text[start : low + language_id.LABELLED + language_id.AROUND], np.uint8)
            chance = reader.labels(LOWER[part].astype(int)[:, None])[:, :, 0]
            for i in range(low - start, min(low - start + language_id.LABELLED, len(part))):
                if chr(part[i]).isascii() and not chr(part[i]).isalpha():
                    continue
                total, letters = total + chance[i], letters + 1
        assert np.allclose(found, total / max(letters, 1), atol=1e-5)


def test_languages(spark):
    english, other = prose, lambda i, n: prose(i, n, "der fluß stein licht markt fenster garten papier über morgen lehrer flasche wald".split())
    texts = [(english if i % 2 else other)(i, 30) for i in range(120)]
    docs = documents(spark, texts + ODD_TEXTS).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "en").otherwise("de"))
    model = language_id.train(docs.where("doc_id < 80"))
    got = {r.doc_id: r for r in language_id.identify(docs, *model).collect()}
    assert len(got) == len(texts) + len(ODD_TEXTS)
    assert all(got[i].lang_pred == ("en" if i % 2 else "de") for i in range(80, 120))
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, ODD_TEXTS[i - 120] or ""))) for i, r in got.items() if i >= 120)
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language_id.train(docs.where("doc_id < 0"))
    assert {r.lang_pred for r in language_id.identify(docs, *nothing).collect()} == {"und"}


def test_forward_backward_equals_enumeration():
    draw = np.random.default_rng(3)
    owner, score, link = np.array([0, 0, 0, 1, 2, 2]), draw.normal(size=6), draw.normal(size=(2, 2))
    good, pairs = line_quality.marginals(score, owner, link)
    for doc in range(3):
        at = np.flatnonzero(owner == doc)
        chance = {
            y: math.exp(score[at] @ np.array(y) + sum(link[a, b] for a, b in zip(y, y[1:]))) for y in product((0, 1), repeat=len(at))
        }
        total = sum(chance.values())
        for k, line in enumerate(at):
            assert abs(good[line] - sum(c for y, c in chance.items() if y[k]) / total) < 1e-9
            if k:
                assert abs(pairs[line, 0, 1] - sum(c for y, c in chance.items() if y[k - 1 : k + 1] == (0, 1)) / total) < 1e-9


def test_document_quality(spark):
    def text(i):
        lines = [prose(i * 10 + k, 12) for k in range(4)]
        return "\n".join(lines if i % 3 else [lines[0], *(x.upper().replace(" ", "!! ") for x in lines[1:])])

    docs = documents(spark, [text(i) for i in range(150)] + ODD_TEXTS)
    labels = docs.where("doc_id < 150").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    model = line_quality.train(docs, labels.where("doc_id < 100"))
    scores = {r.doc_id: r.score for r in line_quality.rate(docs, model).collect()}
    assert len(scores) == 150 + len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(100, 150))
    assert line_quality.rate(docs, line_quality.train(docs, labels.limit(0))).count() == len(scores)

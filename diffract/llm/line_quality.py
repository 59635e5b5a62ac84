"""Document quality from a conditional random field over lines.

Every line is good or bad, depending on its own features, those of the lines
around it and the label of its neighbours.  The probability that a line is
good, weighted by its length, makes up the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diffract.llm.text import Words, chunks, spread_sample

#: Labelled documents the model is fitted on, and characters used of each, from all its parts.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 4000, 20_000
STEPS, RATE, DECAY = 300, 0.1, 1e-3

_CLASSES = [range(0x61, 0x7B), range(0x41, 0x5B), range(0x30, 0x3A), b"#*$%&<>", b"|", b"!", b".,;:?", range(0x80, 0x100)]


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, length and features of every line; a text without line breaks is one line."""
    breaks = np.flatnonzero(data == 0x0A) + 1
    starts = np.concatenate([offsets[:-1], breaks])
    owner = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks - 1, "right") - 1])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    last = np.append(owner[1:] != owner[:-1], True)
    ends = np.where(last, offsets[owner + 1], np.append(starts[1:], 0))
    length = ends - starts
    words = Words(data, offsets)
    line = np.searchsorted(starts, words.start, "right") - 1
    hashes = words.hashes()
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    n_words = np.bincount(line, minlength=len(starts))
    columns = [np.ones(len(starts)), np.log1p(length) / 5, n_words < 3, np.bincount(line, again, len(starts)) / np.maximum(n_words, 1)]
    for members in _CLASSES:
        table = np.zeros(256, np.int32)
        table[list(members)] = 1
        sums = np.concatenate([[0], np.cumsum(table[data])])
        columns.append((sums[ends] - sums[starts]) / np.maximum(length, 1))
    own = np.stack(columns, axis=1).astype(float)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:][~last[:-1]] = own[:-1][~last[:-1]]
    after[:-1][~last[:-1]] = own[1:][~last[:-1]]
    return owner, length, np.concatenate([own, before, after], axis=1)


def marginals(score: np.ndarray, owner: np.ndarray, link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and of each pair of labels with the line before.

    ``score`` is the log-odds of a line by its features, ``link`` the 2 x 2
    log-weights of neighbouring labels.  All documents are walked at once.
    """
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, int)
    sizes = np.diff(np.append(first, len(owner)))
    order = np.argsort(-sizes, kind="stable")
    first, sizes = first[order], sizes[order]
    local = np.stack([np.zeros_like(score), score], axis=1)
    ahead, back = local.copy(), np.zeros_like(local)
    steps = [first[: np.searchsorted(-sizes, -t, "left")] + t for t in range(1, int(sizes.max(initial=0)))]
    for at in steps:
        ahead[at] += np.logaddexp.reduce(ahead[at - 1][:, :, None] + link, axis=1)
        ahead[at] -= ahead[at].max(axis=1, keepdims=True)
    for at in reversed(steps):
        back[at - 1] = np.logaddexp.reduce(link + (local[at] + back[at])[:, None, :], axis=2)
        back[at - 1] -= back[at - 1].max(axis=1, keepdims=True)
    both = ahead + back
    good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -50, 50)))
    pairs = np.zeros((len(score), 2, 2))
    if steps:
        at = np.concatenate(steps)
        joint = ahead[at - 1][:, :, None] + link + (local[at] + back[at])[:, None, :]
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        pairs[at] = joint / joint.sum(axis=(1, 2), keepdims=True)
    return good, pairs


def pooled(good: np.ndarray, owner: np.ndarray, length: np.ndarray, documents: int) -> np.ndarray:
    """Mean of the lines' probabilities, weighted by their length."""
    weight = np.maximum(length, 1)
    return np.bincount(owner, good * weight, documents) / np.maximum(np.bincount(owner, weight, documents), 1)


def fit(texts: pa.Array, label: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature weights, label links and the final calibration, from texts whose lines all take their label.

    Both labels weigh the same.  Without texts of both labels, every
    document gets the same score.
    """
    found = [(rows.start, *line_features(data, ends)) for rows, data, ends in chunks(texts)]
    width = 3 * (4 + len(_CLASSES))
    weights, link, scale = np.zeros(width), np.zeros((2, 2)), np.array([0.0, 0.0])
    if len(np.unique(label)) < 2:
        return weights, link, scale + [0.0, 2.0 * label[:1].sum() - 1 if len(label) else 0.0]
    owner = np.concatenate([start + o for start, o, _, _ in found])
    length, features = (np.concatenate([x[i] for x in found]) for i in (2, 3))
    truth = label[owner].astype(int)
    share = 0.5 / np.bincount(label.astype(int), minlength=2)[label.astype(int)] / np.bincount(owner, minlength=len(label))
    weight = share[owner]
    inner = np.append(False, owner[1:] == owner[:-1])
    same = np.zeros((len(owner), 2, 2))
    same[np.flatnonzero(inner), truth[inner], truth[inner]] = 1
    parameters = np.zeros(width + 4)
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        weights, link = parameters[:width], parameters[width:].reshape(2, 2)
        good, pairs = marginals(features @ weights, owner, link)
        slope = np.append(features.T @ ((truth - good) * weight), ((same - pairs) * weight[:, None, None]).sum(axis=0))
        slope -= DECAY * parameters
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        parameters = parameters + RATE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights, link = parameters[:width], parameters[width:].reshape(2, 2)
    quality = pooled(marginals(features @ weights, owner, link)[0], owner, length, len(label))
    for _ in range(2000):  # logistic calibration of the pooled value
        error = (label - 1 / (1 + np.exp(-(scale[0] * quality + scale[1])))) * 0.5 / np.bincount(label.astype(int))[label.astype(int)]
        scale = scale + 5 * np.array([error @ quality, error.sum()])
    return weights, link, scale


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A model for ``docs(doc_id, text)`` from at most ``SAMPLE_DOCUMENTS`` rows of ``labels(doc_id, quality)``."""
    chosen = labels.where("quality in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    chosen = chosen.select("doc_id", "quality")
    texts = docs.select("doc_id", spread_sample(F.coalesce("text", F.lit("")), SAMPLE_CHARS).alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text", "quality").toArrow().combine_chunks()
    if not len(sample):
        return fit(pa.array([], pa.string()), np.zeros(0))
    return fit(sample["text"].chunk(0), sample["quality"].to_numpy().astype(float))


def rate(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text)``; a NULL text is one empty line."""
    weights, link, scale = model

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in chunks(batch["text"]):
                owner, length, features = line_features(data, ends)
                good, _ = marginals(features @ weights, owner, link)
                quality = pooled(good, owner, length, len(ends) - 1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"][rows], "score": 1 / (1 + np.exp(-(scale[0] * quality + scale[1]))),
                })

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a third of them, by a checksum of the id, is held out of learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out))
    return rate(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

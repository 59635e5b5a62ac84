"""Language identification by a bidirectional recurrent network that reads running text byte by byte.

The network labels every letter with a distribution over languages, given the
text on either side.  A document's distribution is the mean over its letters.
Texts are read in windows that cover them whole; each window starts and ends a
few bytes outside the part that it labels, so that no label lacks its context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diffract.llm.text import LOWER, chunks, spread_sample

HIDDEN = 12
#: Bytes that a window labels, and bytes that it reads on either side of them.
LABELLED, AROUND = 256, 16
#: Windows read side by side; their states stay in a core's cache.
WINDOWS = 768
#: Training texts per language, and characters used of each, from all its parts.
SAMPLE_TEXTS, SAMPLE_CHARS = 256, 4000
STEPS, BATCH, TRAINING_BYTES, RATE = 300, 192, 48, 0.02
#: Stands for a byte beyond a text's end; it leaves a state as it is.
PADDING = 256
#: Bytes that belong to letters, as far as a single byte can tell.
LETTER = np.zeros(257, bool)
LETTER[0x61:0x7B] = LETTER[0x80:PADDING] = True


def read_windows(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Bytes ``start`` to ``end`` of each window, one column per window, in lower case and padded at the end."""
    place = start + np.arange(int((end - start).max(initial=1)))[:, None]
    return np.where(place < end, LOWER[data[np.minimum(place, len(data) - 1)]].astype(np.intp), PADDING)


class Reader:
    """Two gated recurrent layers, one for each direction, and a softmax at every byte.

    A gate is ``(1 + tanh(x)) / 2``.  Arrays hold one column per window.
    """

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @staticmethod
    def fresh(languages: int, seed: int = 7) -> Reader:
        draw, h = np.random.default_rng(seed), HIDDEN
        weights = {"bias": np.zeros((languages, 1))}
        for way in "fb":
            table = draw.normal(0, 0.3, (PADDING + 1, 3 * h))
            table[PADDING, :h] = -1000
            weights |= {f"bytes_{way}": table, f"gates_{way}": draw.normal(0, 0.2, (2 * h, h))}
            weights |= {f"new_{way}": draw.normal(0, 0.3, (h, h)), f"out_{way}": draw.normal(0, 0.3, (languages, h))}
        return Reader({k: v.astype(np.float32) for k, v in weights.items()})

    def _run(self, windows: np.ndarray, way: str, logits: np.ndarray, kept: list | None) -> None:
        """Add one direction's share to the logits of every byte; ``kept`` takes what learning needs."""
        table, gates_in, new_in, out = (self.weights[f"{name}_{way}"] for name in ("bytes", "gates", "new", "out"))
        state = np.zeros((HIDDEN, windows.shape[1]), table.dtype)
        for t in range(len(windows)) if way == "f" else range(len(windows) - 1, -1, -1):
            seen = np.ascontiguousarray(table[windows[t]].T)
            gates = gates_in @ state
            gates += seen[: 2 * HIDDEN]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            new = new_in @ (gates[HIDDEN:] * state)
            new += seen[2 * HIDDEN :]
            np.tanh(new, out=new)
            before, state = state, state + gates[:HIDDEN] * (new - state)
            logits[t] += out @ state
            if kept is not None:
                kept.append((t, before, gates, new, state))

    def labels(self, windows: np.ndarray, kept: dict[str, list] | None = None) -> np.ndarray:
        """Probabilities of the languages at every byte: byte, language, window."""
        bias = self.weights["bias"]
        logits = np.broadcast_to(bias[:, :1], (len(windows), len(bias), windows.shape[1])).copy()
        for way in "fb":
            self._run(windows, way, logits, None if kept is None else kept.setdefault(way, []))
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def slopes(self, windows: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all letters, by backpropagation through time."""
        kept: dict[str, list] = {}
        error = self.labels(windows, kept)
        error[:, label, np.arange(len(label))] -= 1
        letters = LETTER[windows]
        error *= (letters / max(letters.sum(), 1)).astype(error.dtype)[:, None]
        slopes, h = {"bias": error.sum(axis=(0, 2))[:, None]}, HIDDEN
        for way, steps in kept.items():
            gates_in, new_in, out = (self.weights[f"{name}_{way}"] for name in ("gates", "new", "out"))
            d_gates_in, d_new_in, d_out = np.zeros_like(gates_in), np.zeros_like(new_in), np.zeros_like(out)
            d_seen = np.zeros((len(windows), 3 * h, windows.shape[1]), out.dtype)
            d_state = np.zeros((h, windows.shape[1]), out.dtype)
            for t, before, gates, new, state in reversed(steps):
                update, reset = gates[:h], gates[h:]
                d_out += error[t] @ state.T
                d_state = d_state + out.T @ error[t]
                d_new = d_state * update * (1 - new**2)
                d_mixed = new_in.T @ d_new
                d_gates = np.concatenate([d_state * (new - before), d_mixed * before]) * 2 * gates * (1 - gates)
                d_new_in += d_new @ (reset * before).T
                d_gates_in += d_gates @ before.T
                d_seen[t] = np.concatenate([d_gates, d_new])
                d_state = d_state * (1 - update) + d_mixed * reset + gates_in.T @ d_gates
            flat = windows.reshape(-1)
            d_bytes = [np.bincount(flat, column.reshape(-1), PADDING + 1) for column in d_seen.transpose(1, 0, 2)]
            slopes |= {f"bytes_{way}": np.stack(d_bytes, axis=1), f"gates_{way}": d_gates_in, f"new_{way}": d_new_in, f"out_{way}": d_out}
        return slopes

    def fit(self, texts: list[list[bytes]]) -> None:
        """Adam steps on windows from anywhere in the texts of each language; all languages weigh the same."""
        draw = np.random.default_rng(11)
        data = np.frombuffer(b"".join(text for some in texts for text in some), np.uint8)
        ends = np.cumsum([len(text) for some in texts for text in some])
        begins = np.concatenate([[0], ends[:-1]])
        number = np.array(list(map(len, texts)))
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, STEPS + 1):
            label = draw.integers(0, len(texts), BATCH)
            text = np.cumsum(number)[label] - 1 - draw.integers(0, number[label])
            start = draw.integers(begins[text], np.maximum(ends[text] - TRAINING_BYTES, begins[text]) + 1)
            windows = read_windows(data, start, np.minimum(start + TRAINING_BYTES, ends[text]))
            for k, slope in self.slopes(windows, label).items():
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                rate = RATE * (1 - step / (STEPS + 1)) / (1 - 0.9**step)
                self.weights[k] -= (rate * first[k] / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)

    def pooled(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities of the languages over the letters of each text; 0 for a text without."""
        parts = -(-np.diff(offsets) // LABELLED)
        owner = np.repeat(np.arange(len(parts)), parts)
        low = offsets[owner] + LABELLED * (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts))
        high = np.minimum(low + LABELLED, offsets[owner + 1])
        start, end = np.maximum(low - AROUND, offsets[owner]), np.minimum(high + AROUND, offsets[owner + 1])
        sums = np.zeros((len(parts), len(self.weights["bias"]) + 1))
        # Windows of like length are read together, so that little padding is.
        order = np.argsort(end - start, kind="stable")
        for at in range(0, len(order), WINDOWS):
            some = order[at : at + WINDOWS]
            windows = read_windows(data, start[some], end[some])
            place = start[some] + np.arange(len(windows))[:, None]
            counted = (LETTER[windows] & (place >= low[some]) & (place < high[some])).astype(np.float32)
            chance = np.einsum("tkn,tn->nk", self.labels(windows), counted)
            np.add.at(sums, owner[some], np.concatenate([chance, counted.sum(axis=0)[:, None]], axis=1))
        return sums[:, :-1] / np.maximum(sums[:, -1:], 1)


def train(docs: DataFrame) -> tuple[list[str], Reader]:
    """Languages and a network learned from ``docs(doc_id, text, lang)``.

    At most ``SAMPLE_TEXTS`` texts of each language are used, the first by a
    hash of their ids, so every language is represented.
    """
    docs = docs.where(r"text rlike '\\p{L}' and lang is not null")
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_TEXTS))
    chosen = docs.groupBy("lang", bucket.alias("bucket")).agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    sample = docs.select("doc_id", "lang", spread_sample(F.col("text"), SAMPLE_CHARS).alias("text")).join(chosen, "doc_id", "left_semi")
    texts: dict[str, list[bytes]] = {}
    for row in sample.orderBy("doc_id").toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"].encode())
    languages = sorted(texts)
    reader = Reader.fresh(len(languages))
    if len(languages) > 1:
        reader.fit([texts[name] for name in languages])
    return languages, reader


def identify(docs: DataFrame, languages: list[str], reader: Reader) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs(doc_id, text)``.

    ``score`` is the mean probability of the language over the text's letters.
    A NULL text, one without letters, or a model without languages gives
    ``und`` and 0.
    """
    if not languages:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    state = docs.sparkSession.sparkContext.broadcast(reader.weights)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, names = Reader(state.value), np.array([*languages, "und"], object)
        for batch in batches:
            for rows, data, offsets in chunks(batch["text"]):
                part = batch.slice(rows.start, rows.stop - rows.start)
                mean = reader.pooled(data, offsets)
                sure = part["letters"].to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"],
                    "lang_pred": pa.array(names[np.where(sure, mean.argmax(axis=1), -1)], pa.string()),
                    "score": np.where(sure, np.clip(mean.max(axis=1), 0, 1), 0.0),
                })

    letters = F.expr(r"coalesce(text rlike '\\p{L}', false)").alias("letters")
    return docs.select("doc_id", "text", letters).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; every fifth, by a checksum of its id, is held out of learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify(docs, *train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

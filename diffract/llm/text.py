"""Splitting and hashing the words of many texts at once, on the raw bytes of Arrow string columns.

Words are maximal runs of bytes other than space and ``\\t \\n \\v \\f \\r``;
``A``-``Z`` count as lower case.  A 64-bit hash stands for a word or a run of
words, so two different ones meet with a probability of about 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text handled at a time; working memory is about 60 times this.
CHUNK_BYTES = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = {"forward": np.ones(1, np.uint64), "back": np.ones(1, np.uint64)}


def _power_table(kind: str, n: int) -> np.ndarray:
    """Powers 0..n-1 of the hash base, or of its inverse, modulo 2**64."""
    if len(_powers[kind]) < n:
        base = _BASE if kind == "forward" else pow(_BASE, -1, 1 << 64)
        table = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[kind] = np.multiply.accumulate(table)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the row boundaries in them; NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, bytes and boundaries of parts of at most ``size`` bytes and 4096 rows; a longer row is alone."""
    data, offsets = string_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(max(row + 1, end), row + 4096, rows)
        yield slice(row, end), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Words:
    """Positions, owners and hashes of the words of consecutive texts.

    ``gaps`` tells for each byte value whether it separates words; with
    ``fold`` false, capitals are kept apart.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE, fold: bool = True):
        self.rows = len(offsets) - 1
        self.data = LOWER[data] if fold else data
        gap = np.ones(len(data) + 2, bool)
        gap[1:-1] = gaps[data]
        first = ~gap[1:-1] & gap[:-2]
        last = ~gap[1:-1] & gap[2:]
        edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        first[edges] = ~gap[1:-1][edges]
        last[edges - 1] = ~gap[1:-1][edges - 1]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.row = np.searchsorted(offsets, self.start, "right") - 1
        self.per_row = np.bincount(self.row, minlength=self.rows)

    def hashes(self) -> np.ndarray:
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power_table("forward", n), out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * _power_table("back", n + 1)[self.start])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and hash of every run of ``size`` words; a shorter text is one run of all its words."""
        h = self.hashes()
        run = np.zeros(max(0, len(h) - size + 1), np.uint64)
        for i in range(size):
            run = run * _STEP + h[i : i + len(run)]
        whole = self.row[: len(run)] == self.row[size - 1 :] if len(run) else np.zeros(0, bool)
        rows, values = self.row[: len(run)][whole], mix(run[whole])
        short = np.flatnonzero((self.per_row > 0) & (self.per_row < size))
        if len(short):
            starts = np.cumsum(self.per_row) - self.per_row
            few = np.zeros(len(short), np.uint64)
            for i in range(size - 1):
                there = self.per_row[short] > i
                few[there] = few[there] * _STEP + h[starts[short[there]] + i]
            few = mix(few + self.per_row[short].astype(np.uint64))
            rows, values = np.concatenate([rows, short]), np.concatenate([values, few])
        return rows, values


def distinct(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs sorted by row, then value, each once; rows are below 65536."""
    order = np.argsort(values, kind="stable")
    order = order[np.argsort(rows[order].astype(np.uint16), kind="stable")]
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return rows[new], values[new]


def set_identity(first: np.ndarray, n: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Two 64-bit sums per set that equal sets share; set ``i`` is ``n[i]`` distinct values from ``first[i]`` on."""
    ids = np.zeros((2, len(n)), np.int64)
    for i, salt in enumerate((0x1234567, 0x7654321)):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(salt)), dtype=np.uint64)])
        ids[i] = (sums[first + n] - sums[first]).view(np.int64)
    return ids


def parity_sketch(rows: np.ndarray, values: np.ndarray, texts: int, bits: int) -> np.ndarray:
    """Per text, whether an odd number of its distinct values falls in each of ``bits`` classes, as 64-bit numbers.

    Two sketches differ in at most as many bits as the sets do in values.
    """
    sketch = np.zeros((texts, bits // 64), np.int64)
    for at in range(0, texts, 256):
        some = slice(*np.searchsorted(rows, (at, at + 256)))
        place = (rows[some] - at) * bits + (values[some] % np.uint64(bits)).astype(np.int64)
        odd = (np.bincount(place, minlength=256 * bits) & 1).astype(np.uint8)
        sketch[at : at + 256] = np.packbits(odd.reshape(256, -1), axis=1).view(np.int64)[: texts - at]
    return sketch


def list_column(values: np.ndarray) -> pa.ListArray:
    """A two-dimensional array as an Arrow column of equally long lists."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(values).reshape(-1)))


def slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The strings at the given places of UTF-8 bytes."""
    ends = np.concatenate([[0], np.cumsum(end - start)])
    at = np.repeat(start - ends[:-1], end - start) + np.arange(ends[-1])
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[at])).cast(pa.string())


def spread_sample(text: Column, chars: int, parts: int = 8) -> Column:
    """A text of at most ``chars`` characters whole, else ``parts`` stretches from its start to its end, a line each."""
    part = chars // parts
    step = (F.length(text) - part) / (parts - 1)
    stretches = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.substring(text, F.floor(i * step).cast("int") + 1, F.lit(part)))
    return F.when(F.length(text) <= chars, text).otherwise(F.array_join(stretches, "\n"))

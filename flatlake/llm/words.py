"""Words, lines and rolling hashes of whole texts, in NumPy.

A batch of texts becomes one byte array. Words are runs of bytes other than the
ASCII white space characters, so that no text is copied word by word. Hashes are
64-bit polynomial hashes taken as differences of prefix sums, which gives the
hash of any span in constant time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Texts are handled together up to this many bytes; a longer text comes alone.
CHUNK_BYTES = 1 << 20
# The same for steps that keep many hashes of every word.
PIECE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

# What separates words: ASCII white space, or any ASCII character but letters and digits.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

# A fixed pseudo-random odd value for every byte.
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums of hashes do not cancel out."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the hash base and of its inverse, as many as were asked for; they do not travel with tasks."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __reduce__(self):
        return Powers, ()

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers 0 to ``n`` at least."""
        if n >= len(self.up):
            table = np.ones((2, 1 << max(16, int(n).bit_length())), np.uint64)
            table[0, 1:], table[1, 1:] = _BASE, _INVERSE
            self.up, self.down = np.multiply.accumulate(table, axis=1)
        return self.up, self.down


_POWERS = Powers()


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of bounds; equal spans get equal hashes."""
    up, down = _POWERS.upto(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


class Batch:
    """The words of several texts, cut at ``separators``; a null text has none."""

    def __init__(self, texts: list[str | None], separators: np.ndarray = SPACE):
        coded = [(t or "").encode() for t in texts]
        self.bytes = np.frombuffer(b"\n".join([*coded, b""]), np.uint8)
        self.offsets = np.zeros(len(coded) + 1, np.int64)
        np.cumsum([len(x) + 1 for x in coded], out=self.offsets[1:])
        inside = np.zeros(len(self.bytes) + 1, bool)
        np.logical_not(separators[self.bytes], out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        # first[i]:first[i + 1] are the words of text i.
        self.first = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self)), self.counts)

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        """A hash of each word; ``lower`` takes A-Z as a-z."""
        return span_hashes(self.byte_values(lower), self.start, self.end)

    def byte_values(self, lower: bool = False) -> np.ndarray:
        """The value that each byte has in hashes."""
        values = BYTE_VALUES
        if lower:
            values = values.copy()
            values[65:91] = values[97:123]
        return values[self.bytes]

    def window_starts(self, size: int) -> np.ndarray:
        """First words of all windows of ``size`` words that lie in one text."""
        ok = np.ones(len(self.start), bool)
        for back in range(1, size):
            at = self.first[1:] - back
            ok[at[at >= self.first[:-1]]] = False
        return np.flatnonzero(ok)

    def per_text(self, byte_flags: np.ndarray) -> np.ndarray:
        """Number of flagged bytes of each text."""
        return np.add.reduceat(byte_flags, self.offsets[:-1], dtype=np.int64) if len(self) else np.zeros(0, np.int64)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of each line that holds a word."""
        end = np.flatnonzero(self.bytes == 10)
        start = np.concatenate([[0], end[:-1] + 1]).astype(np.int64)
        filled = np.searchsorted(self.start, end) > np.searchsorted(self.start, start)
        start, end = start[filled], end[filled]
        return start, end, np.searchsorted(self.offsets, start, "right") - 1


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur elsewhere too, and does it occur earlier?"""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared = later.copy()
    shared[order[:-1]] |= same
    return shared, later


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each piece stay near ``limit`` bytes."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        done = sizes[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(sizes, done + limit, "right")))
        yield batch.slice(at, upto - at)
        at = upto


def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches as Python values, copied one at a time."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield tuple(column[row].as_py() for column in batch.columns)


def map_texts(docs: DataFrame, schema: str, function: Callable[[pa.RecordBatch], dict], limit: int = CHUNK_BYTES) -> DataFrame:
    """Apply ``function`` to pieces of ``docs`` of about ``limit`` bytes; it returns the columns of ``schema``."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, limit=limit):
                yield pa.RecordBatch.from_pydict(function(part))

    return docs.mapInArrow(run, schema)

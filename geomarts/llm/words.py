"""Vectorised splitting and hashing of words, shared by the text operators.

A text is handled as one NumPy array of UTF-8 bytes. Prefix sums of a polynomial
hash give the hash of any span in constant time, so words, word beginnings and
word shingles of a whole text cost a few array passes and no Python loop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Everything in ASCII but letters and digits; bytes of other characters belong to words.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, dtype=np.uint64)
        self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_powers = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class SpanHasher:
    """Hashes of any spans of one array of small integers (bytes or code points)."""

    def __init__(self, units: np.ndarray) -> None:
        up, self._down = _powers.reach(len(units) + 1)
        self._sums = np.zeros(len(units) + 1, dtype=np.uint64)
        np.cumsum((units.astype(np.uint64) + np.uint64(1)) * up[: len(units)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def word_spans(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the maximal runs of bytes that are no separators."""
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = separators[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, separators: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """One 64-bit hash for each word of a text, in order."""
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_spans(data, separators)
    return SpanHasher(data)(starts, ends)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every window of ``size`` words; a shorter text with words is one window."""
    size = min(size, len(words))
    if size == 0:
        return words
    n = len(words) - size + 1
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i : i + n]
    return mix(total)


def map_rows(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply a generator over plain row tuples to each partition, in Arrow batches.

    Batches are bounded in bytes by Spark and results are handed back in batches of
    at most 4,096 rows, so memory does not depend on the size of a partition.
    """
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tuples() -> Iterator[tuple]:
            for batch in batches:
                columns = batch.columns
                for i in range(batch.num_rows):
                    yield tuple(c[i].as_py() for c in columns)

        def packed(pending: list[tuple]) -> pa.RecordBatch:
            values = zip(*pending)
            return pa.RecordBatch.from_arrays([pa.array(v, type=f.type) for v, f in zip(values, target)], schema=target)

        pending: list[tuple] = []
        for row in rows(tuples()):
            pending.append(row)
            if len(pending) == 4096:
                yield packed(pending)
                pending = []
        if pending:
            yield packed(pending)

    return df.mapInArrow(run, schema)


def map_arrays(df: DataFrame, arrays: Callable[[Iterator[tuple]], Iterator[list[np.ndarray]]], schema: str) -> DataFrame:
    """Like ``map_rows`` for functions that turn one row into many: each result is a list of equally long columns."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(pending: list[list[np.ndarray]]) -> pa.RecordBatch:
            columns = [pa.array(np.concatenate(c), type=f.type) for c, f in zip(zip(*pending), target)]
            return pa.RecordBatch.from_arrays(columns, schema=target)

        pending: list[list[np.ndarray]] = []
        size = 0
        for result in arrays(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            pending.append(result)
            size += len(result[0])
            if size >= 65_536:
                yield packed(pending)
                pending, size = [], 0
        if pending:
            yield packed(pending)

    return df.mapInArrow(run, schema)


def append_columns(df: DataFrame, start: Callable[[], Callable[[int], list]], schema: str) -> DataFrame:
    """Add computed columns to the rows of each partition, in their stored order.

    ``start`` runs once in each task; what it returns is called with the number of rows
    of every batch and gives one array for each new column.
    """
    new = StructType.fromDDL(schema)
    types = [f.type for f in to_arrow_schema(new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = start()
        for batch in batches:
            added = [pa.array(v, type=t) for v, t in zip(columns(batch.num_rows), types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *new.names])

    return df.mapInArrow(run, StructType([*df.schema.fields, *new.fields]))


def utf8(column: str = "text"):
    """The UTF-8 bytes of a text column; null counts as an empty text."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


class HashTable:
    """Position of 64-bit hashes in a fixed sorted list; most absent ones cost one bit test."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._hashes = hashes
        self._maybe = np.zeros(1 << 16, dtype=bool)
        self._maybe[hashes >> np.uint64(48)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each hash in the list, or -1."""
        result = np.full(len(hashes), -1, dtype=np.int64)
        likely = np.flatnonzero(self._maybe[hashes >> np.uint64(48)])
        if len(likely):
            at = np.minimum(np.searchsorted(self._hashes, hashes[likely]), len(self._hashes) - 1)
            result[likely] = np.where(self._hashes[at] == hashes[likely], at, -1)
        return result

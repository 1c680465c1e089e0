"""Word hashes of whole Arrow text columns, computed with numpy.

A batch of texts is one run of bytes.  Words are found by a table of word bytes, and
hashed all at once: a running sum of byte value times power of an odd base gives the
hash of every word as a difference of two sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def between_spaces() -> np.ndarray:
    """Word bytes when ASCII white space separates words."""
    table = np.ones(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def letters_and_digits() -> np.ndarray:
    """Word bytes when only ASCII letters, ASCII digits and non-ASCII characters form words."""
    table = np.zeros(256, bool)
    table[0x30:0x3A] = table[0x41:0x5B] = table[0x61:0x7B] = table[0x80:] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``most`` bytes of text, one row at least."""
    for batch in batches:
        ends = _bounds(batch.column(text))
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[row] + most, side="right")) - 1
            stop = min(max(stop, row + 1), batch.num_rows)
            yield batch.slice(row, stop - row)
            row = stop


def _bounds(column: pa.Array) -> np.ndarray:
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], width)[column.offset: column.offset + len(column) + 1].astype(np.int64)


class Words:
    """Hashes of all words of a text column: ``hash``, and per row ``count`` and ``first``."""

    def __init__(self, column: pa.Array, word_bytes: np.ndarray, lower: bool = False):
        rows = len(column)
        bounds = _bounds(column) if rows else np.zeros(1, np.int64)
        raw = column.buffers()[2] if rows else None
        data = np.frombuffer(raw, np.uint8)[bounds[0]: bounds[-1]] if raw is not None else np.zeros(0, np.uint8)
        bounds = bounds - bounds[0]
        inside = word_bytes[data]
        opens, closes = inside.copy(), inside.copy()
        if len(data):
            opens[1:] &= ~inside[:-1]
            closes[:-1] &= ~inside[1:]
            full = bounds[:-1] < bounds[1:]
            opens[bounds[:-1][full]] |= inside[bounds[:-1][full]]
            closes[bounds[1:][full] - 1] |= inside[bounds[1:][full] - 1]
        begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        if lower:
            values[0x41:0x5B] = values[0x61:0x7B]
        power, inverse = _powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * power[:-1][: len(data)], out=sums[1:])
        self.hash = mix((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))
        self.first = np.searchsorted(begin, bounds[:-1])
        self.count = np.diff(np.append(self.first, len(begin)))
        self.row = np.repeat(np.arange(rows), self.count)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``length`` words inside one row, and the index of its first word."""
        n = len(self.hash) - length + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = np.zeros(n, np.uint64)
        for k in range(length):
            total = total * np.uint64(_BASE) + self.hash[k: k + n]
        at = np.flatnonzero(self.row[:n] == self.row[length - 1:])
        return mix(total[at]), at


_TABLES: dict[str, np.ndarray] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the base and of its inverse, kept between calls."""
    if len(_TABLES.get("power", ())) < size:
        for name, base in (("power", _BASE), ("inverse", _INVERSE)):
            steps = np.full(max(size, 5 << 16), base, np.uint64)
            steps[0] = 1
            _TABLES[name] = np.cumprod(steps)
    return _TABLES["power"][:size], _TABLES["inverse"][:size]

"""Words of whole texts as numpy arrays, read straight from Arrow string buffers.

A word is a run of characters other than space, tab and the ASCII line breaks.
Each word becomes a 64-bit hash and its place in the text, so that counting,
comparing and windowing run on arrays. Long texts are hashed in pieces cut
between words; only the word arrays grow with a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
#: Texts handled together: enough to amortise numpy calls, small enough for a worker's memory.
GROUP_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        n = max(size, PIECE_BYTES + 1)
        table = np.full(n, base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= 4 * PIECE_BYTES:
            _powers[base] = table
    return table


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[start:end] for ordered, non-overlapping segments."""
    out = np.empty(len(starts), dtype=np.uint64)
    inverse = pow(_BASE, -1, 1 << 64)
    first = 0
    while first < len(starts):
        origin = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, origin + PIECE_BYTES, side="right")))
        lo, hi = starts[first:last] - origin, ends[first:last] - origin
        size = int(hi[-1])
        sums = np.empty(size + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(_BYTE_CODES[data[origin : origin + size]] * _power_table(_BASE, size)[:size], out=sums[1:])
        out[first:last] = (sums[hi] - sums[lo]) * _power_table(inverse, size + 1)[lo]
        first = last
    return mix(out + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of some texts: hashes, byte places, and the first word of each text."""

    data: np.ndarray
    text_starts: np.ndarray  # byte place of each text, and the end of the last
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray  # number of the first word of each text, and the number of all words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's place in them; null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, lower: bool = True) -> Words:
    data, text_starts = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(SPACE[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = text_starts[(text_starts > 0) & (text_starts < len(data))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(
        data, text_starts, segment_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, text_starts)
    )


def window_hashes(found: Words, at: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n-word windows that start at the words numbered ``at``."""
    rolled = np.zeros(len(at), dtype=np.uint64)
    for k in range(n):
        rolled *= np.uint64(_BASE)
        rolled += found.hashes[at + k]
    return mix(rolled)


def windows(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-word windows that lie inside one text, and the number of each one's first word."""
    at = np.arange(len(found.hashes))
    at = at[at + n <= np.repeat(found.firsts[1:], found.counts)]
    return window_hashes(found, at, n), at


def groups(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        places = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy().astype(np.int64)))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(places, places[first] + size, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def text_groups(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same texts in pieces of about GROUP_BYTES."""
    for batch in groups(pa.record_batch({"text": column}) for column in columns):
        yield batch.column("text")

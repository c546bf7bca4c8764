"""Words, lines and hashes of many texts at once, on their UTF-8 bytes.

Tasks get texts as Arrow columns. These helpers view such a column as one
byte array with the start of each text, so that NumPy works on millions of
characters per call. A word is a run of bytes other than space and the control
characters 9 to 13. No word, line or window crosses from one text to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20  # texts are handled in groups of about this size, a longer text alone

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its texts; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, starts, data = column.buffers()
    if len(column) == 0 or starts is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Groups of whole texts: first row, end row, bytes and offsets."""
    data, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        end = min(rows, max(end, row + 1))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def starts_of(offsets: np.ndarray, size: int) -> np.ndarray:
    """First byte of each text that has one."""
    return offsets[:-1][offsets[:-1] < size]


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run without ``gaps``, and for each text the number of its first one (one more entry at the end)."""
    solid = ~gaps[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    cut = starts_of(offsets, len(data))
    begins[cut] = solid[cut]
    stops = solid.copy()
    stops[:-1] &= ~solid[1:]
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    stops[last] = solid[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each line, without its line feed, and for each text the number of its first line.

    A text has one line more than line feeds, so an empty one has an empty line.
    """
    breaks = np.flatnonzero(data == 10)
    text = np.searchsorted(offsets, breaks, "right") - 1
    before = np.arange(len(breaks)) + text  # lines that end before or at each line feed, less one
    first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    starts, ends = np.zeros(first[-1], np.int64), np.zeros(first[-1], np.int64)
    starts[first[:-1]], ends[first[1:] - 1] = offsets[:-1], offsets[1:]
    starts[before + 1], ends[before] = breaks + 1, breaks
    return starts, ends, first


def stripped(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans without white space at either end; one of white space only becomes empty."""
    solid = np.append(np.flatnonzero(~WHITE[data]), len(data))
    low, high = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    return np.where(low < high, solid[low], starts), np.where(low < high, solid[high - 1] + 1, starts)


def byte_codes(fold_case: bool) -> np.ndarray:
    """A random 64-bit code for each byte; A to Z share those of a to z if case is folded."""
    codes = np.random.default_rng(20210).integers(1, 1 << 63, 256, np.uint64)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class SpanHasher:
    """Hashes of byte spans, each from two lookups in a running sum."""

    def __init__(self, fold_case: bool = False):
        self.codes = byte_codes(fold_case)
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, size: int) -> None:
        if len(self.up) <= size:
            factors = np.full(max(size, CHUNK_BYTES) + 1, _BASE, np.uint64)
            factors[0] = 1
            self.up = np.cumprod(factors)
            factors[1:] = _INVERSE
            self.down = np.cumprod(factors)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.runs(self.codes[data], starts, ends)

    def runs(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of runs of 64-bit values, such as the hashes of words."""
        self._powers(len(values))
        running = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=running[1:])
        return scramble((running[ends] - running[starts]) * self.down[starts])


def window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words within one text, and the number of its first word."""
    total = len(words) - size + 1
    if total <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.zeros(total, np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(_BASE) + words[k : k + total]
    inside = np.ones(total, bool)
    for k in range(1, size):  # a run that starts up to size - 1 words before a text's first word crosses into it
        at = first[1:-1] - k
        inside[at[(at >= 0) & (at < total)]] = False
    at = np.flatnonzero(inside)
    return scramble(hashes[at]), at


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each text's values; ``offsets`` bound them."""
    running = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=running[1:])
    return running[offsets[1:]] - running[offsets[:-1]]

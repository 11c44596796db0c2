"""Words of UTF-8 text columns as numpy arrays.

A word is a maximal run of bytes other than the six ASCII white-space characters (space, tab to
carriage return).  All functions work on the Arrow buffers directly, so a task handles millions of
words without making a Python object for each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
SEGMENT_BYTES = 1 << 20
RADIX = np.uint64(0x9E3779B97F4A7C15)
RADIX_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


# All of ASCII but letters and digits, for words without their punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit integers over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * RADIX)


def text_blocks(batches: Iterable[pa.RecordBatch], text: str = "text",
                max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about ``max_bytes`` of text, so that memory stays bounded
    whatever the row lengths; a longer text is a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(first, last - first)
            first = last


@dataclass
class Words:
    """Words of a block of texts: byte bounds, 64-bit hashes, and the range of each text's words."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text in them; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, lower: bool = False, gaps: np.ndarray = SPACE) -> Words:
    """Find and hash the words of every text; ``lower`` folds A-Z to a-z first.  ``gaps`` tells for
    each byte value whether it separates words."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    starts, ends = word_spans(data, offsets, gaps)
    return Words(data, offsets, starts, ends, hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the texts begins and ends; no word goes from one text into the next."""
    inside = ~gaps[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] |= inside[edges]
    closes[edges - 1] |= inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(closes) + 1


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _radix_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, radix in enumerate((RADIX, RADIX_INVERSE)):
            table = np.full(max(n, SEGMENT_BYTES + 4096), radix)
            table[0] = 1
            _powers[k] = np.cumprod(table)
    return _powers[0], _powers[1]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans in rising order that do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SEGMENT_BYTES, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        powers, inverse = _radix_powers(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(BYTE_CODES[data[low:high]] * powers[:high - low], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64)
        i = j
    return mix(out)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive words (one per start), by doubling the window length.

    The caller leaves out windows that cross from one text into the next."""
    if len(hashes) < width:
        return np.empty(0, np.uint64)
    out, have, power, part = None, 0, 1, hashes
    while power <= width:
        if width & power:
            if out is None:
                out = part
            else:
                shift = np.uint64(pow(int(RADIX), have, 1 << 64))
                n = len(part) - have
                out = out[:n] + part[have:] * shift
            have += power
        power *= 2
        if power <= width:
            half = power // 2
            part = part[:-half] + part[half:] * np.uint64(pow(int(RADIX), half, 1 << 64))
    return mix(out[:len(hashes) - width + 1])


def row_windows(bounds: np.ndarray, width: int) -> np.ndarray:
    """Mask over the words: true where a window of ``width`` words starts that stays in its text."""
    n = int(bounds[-1]) if len(bounds) else 0
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n)
    return left >= width

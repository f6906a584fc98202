"""Words of whole texts as arrays: byte ranges and 64-bit hashes, straight from Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: A word is a run of anything but space, tab, newline, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 1 << 18
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_powers = np.ones((2, 1), np.uint64)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows holding about ``SLICE_BYTES`` each.

    Yields first row, end row, the UTF-8 bytes of those rows and each row's offsets in
    them. A text longer than that is a run of its own. Null texts are empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words of each row."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_BLANK[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True  # a word never runs on into the next text
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z; other letters stay as they are."""
    return _LOWER[data]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over all positions."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, from running sums of a polynomial in the bytes."""
    global _powers
    if len(data) > _powers.shape[1]:
        both = np.full((2, max(len(data), SLICE_BYTES)), np.uint64(_BASE))
        both[1] = np.uint64(pow(_BASE, -1, 2**64))
        both[:, 0] = 1
        _powers = np.cumprod(both, axis=1, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[0, :len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[1, starts])

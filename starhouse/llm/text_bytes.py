"""Words of many UTF-8 texts as numpy arrays, without a Python object per word.

The functions take the bytes of an Arrow string column as one array. White space and the
letters A-Z are single bytes in UTF-8, so words can be cut and lower-cased on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, which bounds a task's memory. A
#: longer text makes a slice of its own.
SLICE_BYTES = 4 << 20

#: A slice has at most this many texts, so that the number of a text fits into 16 bits.
SLICE_ROWS = 1 << 16

#: Bytes of a word: all but the space and the control characters 9 to 13.
WORD_BYTES = np.ones(256, dtype=bool)
WORD_BYTES[[9, 10, 11, 12, 13, 32]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: A power is the product of two from short tables, one of the place in its block and one of the block.
_BLOCK = 1 << 12


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base & (1 << 64) - 1, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_IN_BLOCK = [_powers(base, _BLOCK) for base in (_BASE, _INVERSE)]


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices of about ``size`` bytes of text. Yields the row at which
    each slice begins, the bytes of its texts and the offset at which each text starts, with
    the end of the last; NULL counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        end = min(end, row + SLICE_ROWS)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of ``inside`` bytes, and for each text the index of its
    first word (one entry more than texts). A word never reaches over two texts."""
    word = inside[data]
    filled = offsets[:-1] < offsets[1:]
    before, after = np.zeros_like(word), np.zeros_like(word)
    before[1:], after[:-1] = word[:-1], word[1:]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(word & ~before)
    return starts, np.flatnonzero(word & ~after) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RangeHashes:
    """64-bit hashes of any byte ranges of one array, from running sums of a polynomial."""

    def __init__(self, data: np.ndarray):
        blocks, rest = divmod(len(data), _BLOCK)
        power, self.inverse = (_powers(pow(base, _BLOCK, 1 << 64), blocks + 1) for base in (_BASE, _INVERSE))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        values = self.sums[1:]
        np.take(_VALUES, data, out=values, mode="clip")
        whole = values[:blocks * _BLOCK].reshape(blocks, _BLOCK)
        whole *= _IN_BLOCK[0]
        whole *= power[:blocks, None]
        values[blocks * _BLOCK:] *= _IN_BLOCK[0][:rest] * power[blocks]
        np.cumsum(values, out=values)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = _IN_BLOCK[1][starts % _BLOCK] * self.inverse[starts // _BLOCK]
        return mix((self.sums[ends] - self.sums[starts]) * inverse + (ends - starts).astype(np.uint64))

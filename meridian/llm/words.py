"""Words of many texts at once, as numpy arrays over the bytes of an Arrow string column.

Python loops over words are what makes text jobs slow.  Here a whole batch of texts is cut into words
and hashed with a few vectorised passes, so the other modules only handle arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: ASCII white space.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes that separate words: everything in ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values * _A
    values ^= values >> np.uint64(32)
    values *= _B
    values ^= values >> np.uint64(29)
    return values


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end); ``data`` has eight bytes of padding."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes, at, rows = mix((end - start).astype(np.uint64) + _B), start, slice(None)
    while len(at):
        left = end[rows] - at
        hashes[rows] = mix(hashes[rows] ^ (eight[at] & _KEEP[np.minimum(left, 8)]))
        more = left > 8
        rows = np.flatnonzero(more) if isinstance(rows, slice) else rows[more]
        at = at[more] + 8
    return hashes


@dataclass
class Words:
    """The words of a batch of texts: text i has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.start, self.end)

    def owner(self) -> np.ndarray:
        """For every word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each text starts (one more at the end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, starts - starts[0]


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = True) -> Words:
    """Cut every text at ``separators``, after lower-casing A-Z; a null text has no words."""
    raw, text_start = text_bytes(texts)
    data = np.zeros(len(raw) + 8, np.uint8)
    data[: len(raw)] = _LOWER[raw] if lower else raw
    inside = ~separators[data[: len(raw)]]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = text_start[:-1][np.diff(text_start) > 0]
    opens[edges] = inside[edges]
    edges = edges[1:] - 1
    closes[edges] = inside[edges]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, text_start, start, end, np.searchsorted(start, text_start))


def slices(texts: pa.Array, most_bytes: int = 1 << 21) -> Iterator[pa.Array]:
    """Cut a column between rows so that each part holds at most ``most_bytes`` of text, or one row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        done = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, done + most_bytes, "right")))
        yield texts.slice(at, end - at)
        at = end

"""Words, sets of word shingles and characters of whole Arrow text columns.

Everything works on the UTF-8 bytes of many texts at once with numpy, so the
cost per text is a few array operations. Texts are taken in slices of a quarter of a
megabyte, as the arrays take many times that; a longer text forms a slice of its own and is still read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SHINGLE_WORDS = 5
_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Texts(NamedTuple):
    """Consecutive texts of one batch: rows ``first`` to ``first + len(starts)``;
    text i is ``data[starts[i]:ends[i]]``."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[0x41:0x5B] = _BYTE[0x61:0x7B]
_PLACE = mix(np.arange(1000, 1000 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)


def _powers(length: int, base: int) -> np.ndarray:
    """Powers of ``base``; the table for slices of the usual size is kept."""
    return _usual_powers(base)[:length] if length <= SLICE_BYTES + 1 else _new_powers(length, base)


@lru_cache(maxsize=2)
def _usual_powers(base: int) -> np.ndarray:
    return _new_powers(SLICE_BYTES + 1, base)


def _new_powers(length: int, base: int) -> np.ndarray:
    out = np.full(length, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column in slices; a NULL counts as an empty text."""
    if len(column) == 0:
        return
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    filled = np.ones(len(column), dtype=bool)
    if column.null_count:
        filled = column.is_valid().to_numpy(zero_copy_only=False)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + slice_bytes, side="right")) - 1)
        stop = min(stop, len(column))
        starts = bounds[row:stop] - bounds[row]
        ends = np.where(filled[row:stop], bounds[row + 1:stop + 1] - bounds[row], starts)
        yield Texts(row, raw[bounds[row]:bounds[stop]], starts, ends)
        row = stop


def runs(texts: Texts, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every maximal run of bytes that ``inside``
    marks; a run never crosses into the next text."""
    if not len(texts.data):
        none = np.zeros(0, np.int64)
        return none, none, none
    first = np.zeros(len(texts.data) + 1, dtype=bool)
    first[texts.starts] = True
    first[-1] = True
    begins = inside & (first[:-1] | np.concatenate(([True], ~inside[:-1])))
    finishes = inside & (first[1:] | np.concatenate((~inside[1:], [True])))
    start = np.flatnonzero(begins)
    owner = np.searchsorted(texts.starts, start, side="right") - 1
    return start, np.flatnonzero(finishes) + 1, owner


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each span of bytes; ``lower`` treats A-Z as a-z."""
    if not len(start):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER_BYTE if lower else _BYTE)[data] * _powers(len(data), _FACTOR), out=sums[1:])
    back = _powers(len(data), _INVERSE)[start]
    return mix((sums[end] - sums[start]) * back + (end - start).astype(np.uint64))


def run_hashes(hashed: np.ndarray, words: int) -> np.ndarray:
    """A hash of every run of ``words`` neighbours among the hashes of single words."""
    if len(hashed) < words:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashed) + 1, dtype=np.uint64)
    np.cumsum(hashed * _powers(len(hashed), _FACTOR), out=sums[1:])
    return mix((sums[words:] - sums[:-words]) * _powers(len(hashed), _INVERSE)[:len(hashed) - words + 1])


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text of fewer words than a shingle has its whole sequence as one shingle,
    and a text without words, or NULL, has none.
    """
    for texts in text_slices(column):
        start, end, owner = runs(texts, ~SPACE[texts.data])
        hashed = span_hashes(texts.data, start, end)
        bounds = np.searchsorted(owner, np.arange(len(texts.starts) + 1))
        whole = np.zeros(max(0, len(hashed) - words + 1), np.uint64)
        for k in range(words):
            whole += hashed[k:k + len(whole)] * _PLACE[k]
        whole = mix(whole)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= words:
                part = np.sort(whole[a:b - words + 1])
                yield part[np.concatenate(([True], part[1:] != part[:-1]))]
            elif b > a:
                yield mix(np.array([(hashed[a:b] * _PLACE[:b - a]).sum() + np.uint64(b - a)]))
            else:
                yield np.zeros(0, np.uint64)


def characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """One code per character, A-Z as a-z and other ASCII non-letters as a space,
    and the position where each text begins among them, with the end at the last."""
    data = texts.data
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    width = np.diff(np.append(lead, len(data)))
    code = _FOLDED[data[lead]]
    for k in range(1, 4):
        longer = np.flatnonzero(width > k)
        code[longer] = (code[longer] << np.uint32(6)) + (data[lead[longer] + k] & 0x3F)
    return code, np.searchsorted(lead, np.append(texts.starts, len(data)))


_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[0x41:0x5B] = _FOLDED[0x61:0x7B]
_FOLDED[:128][~LETTER[:128]] = 0x20

"""Words of Arrow text columns as numpy arrays of 64-bit hashes.

Texts are handled as UTF-8 bytes in blocks of a few megabytes, so memory does
not depend on how many rows an Arrow batch holds. Two words with the same bytes
have the same hash in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
#: Smaller blocks, whose arrays fit a processor's cache, for work that only hashes and sorts.
HASHED_BYTES = 1 << 17

#: A-Z to a-z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of a word: digits, a-z and everything outside ASCII.
WORD = np.zeros(256, dtype=bool)
WORD[ord("0") : ord("9") + 1] = WORD[ord("a") : ord("z") + 1] = WORD[128:] = True

#: Bytes between white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = []


class Block(NamedTuple):
    """Rows `first` to `last` of a column: their bytes, and where each text begins and ends."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """`bounds[i]` to `bounds[i + 1]` are the words of text i; start and end count bytes."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array | pa.ChunkedArray, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of at most `most` bytes; a longer text is a block of its own. Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield Block(row, last, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < size:
        size = max(size, BLOCK_BYTES)
        _powers[:] = [np.cumprod(np.full(size, base, np.uint64)) for base in (_BASE, _INVERSE)]
    return _powers


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of `data[start[i]:end[i]]` for spans whose starts and ends are both in order."""
    hashes = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK_BYTES, "right")))
        low, high = start[i], end[j - 1]
        power, inverse = _power_tables(high - low + 1)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * power[: high - low], out=total[1:])
        hashes[i:j] = (total[end[i:j] - low] - total[start[i:j] - low]) * inverse[start[i:j] - low]
        i = j
    return mix(hashes)


def find_words(block: Block, alphabet: np.ndarray = WORD) -> Words:
    """Maximal runs of `alphabet` bytes, lower-cased; no word crosses from one text to the next."""
    data = LOWER[block.data]
    inside = alphabet[data]
    if not inside.any():
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(block.offsets), np.int64))
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after[-1], after[:-1] = False, inside[1:]
    edges = block.offsets[(block.offsets > 0) & (block.offsets < len(data))]
    before[edges] = after[edges - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(hash_spans(data, start, end), start, end, np.searchsorted(start, block.offsets))


class Windows(NamedTuple):
    """Runs of consecutive words: hash, text index, first word index, number of words."""

    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray
    length: np.ndarray


def word_windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> Windows:
    """Every `size` consecutive words of each text; a text of fewer words, but not none, is one window."""
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    n = max(0, len(hashes) - size + 1)
    rolled = hashes[:n].copy()
    for k in range(1, size):
        rolled = rolled * np.uint64(_BASE) + hashes[k : n + k]
    first = np.flatnonzero(np.arange(n) + size <= bounds[1:][text[:n]])
    short = np.flatnonzero((counts > 0) & (counts < size))
    if not len(short):
        return Windows(mix(rolled[first]), text[first], first, np.full(len(first), size))
    begin, length = bounds[:-1][short], counts[short]
    whole = hashes[begin].copy()
    for k in range(1, size - 1):
        more = length > k
        whole[more] = whole[more] * np.uint64(_BASE) + hashes[begin[more] + k]
    joined = [np.concatenate(x) for x in ((rolled[first], whole), (text[first], short), (first, begin), (np.full(len(first), size), length))]
    order = np.argsort(joined[2], kind="stable")
    joined = [x[order] for x in joined]
    return Windows(mix(joined[0]), *joined[1:])


def hash_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of every `size` consecutive bytes."""
    n, hashes = len(data) - size + 1, []
    for first in range(0, n, BLOCK_BYTES):
        part = data[first : min(first + BLOCK_BYTES, n) + size - 1]
        power, inverse = _power_tables(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * power[: len(part)], out=total[1:])
        hashes.append(mix((total[size:] - total[:-size]) * inverse[: len(total) - size]))
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)

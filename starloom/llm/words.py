"""Words of Arrow text columns as arrays: borders and 64-bit hashes, without a Python string per word.

Texts are read straight from the column's UTF-8 buffer in blocks of whole
texts, so memory stays bounded by the block size and the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# Byte classes: what separates words. Bytes of non-ASCII characters always belong to words.
_BYTES = np.arange(256)
WHITE = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
NOT_LETTERS = (_BYTES < 0x80) & ~np.isin(_BYTES | 0x20, np.arange(ord("a"), ord("z") + 1))

_rng = np.random.default_rng(20240607)
_FACE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _FACE.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _FACE[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """Powers of the hash base, or of its inverse modulo 2**64."""
    if len(_powers[kind]) < n:
        base = np.full(1 << (n - 1).bit_length(), _BASE if kind == "up" else pow(_BASE, -1, 2**64), np.uint64)
        base[0] = 1
        _powers[kind] = np.multiply.accumulate(base)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Words of a block: byte borders, hashes, and for each text the range of its words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, last, bytes, offsets) of consecutive runs of whole texts; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    n = len(column)
    if not n:
        return
    _, borders, data = column.buffers()
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(borders, kind, n + 1, column.offset * np.dtype(kind).itemsize).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = WHITE, fold: bool = True) -> Words:
    """Maximal runs of bytes outside ``gaps``; A-Z count as a-z if ``fold``."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~gaps[data]
    border = np.zeros(n + 1, bool)
    border[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | border[1:n]
    final = inside.copy()
    final[:-1] &= ~inside[1:] | border[1:n]
    start, end = np.flatnonzero(first), np.flatnonzero(final) + 1
    return Words(start, end, span_hashes(data, start, end, fold), np.searchsorted(start, offsets))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
    """A hash of each byte span, equal for equal bytes wherever they stand."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _FACE)[data] * _power("up", n), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power("down", n + 1)[start])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` words of one text; a shorter text is one run, no words give none."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for k, factor in enumerate(_power("up", size + 1)[1:]):
        total += words[k : k + count] * factor
    return mix(total + np.uint64(size))

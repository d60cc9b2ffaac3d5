"""Word and byte hashing over whole Arrow text columns, without a Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z. Texts are processed in slices, so memory follows the slice size (or the
longest single text), not the Arrow batch. A NULL text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_RADIX = 0x9E3779B97F4A7C15
_INVERSE = pow(_RADIX, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_RADIX))
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        known = _POWERS[base] = np.cumprod(factors)
    return known[:n]


class Slice(NamedTuple):
    """Some neighbouring texts: their rows in the column, lower-cased bytes and byte bounds."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a slice in order; ``bounds[i]:bounds[i + 1]`` are those of text i."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its texts."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), bounds


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES, lower: bool = True) -> Iterator[Slice]:
    """Cut a column between texts into slices of about ``limit`` bytes."""
    data, bounds = column_bytes(column)
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        own = data[bounds[first] : bounds[last]]
        yield Slice(first, _LOWER[own] if lower else own, bounds[first : last + 1] - bounds[first])
        first = last


def words(part: Slice, gaps: np.ndarray = _SPACE) -> Words:
    """``gaps`` marks the byte values between words."""
    data, bounds = part.data, part.bounds
    filled = ~gaps[data]
    begins, ends = filled.copy(), filled.copy()
    begins[1:] &= ~filled[:-1]
    ends[:-1] &= ~filled[1:]
    inner = bounds[:-1][bounds[:-1] < len(data)]
    begins[inner] = filled[inner]
    inner = bounds[1:][bounds[1:] > 0] - 1
    ends[inner] = filled[inner]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which ``span_hashes`` gets any substring's hash."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers(_RADIX, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of substrings; equal bytes have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(sums))[starts])


def word_hashes(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the word bounds of the texts."""
    found = words(part)
    return span_hashes(prefix_hashes(part.data), found.starts, found.ends), found.bounds


def column_word_hashes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` of a whole column, made slice by slice."""
    hashes, bounds, total = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for part in slices(column):
        own, at = word_hashes(part)
        hashes.append(own)
        bounds.append(at[1:] + total)
        total += len(own)
    return np.concatenate(hashes), np.concatenate(bounds)

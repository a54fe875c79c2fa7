"""Words of whole text columns, hashed with numpy inside Arrow tasks.

Texts arrive as Arrow columns and are handled as one byte buffer per slice of
rows, so no Python object is made per word. A word's 64-bit hash depends on its
(case-folded) bytes alone, hence equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken in slices of about this many bytes, which bounds a task's memory;
# a single longer text makes a slice of its own.
SLICE_BYTES = 512 << 10

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one scrambling)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class WordRule:
    """Which bytes form words; A-Z are folded to a-z before hashing."""

    is_word: np.ndarray
    value: np.ndarray


def _rule(separators: bytes) -> WordRule:
    codes = np.arange(256)
    folded = np.where((codes >= 65) & (codes <= 90), codes + 32, codes).astype(np.uint64)
    is_word = ~np.isin(folded, np.frombuffer(separators, np.uint8))
    return WordRule(is_word, mix(folded + np.uint64(1)))


# Words are runs without ASCII white space.
SPACED = _rule(b" \t\n\v\f\r")
# Words are runs of ASCII letters and digits and of anything beyond ASCII.
ALPHANUMERIC = _rule(bytes(c for c in range(128) if not (48 <= c <= 57 or 97 <= c <= 122)))


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 bytes of several texts; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The bytes of a string or binary column; null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    array = column.cast(pa.large_binary())
    if array.null_count:
        array = pc.fill_null(array, b"")
    if not len(array):
        return Texts(np.empty(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset:array.offset + len(array) + 1]
    values = array.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.empty(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def slices(texts: Texts, limit: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Consecutive slices of ``texts`` of about ``limit`` bytes, each with its first row number."""
    first, n = 0, len(texts)
    while first < n:
        last = int(np.searchsorted(texts.offsets, texts.offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        start, end = texts.offsets[first], texts.offsets[last]
        yield first, Texts(texts.data[start:end], texts.offsets[first:last + 1] - start)
        first = last


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, _INVERSE):
        steps = np.full(n + 1, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


@dataclass(frozen=True)
class Words:
    """Words of several texts: hashes and byte ranges; text i has words first[i]:first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words_of(texts: Texts, rule: WordRule) -> Words:
    """Every word of every text, in order; words never cross texts."""
    data, offsets = texts.data, texts.offsets
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = rule.is_word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside[1:]
    edges = offsets[1:] - 1
    after[edges[edges >= 0]] = False
    ends = np.flatnonzero(inside & ~after) + 1
    # Rounded up, so that slices of similar length share one table.
    powers, inverse = _powers(1 << max(12, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(rule.value[data] * powers[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def word_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words (empty if there are fewer words)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    runs = hashes[:n].copy()
    for k in range(1, length):
        runs = mix(runs * np.uint64(_BASE) + hashes[k:k + n])
    return runs


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values

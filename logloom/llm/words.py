"""Hashes of the words and phrases of many texts at once, computed on whole Arrow columns.

A word is a run of bytes other than space and the control characters 9 to 13. Hashes are 64 bits
wide: a polynomial over random values per byte (or per word), finished with a bit mixer. They do
not depend on where in a column a word stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit output."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2**64."""
    factors = np.full(count, base, dtype=np.uint64)
    if count:
        factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def byte_values(fold_case: bool) -> np.ndarray:
    """A fixed random value for each byte; with ``fold_case`` A to Z count as a to z."""
    codes = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return mixed(codes * np.uint64(BASE))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running sums with a leading zero; sums of a range are then one subtraction."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return sums


@dataclass
class Words:
    """The words of consecutive texts, in order.

    ``first[i]`` to ``first[i + 1]`` are the words of text ``i``; ``start`` and ``end`` are byte
    positions inside the word's own text.
    """

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each run of ``length`` words inside one text, and the run's first word."""
        begins = np.arange(max(0, len(self.hashes) - length + 1))
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        begins = begins[text[begins] == text[begins + length - 1]]
        sums = prefix_sums(self.hashes)
        inverse = powers(INVERSE, len(self.hashes))
        return mixed((sums[begins + length] - sums[begins]) * inverse[begins]), begins


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about a megabyte (or one longer text).

    Yields the first row, the text bytes and the rows' byte offsets in them. Nulls are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Find and hash the words of the texts that ``slices`` gives."""
    is_word = np.ones(256, dtype=bool)
    is_word[[9, 10, 11, 12, 13, 32]] = False
    inside = np.concatenate(([False], is_word[data], [False]))
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    start = np.flatnonzero(inside[1:-1] & ~before)
    end = np.flatnonzero(inside[1:-1] & ~after) + 1
    sums = prefix_sums(byte_values(fold_case)[data])
    hashes = mixed((sums[end] - sums[start]) * powers(INVERSE, len(data))[start])
    first = np.searchsorted(start, offsets)
    shift = np.repeat(offsets[:-1], np.diff(first))
    return Words(first, start - shift, end - shift, hashes)

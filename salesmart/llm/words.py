"""Hashes of all words of many texts at once, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1_000_000  # of text at a time; a longer text is a block by itself

WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER_CASE = np.arange(256, dtype=np.uint64) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint64)
BASE = 0x9E3779B97F4A7C15 | 1  # odd, so that its powers can be undone


@dataclass
class WordBlock:
    """Words of the texts ``first`` to ``last`` of a batch; word ``i`` belongs to text ``first + text[i]``."""

    first: int
    last: int
    text: np.ndarray
    hashes: np.ndarray
    prefixes: list[np.ndarray]  # for each prefix length: hashes; 0 for words that are no longer

    def starts(self) -> np.ndarray:
        """For each text, the place of its first word, and the end of all."""
        return np.searchsorted(self.text, np.arange(self.last - self.first + 1))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that near inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, np.uint64)
    table[:1] = 1
    return np.multiply.accumulate(table)


def word_blocks(texts: pa.Array, separator: np.ndarray = WHITE_SPACE,
                prefixes: tuple[int, ...] = ()) -> Iterator[WordBlock]:
    """Hashes of the words of all texts, in ASCII lower case; null texts have none.

    ``separator`` tells for each byte value whether it parts words. A word's hash is a
    polynomial over its bytes, taken from running sums, so no word is handled alone.
    ``prefixes`` are numbers of bytes from the start of each word to hash as well.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        block = data[offsets[first]:offsets[last]]
        bounds = offsets[first:last + 1] - offsets[first]
        inside = np.concatenate([[False], ~separator[block], [False]])
        change = inside[1:] != inside[:-1]
        starts = change[:-1] & inside[1:-1]
        ends = change[1:] & inside[1:-1]
        edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(block))]  # words end with their text
        starts[edges] = inside[1:-1][edges]
        ends[edges - 1] = inside[1:-1][edges - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
            (LOWER_CASE[block] + np.uint64(1)) * powers(BASE, len(block)), dtype=np.uint64)])
        undo = powers(pow(BASE, -1, 1 << 64), len(block))[starts]
        beginnings = [np.where(ends - starts >= n, mixed((sums[np.minimum(starts + n, len(block))] - sums[starts])
                                                         * undo + np.uint64(n)), np.uint64(0)) for n in prefixes]
        yield WordBlock(first, last, np.searchsorted(bounds, starts, side="right") - 1,
                        mixed((sums[ends + 1] - sums[starts]) * undo), beginnings)
        first = last

"""A compressed full-text index: wavelet levels over the Burrows-Wheeler transform.

The text is a row of symbols. Each level of the wavelet structure keeps one bit a symbol,
packed into 64-bit words with a running count, so the index takes about log2(alphabet) bits
a symbol. Patterns are searched from their last symbol to their first, many side by side.
"""

from __future__ import annotations

import numpy as np


class Bits:
    """A row of bits that counts the ones before any place."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.zeros(len(self.words), dtype=np.int64)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` symbols, by doubling."""
    rank = symbols.astype(np.uint64)
    reach = 1
    while reach < depth:
        behind = np.zeros_like(rank)
        behind[:-reach] = rank[reach:]
        _, place = np.unique((rank << np.uint64(32)) | behind, return_inverse=True)
        rank = place.astype(np.uint64)
        reach *= 2
    return np.argsort(rank, kind="stable")


class FMIndex:
    """Index of a row of symbols for patterns of up to ``depth`` symbols.

    The row ends with symbol 0, which no pattern holds.
    """

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self.suffixes = sort_suffixes(symbols, depth)
        transformed = symbols[self.suffixes - 1]
        largest = int(symbols.max(initial=0))
        self.first = np.searchsorted(symbols[self.suffixes], np.arange(largest + 2))
        self.levels: list[tuple[int, Bits, int]] = []
        for shift in range(max(largest.bit_length(), 1) - 1, -1, -1):
            bits = (transformed >> shift) & 1
            self.levels.append((shift, Bits(bits), int(len(bits) - bits.sum())))
            transformed = np.concatenate([transformed[bits == 0], transformed[bits == 1]])
        # Where each symbol's own part of the last level begins.
        self.base = self._descend(np.arange(largest + 1), np.zeros(largest + 1, dtype=np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((symbols >> shift) & 1 == 1, zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with a symbol followed by what ``low`` to ``high`` share."""
        shift = self.first[symbols] - self.base[symbols]
        return self._descend(symbols, low) + shift, self._descend(symbols, high) + shift

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of suffixes that begin with each row of ``patterns``."""
        last = patterns[:, -1]
        low, high = self.first[last], self.first[last + 1]
        for column in range(patterns.shape[1] - 2, -1, -1):
            low, high = self.extend(patterns[:, column], low, high)
        return low, high

"""A compressed full-text index over word codes, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np

SEARCHED_AT_ONCE = 1 << 17  # patterns; bounds the memory of a search


class BitVector:
    """Packed bits with a running count per 64, so that the ones before any position take one lookup."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, dtype=bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int32)[:-1]]).astype(np.int32)

    def ones(self, positions: np.ndarray) -> np.ndarray:
        word = positions >> 6
        below = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletTree:
    """Codes stored a bit per level, each level sorted by the bits above it."""

    def __init__(self, codes: np.ndarray, symbols: int) -> None:
        self.levels: list[tuple[int, int, BitVector]] = []
        for bit in range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1):
            ones = (codes >> bit & 1).astype(bool)
            codes = np.concatenate([codes[~ones], codes[ones]])
            self.levels.append((bit, len(ones) - int(ones.sum()), BitVector(ones)))
        self.starts = np.zeros(symbols, dtype=np.int64)
        self.starts = self._follow(np.arange(symbols), self.starts)

    def _follow(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, zeros, ones in self.levels:
            before = ones.ones(positions)
            positions = np.where(symbols >> bit & 1, zeros + before, positions - before)
        return positions

    def count(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        return self._follow(symbols, positions) - self.starts[symbols]


class FmIndex:
    """Index of ``codes`` (0 separates texts) for patterns of up to ``longest`` codes.

    Suffixes are sorted by their first ``longest`` codes, which is all that such patterns can see.
    """

    def __init__(self, codes: np.ndarray, symbols: int, longest: int) -> None:
        rank, known = codes, 1
        while known < longest:
            step = min(known, longest - known)
            pair = rank.astype(np.int64) * (int(rank.max(initial=0)) + 1)
            pair[: len(rank) - step] += rank[step:]
            rank = np.unique(pair, return_inverse=True)[1].astype(np.int32)
            known += step
        self.order = np.argsort(rank, kind="stable")
        self.edges = np.flatnonzero(np.append(True, np.diff(rank[self.order]) > 0)) if len(codes) else np.zeros(0, np.int64)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=symbols))])
        self.tree = WaveletTree(codes[self.order - 1], symbols)

    def least(self, values: np.ndarray) -> np.ndarray:
        """For each row of the index the least of ``values`` (one per code) among suffixes that look alike."""
        least = np.minimum.reduceat(values[self.order], self.edges)
        return np.repeat(least, np.diff(np.append(self.edges, len(values))))

    def search(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``starts`` begin a run of ``length`` codes that occurs more than once, and its first row."""
        parts = [self._search(text, starts[i : i + SEARCHED_AT_ONCE], length) for i in range(0, len(starts), SEARCHED_AT_ONCE)]
        alive = [found + i * SEARCHED_AT_ONCE for i, (found, _) in enumerate(parts)]
        none = np.zeros(0, dtype=np.int64)
        return np.concatenate([none, *alive]), np.concatenate([none, *(low for _, low in parts)])

    def _search(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        alive = np.arange(len(starts))
        last = text[starts + length - 1]
        low, high = self.first[last], self.first[last + 1]
        for back in range(length - 2, -1, -1):
            more = high - low > 1
            alive, low, high = alive[more], low[more], high[more]
            code = text[starts[alive] + back]
            low, high = self.first[code] + self.tree.count(code, low), self.first[code] + self.tree.count(code, high)
        more = high - low > 1
        return alive[more], low[more]

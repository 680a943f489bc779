"""Relative Lempel-Ziv parsing of one word sequence against another (Kuruppu, Puglisi and Zobel, 2010)."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import count, pairwise, repeat
from os.path import commonprefix

import numpy as np

_UNKNOWN_WORD = "\0"


class ReferenceBlock:
    """A block of reference words indexed by a suffix array.

    Each distinct word is encoded as one character, so sequences can use fast string comparison. Suffixes are stored in
    full, which is suitable for blocks of up to a few thousand words.
    """

    def __init__(self, words: Sequence[bytes]):
        self._letters = dict(zip(words, map(chr, count(1))))
        encoded = self._spell(words)
        self._suffixes = sorted([encoded[start:] for start in range(len(encoded))])

    def factors(self, words: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return the greedy factorization of ``words`` as (start, end) ranges.

        Each factor is the longest match in the block from its start position, or a single word absent from the block.
        """
        return list(self._parse(self._spell(words)))

    def shared_windows(self, words: Sequence[bytes], window_size: int) -> np.ndarray:
        """Return a mask of the sliding windows of ``window_size`` words (at least two) that occur in the block.

        Windows inside a factor always match. Any other matching window crosses exactly one factor boundary, because
        the factor starting inside it extends at least to the window's end. Only those few windows need a lookup.
        """
        target = self._spell(words)
        factors = list(self._parse(target))
        is_shared = np.zeros(max(0, len(target) - window_size + 1), bool)
        for start, end in factors:
            if end - start >= window_size:
                is_shared[start : end - window_size + 1] = True
        for (start, boundary), (_, end) in pairwise(factors):
            for pos in range(
                max(start, boundary - window_size) + 1,
                min(boundary, end - window_size + 1),
            ):
                is_shared[pos] = (
                    self._longest_match(target[pos : pos + window_size]) == window_size
                )
        return is_shared

    def _spell(self, words: Sequence[bytes]) -> str:
        return "".join(map(self._letters.get, words, repeat(_UNKNOWN_WORD)))

    def _parse(self, target: str) -> Iterator[tuple[int, int]]:
        start = 0
        while start < len(target):
            end = start + (
                1
                if target[start] == _UNKNOWN_WORD
                else self._longest_match(target[start:])
            )
            yield start, end
            start = end

    def _longest_match(self, query: str) -> int:
        index = bisect_left(self._suffixes, query)
        neighbours = self._suffixes[max(0, index - 1) : index + 1]
        if neighbours[-1].startswith(query):
            return len(query)
        return max(len(commonprefix((query, suffix))) for suffix in neighbours)

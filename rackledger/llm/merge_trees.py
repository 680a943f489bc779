"""Byte-pair merging with a segment tree, in O(n log n) time for n bytes.

Leaf ``i`` of a pre-token's tree holds ``rank * width + i`` for the pair of active symbols that starts at byte ``i``.
Each internal node holds the minimum of its children, so the root identifies the leftmost lowest-ranked pair. A merge
takes three point updates: one to clear the right symbol's leaf, and two to re-rank the pairs with both neighbours.
"""

from array import array
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

from rackledger.llm.pretokens import NO_RANK, PairRanks

# With fewer trees of the same width, vectorization costs more than it saves.
MIN_FOREST_SIZE = 32
_MAX_FOREST_LEAVES = 2**17


class TreeMerger:
    """Applies BPE merges in rank order, using a vocabulary in which a token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every byte needs a rank")
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        self._pairs = PairRanks(
            [
                (ranks[a], ranks[b], rank)
                for a, b, rank in splits
                if a in ranks and b in ranks
            ]
        )

    def encode(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return each pre-token's ids packed as 32-bit integers. Pre-tokens in the vocabulary skip merging."""
        packed, by_width = {}, defaultdict(list)
        for piece in pieces:
            if piece in self._ranks:
                packed[piece] = array("i", [self._ranks[piece]]).tobytes()
            else:
                by_width[1 << len(piece).bit_length()].append(piece)
        for width, bucket in by_width.items():
            batch_size = max(1, _MAX_FOREST_LEAVES // width)
            for batch in (
                bucket[start : start + batch_size]
                for start in range(0, len(bucket), batch_size)
            ):
                if len(batch) < MIN_FOREST_SIZE:
                    packed |= {
                        piece: array("i", _merge_pretoken(piece, self._ranks)).tobytes()
                        for piece in batch
                    }
                else:
                    packed.update(zip(batch, self._merge_forest(batch, width)))
        return [packed[piece] for piece in pieces]

    def _merge_forest(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Merge all pieces in lockstep, one tree each. Pieces are shorter than ``width``, so each ends in padding."""
        is_byte = np.arange(width) < np.fromiter(map(len, pieces), np.int64)[:, None]
        positions = np.flatnonzero(is_byte)
        symbols, leaves = np.full((2, is_byte.size), NO_RANK)
        symbols[positions] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        leaves[positions] = self._pairs.of(symbols[positions], symbols[positions + 1])
        forest = _SegmentForest(leaves.reshape(-1, width))

        next_pos = np.arange(len(symbols)) + 1
        prev_pos = np.arange(len(symbols)) - 1
        prev_pos[::width] += width
        trees = np.arange(len(pieces))
        while len(trees):
            trees, starts, ranks = forest.lowest(trees)
            rights = next_pos[starts]
            prev_starts = prev_pos[starts]
            ends = next_pos[starts] = next_pos[rights]
            prev_pos[ends] = starts
            symbols[starts], symbols[rights] = ranks, NO_RANK
            new_ranks = self._pairs.of(symbols[prev_starts], ranks), self._pairs.of(
                ranks, symbols[ends]
            )
            forest.update(
                np.concatenate([rights, prev_starts, starts]),
                np.concatenate([symbols[rights], *new_ranks]),
            )

        is_active = symbols != NO_RANK
        ids = symbols[is_active].astype(np.int32)
        ends = (
            np.cumsum(is_active.reshape(-1, width).sum(axis=1)) * ids.itemsize
        ).tolist()
        packed = ids.tobytes()
        return [packed[start:end] for start, end in pairwise([0, *ends])]


class _SegmentForest:
    """A batch of equal-width segment trees, with leaves indexed consecutively across trees."""

    def __init__(self, ranks: np.ndarray):
        self._width = level = ranks.shape[1]
        nodes = np.zeros((len(ranks), 2 * level), np.int64)
        nodes[:, level:] = ranks * level + np.arange(level)
        while level := level // 2:
            children = nodes[:, 2 * level : 4 * level]
            nodes[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self._nodes = nodes.ravel()

    def lowest(self, trees: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``trees`` that still have a mergeable pair, with the leaf index and rank of each one's minimum."""
        ranks, positions = np.divmod(
            self._nodes[trees * (2 * self._width) + 1], self._width
        )
        has_pair = ranks != NO_RANK
        return (
            trees[has_pair],
            (trees * self._width + positions)[has_pair],
            ranks[has_pair],
        )

    def update(self, leaves: np.ndarray, ranks: np.ndarray) -> None:
        """Set the ranks of the given leaves and recompute their ancestors."""
        positions = leaves & (self._width - 1)
        tree_offsets = 2 * (leaves - positions)
        nodes = self._width + positions
        self._nodes[tree_offsets + nodes] = ranks * self._width + positions
        for _ in range(self._width.bit_length() - 1):
            nodes >>= 1
            left = tree_offsets + 2 * nodes
            self._nodes[left - nodes] = np.minimum(
                self._nodes[left], self._nodes[1:][left]
            )


def _merge_pretoken(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    size, get_rank = len(piece), ranks.get
    sentinel = NO_RANK * size
    tree = [sentinel] * (2 * size + 2)
    tree[size : 2 * size - 1] = [
        get_rank(piece[pos : pos + 2], NO_RANK) * size + pos for pos in range(size - 1)
    ]
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update(pos: int, rank: int) -> None:
        node, min_key = size + pos, rank * size + pos
        while node and tree[node] != min_key:
            tree[node] = min_key
            sibling = tree[node ^ 1]
            if sibling < min_key:
                min_key = sibling
            node >>= 1

    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    while tree[1] < sentinel:
        start = tree[1] % size
        right_start = next_pos[start]
        end = next_pos[start] = next_pos[right_start]
        prev_pos[end] = start
        update(right_start, NO_RANK)
        if start:
            update(prev_pos[start], get_rank(piece[prev_pos[start] : end], NO_RANK))
        update(
            start,
            get_rank(piece[start : next_pos[end]], NO_RANK) if end < size else NO_RANK,
        )

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids

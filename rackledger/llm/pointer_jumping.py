"""Group overlapping tokens from two tokenizations of the same bytes using pointer jumping (Wyllie, 1979).

Tokens that overlap, directly or transitively, form a group. A group ends at a token boundary shared by both sides.
"""

from typing import NamedTuple

import numpy as np


class TokenGroups(NamedTuple):
    """Each token's zero-based sequential group id and each group's last token index, for both tokenizations."""

    of_a: np.ndarray
    of_b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray


def find_overlap_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> TokenGroups:
    """Find the overlap groups of two sequences of non-empty tokens over the same bytes, given their end offsets.

    Every token points to the rightmost token it overlaps on the other side. Two tokens with the same end offset would
    point to each other, so the token from A points to itself instead and becomes its group's terminal. Each iteration
    doubles the distance covered by every pointer, so a group of n tokens takes log2(n) iterations.
    """
    b_indices = np.searchsorted(b_ends, a_ends)
    is_terminal = b_ends[b_indices] == a_ends
    terminals = np.flatnonzero(is_terminal)
    successors = np.concatenate(
        [b_indices + len(a_ends), np.searchsorted(a_ends, b_ends)]
    )
    successors[terminals] = terminals
    active = np.arange(len(successors))
    while len(active):
        current = successors[active]
        successors[active] = updated = successors[current]
        active = active[updated != current]
    labels = (np.cumsum(is_terminal) - 1)[successors]
    return TokenGroups(
        labels[: len(a_ends)], labels[len(a_ends) :], terminals, b_indices[terminals]
    )

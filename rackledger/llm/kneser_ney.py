"""Interpolated Kneser-Ney character n-gram models (Chen and Goodman, 1998), stored in sorted hash arrays."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of code points."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= _HASH_BASE
    return hashes


@dataclass(frozen=True)
class SortedTable:
    """A mapping from hash keys to float values, looked up by binary search."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "SortedTable":
        sort_order = np.argsort(keys)
        return cls(keys[sort_order], values[sort_order].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights (``left_over``) for each order, starting at 1."""

    discounted: tuple[SortedTable, ...]
    left_over: tuple[SortedTable, ...]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Estimate a model from the distinct highest-order n-grams and their counts. Requires at least one n-gram."""
        discounted, backoff_weights = zip(
            *reversed(list(_build_order_tables(ngrams, counts)))
        )
        return cls(discounted, backoff_weights)


def compute_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray, alphabet_size: int
) -> Iterator[np.ndarray]:
    """Yield, for each model, the probability of each n-gram's last character given the preceding ones."""
    # Lower-order n-grams repeat often, so deduplicate them before lookup. Sorted keys also speed up the binary search.
    lookups = [
        [
            np.unique(hash_ngrams(part), return_inverse=True)
            for part in (ngrams[:, -order:], ngrams[:, -order:-1])
        ]
        for order in range(1, ngrams.shape[1] + 1)
    ]
    for model in models:
        probs = np.full(len(ngrams), 1 / alphabet_size)
        for discounted, backoff_weights, lookup in zip(
            model.discounted, model.left_over, lookups
        ):
            (keys, key_indices), (contexts, context_indices) = lookup
            probs = (
                discounted.get(keys, 0)[key_indices]
                + backoff_weights.get(contexts, 1)[context_indices] * probs
            )
        yield probs


def _build_order_tables(
    ngrams: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[SortedTable, SortedTable]]:
    while ngrams.shape[1]:
        n_singletons = np.sum(counts == 1)
        n_doubletons = np.sum(counts == 2)
        discount = (
            n_singletons / (n_singletons + 2 * n_doubletons)
            if n_singletons and n_doubletons
            else 0.75
        )
        contexts, context_indices, n_successors = np.unique(
            hash_ngrams(ngrams[:, :-1]), return_inverse=True, return_counts=True
        )
        context_totals = np.bincount(context_indices, counts)
        yield (
            SortedTable.of(
                hash_ngrams(ngrams),
                (counts - discount) / context_totals[context_indices],
            ),
            SortedTable.of(contexts, discount * n_successors / context_totals),
        )
        # Lower orders use continuation counts: the number of distinct characters that precede each n-gram.
        _, first_indices, counts = np.unique(
            hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[first_indices, 1:]

"""Shared utilities for the byte-level tokenizers: vocabulary loading, pair rank lookup and a pre-token cache."""

import os
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from rackledger.llm.splitting import split_pretokens

# Vocabularies are broadcast, so their size is limited.
MAX_VOCABULARY_BYTES = 64 * 2**20
# Larger batches contain more repeated words, so they benefit more from deduplication.
TEXT_BATCH_BYTES = 2 * 2**20
MEMO_ENTRIES = 300_000
MAX_CACHE_BYTES = 16 * MEMO_ENTRIES

# Sentinel greater than every id and rank. Used as a symbol, it never matches a pair.
NO_RANK = 2**31 - 1


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the vocabulary file at ``path``, or ``default_name`` in ``TOKENIZER_DIR`` if no path is given."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large for a vocabulary")
    return file.read_bytes()


class PairRanks:
    """A lookup table of (left id, right id, rank) triples, stored as sorted arrays for vectorized binary search."""

    def __init__(self, triples: Sequence[tuple[int, int, int]]):
        left_ids, right_ids, self._ranks = np.array(
            [*sorted(triples), (NO_RANK,) * 3], np.int32
        ).T.copy()
        self._keys = _pack_pair_keys(left_ids, right_ids)

    def of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or ``NO_RANK`` for pairs not in the table."""
        keys = _pack_pair_keys(left_ids, right_ids)
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], NO_RANK)


class PretokenMapper:
    """Splits texts into pre-tokens and maps each to a result by calling ``compute`` on batches of pre-token bytes.

    Results are cached across tasks within a Python worker, up to a fixed size.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], Iterable], result_type: pa.DataType
    ):
        self._compute = compute
        self._result_type = result_type
        self._known = {}
        self._known_bytes = 0

    def results(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the results for the pre-tokens of each UTF-8 text, in order."""
        pretokens = split_pretokens(texts)
        encoded = pretokens.values.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, distinct))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        uncached = [distinct[index] for index in miss_indices]
        for index, pretoken, result in zip(
            miss_indices, uncached, self._compute(uncached)
        ):
            results[index] = self._known[pretoken] = result
        self._known_bytes += sum(map(len, uncached))
        self._trim()
        return pa.ListArray.from_arrays(
            pretokens.offsets,
            pa.array(results, self._result_type).take(encoded.indices),
        )

    def _trim(self) -> None:
        """If the cache is full, evict the newest entries down to 75%. Frequent pre-tokens appear early, so are kept."""
        if len(self._known) > MEMO_ENTRIES or self._known_bytes > MAX_CACHE_BYTES:
            while (
                len(self._known) > 0.75 * MEMO_ENTRIES
                or self._known_bytes > 0.75 * MAX_CACHE_BYTES
            ):
                self._known_bytes -= len(self._known.popitem()[0])


def _pack_pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids

"""Count byte-level BPE tokens using vectorized merges over ragged arrays of pre-tokens."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from rackledger.llm.corpus import prepare_keyed_texts
from rackledger.llm.pretokens import (
    NO_RANK,
    TEXT_BATCH_BYTES,
    PairRanks,
    PretokenMapper,
    read_vocabulary,
)
from rackledger.llm.tasks import Columns, map_batches

# Byte-level vocabularies map these bytes to their Latin-1 characters, and all others to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return the ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` of each row; both counts are 0 for null or empty text.

    ``tokenizer_path`` points to a byte-level BPE definition in the ``tokenizers`` JSON format and defaults to
    ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``. No special tokens are added, and a special token string in the text
    counts as one token. Long texts are not truncated; a single word takes one pass per distinct merge in it, or about
    20 seconds for a 1 MB word. Duplicate rows and rows with null ids are counted as usual. Other columns are ignored,
    and empty input returns no rows.
    """
    definition = json.loads(read_vocabulary(tokenizer_path, "byte_bpe_50k.json"))
    counter = documents.sparkSession.sparkContext.broadcast(TokenCounter(definition))

    def count_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        return [
            batch["doc_id"],
            [len(text) for text in texts],
            counter.value.count(texts),
        ]

    schema = "doc_id long, n_bytes long, n_tokens long"
    return map_batches(
        prepare_keyed_texts(documents).drop("text_hash"),
        count_batch,
        schema,
        TEXT_BATCH_BYTES,
    )


class TokenCounter:
    """Counts tokens according to a byte-level BPE tokenizer definition."""

    def __init__(self, definition: dict):
        _check_supported(definition)
        merge_table = MergeTable(
            definition["model"]["vocab"], definition["model"]["merges"]
        )
        self._mapper = PretokenMapper(merge_table.surviving_symbols, pa.int32())
        special_tokens = sorted(
            (token["content"].encode() for token in definition["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = regex.compile(
            b"|".join(map(regex.escape, special_tokens)) or b"(?!)"
        )

    def count(self, texts: Sequence[bytes]) -> list[int]:
        """Return the number of tokens in each UTF-8 text."""
        segments_by_text = [self._specials.split(text) for text in texts]
        symbol_counts = self._mapper.results(
            [segment for segments in segments_by_text for segment in segments]
        )
        text_offsets = np.cumsum([0, *map(len, segments_by_text)])
        prefix_sums = np.append(0, np.cumsum(symbol_counts.values.to_numpy()))[
            symbol_counts.offsets.to_numpy()[text_offsets]
        ]
        # Add one special token between each pair of adjacent segments in a text.
        return (np.diff(prefix_sums) + np.diff(text_offsets) - 1).tolist()


class MergeTable:
    """The BPE merge rules of a vocabulary, ordered by rank."""

    def __init__(self, ids: dict[str, int], merges: list):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        remapped = iter(range(0x100, 0x200))
        self._byte_ids = np.array(
            [
                ids[chr(b if b in _PRINTABLE_BYTES else next(remapped))]
                for b in range(256)
            ],
            np.int32,
        )
        self._merged_ids = np.array(
            [ids[left + right] for left, right in pairs], np.int32
        )
        self._ranks = PairRanks(
            [(ids[left], ids[right], rank) for rank, (left, right) in enumerate(pairs)]
        )

    def surviving_symbols(self, sequences: Sequence[bytes]) -> list[int]:
        """Return the number of symbols left in each sequence after applying all possible merges.

        Each iteration merges all occurrences of each sequence's lowest-ranked pair and drops finished sequences.
        """
        counts = np.zeros(len(sequences), np.int64)
        active = np.arange(len(sequences))
        lengths = np.fromiter(map(len, sequences), np.int64) + 1
        symbols = self._byte_ids[np.frombuffer(b" ".join([*sequences, b""]), np.uint8)]
        # End each sequence with an unmergeable sentinel so that merges never cross sequence boundaries.
        symbols[np.cumsum(lengths) - 1] = NO_RANK
        ranks = self._ranks.of(symbols, np.roll(symbols, -1))
        while len(active):
            starts = np.cumsum(lengths) - lengths
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks != NO_RANK
            counts[active] = lengths - 1

            positions = _drop_overlapping_pairs(
                np.flatnonzero(
                    ranks == np.repeat(np.where(can_merge, min_ranks, -1), lengths)
                )
            )
            symbols[positions] = self._merged_ids[ranks[positions]]
            is_merged = np.zeros(len(symbols), bool)
            is_merged[positions] = True
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[positions + 1] = False

            lengths = (lengths - np.add.reduceat(is_merged, starts, dtype=np.int64))[
                can_merge
            ]
            active = active[can_merge]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            positions = np.flatnonzero(is_merged[keep_mask])
            for left in (positions - 1, positions):
                ranks[left] = self._ranks.of(symbols[left], symbols[left + 1])
        return counts.tolist()


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in a run of overlapping pairs, as in "aaaa", starting with the leftmost."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported = [
        model.get("type") != "BPE",
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        definition["normalizer"],
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in definition["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError("only plain byte-level BPE tokenizers can be counted")

"""Benchmark contamination detection in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of the tokens at a mask's ``#`` positions as it slides over a text; ``.`` positions are wildcards.
Document seeds are joined with benchmark seeds, and each hit is verified by comparing the surrounding tokens. A
size-bounded Bloom filter drops almost all non-matching seeds before they leave their task.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.llm.corpus import (
    ROW_KEY,
    prepare_keyed_texts,
    text_or_empty,
    exclude_by_keys,
)
from rackledger.llm.joins import lookup_join
from rackledger.llm.staging import staged
from rackledger.llm.tasks import Columns, map_partitions
from rackledger.llm.text import (
    SPACE,
    to_code_points,
    folding_table,
    hash_words,
    iter_text_slices,
)

MAX_FILTER_BITS = 2**27

_FILTER_BITS_PER_SEED = 64
_BLOOM_PROBE_SHIFTS = (0, 12, 24, 36)
_TOKEN_CHARACTERS = r"[\p{L}\p{M}\p{N}]"
# Scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_SEED_BATCH_SIZE = 2**17
# Sentinel for positions before the start or after the end of a text.
_PADDING_HASH = 0
_SEED_SCHEMA = (
    "seed long, mask_no int, position long, n_tokens long, around array<long>"
)


def _mask_match_positions(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive tokens with at most ``substitutions`` mismatches.

    Tokens are lowercased runs of letters and digits, so whitespace and punctuation are ignored. In scripts written
    without spaces, each character is a token. A benchmark item shorter than the window must match over its full length,
    with proportionally fewer substitutions. By default, items of any length are matched; raise ``min_item_tokens`` to
    exclude short answers such as "yes".

    The ``masks`` are validated to be lossless: for every placement of the substitutions, some mask must still match.
    """

    window: int = 13
    substitutions: int = 2
    min_item_tokens: int = 1
    masks: tuple[str, ...] = ("#######", "###.#..###", "##..###.#.#")

    def __post_init__(self):
        if max(map(len, self.masks)) > self.window:
            raise ValueError("every mask must fit into the window")
        for length in range(self.window, 0, -1):
            mask_placements = [
                {shift + offset for offset in _mask_match_positions(mask)}
                for mask in self.masks_for(length)
                for shift in range(length - len(mask) + 1)
            ]
            for mismatch_positions in combinations(
                range(length), self.substitutions_for(length)
            ):
                if not any(
                    positions.isdisjoint(mismatch_positions)
                    for positions in mask_placements
                ):
                    raise ValueError(
                        f"no mask fits around substitutions at {mismatch_positions}"
                    )

    def substitutions_for(self, length: int) -> int:
        """Return the maximum number of substitutions allowed in an overlap of the given length."""
        return self.substitutions * length // self.window

    def masks_for(self, length: int) -> tuple[str, ...]:
        """Return the masks that detect every overlap of the given length."""
        if length == self.window:
            return self.masks
        if self.substitutions_for(length) == 1 and (block := "#" * ((length - 1) // 3)):
            return (f"{block}.{block}",)
        return ("#" * (length // (self.substitutions_for(length) + 1)),)

    @cached_property
    def all_masks(self) -> list[str]:
        """The distinct masks for all overlap lengths, indexed by ``mask_no``."""
        return sorted(
            {
                mask
                for length in range(1, self.window + 1)
                for mask in self.masks_for(length)
            }
        )

    @cached_property
    def reach(self) -> int:
        """The maximum distance, in tokens, from the start of an overlap to the start of a seed within it."""
        return max(
            length - len(mask)
            for length in range(1, self.window + 1)
            for mask in self.masks_for(length)
        )


def mark_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Flag documents that overlap the benchmark.

    Returns ``doc_id``, ``contaminated``, the ``overlap_tokens`` count and the matching ``item_ids`` for each input row.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Long texts are not truncated.
    Duplicate rows and rows with null or duplicate IDs are each evaluated on their own text. All items that share a
    matched passage are listed; an item with a null ID counts as a match but is omitted from ``item_ids``. Other columns
    are ignored, and empty input produces empty output.
    """
    token_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    overlap_stats_df = (
        find_benchmark_overlaps(documents, benchmark, rule)
        .groupBy(F.struct(*ROW_KEY).alias("row"))
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set(token_positions)))).alias(
                "overlap_tokens"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    row_keys_df = prepare_keyed_texts(documents).select(F.struct(*ROW_KEY).alias("row"))
    return row_keys_df.join(overlap_stats_df, "row", "left").select(
        "row.doc_id",
        F.col("overlap_tokens").isNotNull().alias("contaminated"),
        F.coalesce("overlap_tokens", F.lit(0)).cast("long").alias("overlap_tokens"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``mark_contaminated`` would flag."""
    overlaps_df = _find_passage_overlaps(
        documents, _build_benchmark_seeds(benchmark, rule), rule
    )
    return exclude_by_keys(documents, overlaps_df.select(*ROW_KEY).distinct())


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find every overlapping pair of document window and ``benchmark`` item (a row of ``item_id`` and ``text``).

    Returns ``doc_id``, ``text_hash``, ``item_id``, the zero-based ``start`` and the ``length`` in tokens, and the
    number of ``substitutions``. A passage shared by multiple items is verified once, then joined back to each item.
    """
    item_seeds_df = _build_benchmark_seeds(benchmark, rule)
    passage_items_df = staged(item_seeds_df.select("passage", "item_id").distinct())
    verified_df = staged(_find_passage_overlaps(documents, item_seeds_df, rule))
    overlaps_df = lookup_join(
        verified_df, passage_items_df, ["passage"], spread="doc_id"
    )
    return overlaps_df.groupBy(*ROW_KEY, "item_id", "start", "length").agg(
        F.min("substitutions").alias("substitutions")
    )


def _build_benchmark_seeds(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Generate each item's seeds using the masks for its ``length``. ``passage`` hashes a seed's context tokens."""
    items_df = benchmark.select("item_id", text_or_empty().cast("binary").alias("text"))
    schema = (
        f"item_id {items_df.schema['item_id'].dataType.simpleString()}, {_SEED_SCHEMA}"
    )
    seeds_df = map_partitions(
        items_df,
        partial(_generate_seed_rows, rule, range(len(rule.all_masks)), None),
        schema,
    )
    applicable_mask_nos = _lookup_by_length(
        rule,
        lambda length: [rule.all_masks.index(mask) for mask in rule.masks_for(length)],
    )
    return staged(
        seeds_df.withColumn(
            "length", F.least("n_tokens", F.lit(rule.window)).cast("int")
        )
        .where(
            (F.col("n_tokens") >= rule.min_item_tokens)
            & F.array_contains(applicable_mask_nos, F.col("mask_no"))
        )
        .select(
            "item_id", "seed", "mask_no", F.col("around").alias("item_around"), "length"
        )
        .withColumn("passage", F.xxhash64("item_around", "length"))
    )


def _find_passage_overlaps(
    documents: DataFrame, item_seeds_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the verified document windows, each with the benchmark ``passage`` that it overlaps."""
    passages_df = staged(item_seeds_df.drop("item_id").distinct())
    mask_nos = sorted(
        row.mask_no for row in passages_df.select("mask_no").distinct().collect()
    )
    bloom = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(passages_df)
    )
    seeds_df = map_partitions(
        prepare_keyed_texts(documents),
        lambda batches: _generate_seed_rows(rule, mask_nos, bloom.value, batches),
        f"doc_id long, text_hash long, {_SEED_SCHEMA}",
    )
    hits_df = lookup_join(
        staged(seeds_df), passages_df, ["seed", "mask_no"], spread="doc_id"
    )
    windows_df = hits_df.withColumn("costs", _substitution_costs(rule)).withColumn(
        "shift", F.explode(F.lit(list(range(rule.reach + 1))))
    )
    window_cost = F.aggregate(
        F.slice("costs", F.col("shift") + 1, "length"), F.lit(0), lambda acc, x: acc + x
    )
    start = F.col("position") - rule.reach + F.col("shift")
    windows_df = windows_df.select(
        *ROW_KEY,
        "passage",
        start.alias("start"),
        "length",
        window_cost.alias("substitutions"),
    )
    return windows_df.where(
        F.col("substitutions") <= _lookup_by_length(rule, rule.substitutions_for)
    )


def _lookup_by_length(rule: OverlapRule, value_fn: Callable[[int], object]) -> Column:
    return F.element_at(
        F.lit([value_fn(length) for length in range(1, rule.window + 1)]),
        F.col("length"),
    )


def _substitution_costs(rule: OverlapRule) -> Column:
    """Return the cost at each position around a hit: 0 for a match and 1 for a mismatch.

    Positions outside either text cost more than the rule allows, which rejects any window that includes them.
    """

    def compute_cost(doc_token: Column, item_token: Column) -> Column:
        is_padding = (doc_token == _PADDING_HASH) | (item_token == _PADDING_HASH)
        return F.when(is_padding, rule.substitutions + 1).otherwise(
            (doc_token != item_token).cast("int")
        )

    return F.zip_with("around", "item_around", compute_cost)


def _build_bloom_filter(seeds_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter over ``seed`` as an array of 64-bit words.

    Beyond the size cap, the false positive rate increases, but there are never false negatives.
    """
    n_bits = min(
        MAX_FILTER_BITS, _FILTER_BITS_PER_SEED << seeds_df.count().bit_length()
    )
    bit_positions = F.array(
        *(
            F.shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
            for shift in _BLOOM_PROBE_SHIFTS
        )
    )
    nonzero_words = (
        seeds_df.select(F.explode(bit_positions).alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_bits // 64, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    indices = np.arange(len(seeds))
    for shift in _BLOOM_PROBE_SHIFTS:
        bit_positions = (seeds >> shift) & (64 * len(bloom) - 1)
        matches = np.flatnonzero(
            (bloom[bit_positions >> 6] >> (bit_positions & 63)) & 1
        )
        indices, seeds = indices[matches], seeds[matches]
    return indices


def _generate_seed_rows(
    rule: OverlapRule,
    mask_nos: Sequence[int],
    bloom: np.ndarray | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield the seeds that pass the optional Bloom filter, with their non-text columns and context token hashes."""
    context_offsets = np.arange(-rule.reach, rule.window)
    for batch in batches:
        tokens, starts, lengths = _build_token_stream(
            batch["text"].to_pylist(), rule.window
        )
        for mask_no, chunk_start, seeds in _iter_masked_hashes(
            tokens, rule.all_masks, mask_nos
        ):
            seed_indices = (
                np.arange(len(seeds))
                if bloom is None
                else _probe_bloom_filter(bloom, seeds)
            )
            row_indices = np.maximum(
                np.searchsorted(starts, chunk_start + seed_indices, "right") - 1, 0
            )
            positions = chunk_start + seed_indices - starts[row_indices]
            in_bounds = (positions >= 0) & (
                positions + len(rule.all_masks[mask_no]) <= lengths[row_indices]
            )
            seed_indices = seed_indices[in_bounds]
            row_indices = row_indices[in_bounds]
            positions = positions[in_bounds]
            if len(seed_indices):
                context_hashes = (
                    tokens[chunk_start + seed_indices[:, None] + context_offsets]
                    .view(np.int64)
                    .ravel()
                )
                contexts = pa.ListArray.from_arrays(
                    np.arange(len(seed_indices) + 1) * len(context_offsets),
                    context_hashes,
                )
                seed_columns = [
                    seeds[seed_indices],
                    np.full(len(seed_indices), mask_no),
                    positions,
                    lengths[row_indices],
                    contexts,
                ]
                yield [
                    *batch.drop_columns("text").take(row_indices).columns,
                    *seed_columns,
                ]


def _build_token_stream(
    texts: Sequence[bytes], pad_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token hashes with padding around each text, plus each text's start offset and length."""
    padding = np.full(pad_length, _PADDING_HASH, np.uint64)
    parts, lengths = [padding], []
    for text in texts:
        hashes = [
            hash_words(_tokens(text_slice)) for text_slice in iter_text_slices(text)
        ]
        parts += [*hashes, padding]
        lengths.append(sum(map(len, hashes)))
    lengths = np.array(lengths)
    return np.concatenate(parts), np.cumsum(lengths + pad_length) - lengths, lengths


def _tokens(text: bytes) -> list[bytes]:
    normalized = folding_table(_TOKEN_CHARACTERS).take(
        to_code_points(text.decode(errors="replace"))
    )
    unspaced_indices = np.flatnonzero(
        folding_table(_UNSPACED_SCRIPTS).take(normalized) != SPACE
    )
    if len(unspaced_indices):
        normalized = np.insert(
            normalized, np.append(unspaced_indices, unspaced_indices + 1), SPACE
        )
    return normalized.tobytes().decode("utf-32-le").encode().split()


def _iter_masked_hashes(
    tokens: np.ndarray, masks: Sequence[str], mask_nos: Sequence[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the mask number, chunk start and per-position seeds for each selected mask and token stream chunk."""
    for mask_no in mask_nos:
        n_positions = len(tokens) - len(masks[mask_no]) + 1
        for chunk_start in range(0, n_positions, _SEED_BATCH_SIZE):
            seeds = np.full(
                min(_SEED_BATCH_SIZE, n_positions - chunk_start), mask_no, np.uint64
            )
            for offset in _mask_match_positions(masks[mask_no]):
                seeds *= _HASH_BASE
                seeds += tokens[
                    chunk_start + offset : chunk_start + offset + len(seeds)
                ]
            yield mask_no, chunk_start, seeds.view(np.int64)

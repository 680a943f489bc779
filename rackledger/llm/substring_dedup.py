"""Substring deduplication: remove passages found in earlier documents, using Relative Lempel-Ziv (RLZ) parsing.

Documents are split into blocks, and each block is indexed by its anchors. The anchor (minimizer) of a word window is
the smallest hash of the shorter n-grams inside it, so identical windows have the same anchor and adjacent windows
usually share one. Each block is parsed against the blocks where its anchors first occur; long factors are duplicates.

Two later blocks may share a window that is missing from the block where its anchor first occurs. Windows left unmatched
under such an anchor go through a second pass with the whole window as the anchor, where the first occurrence is
conclusive. A block is compared with at most one other block per anchor, however many documents share a passage.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.llm.corpus import ROW_KEY, prepare_keyed_texts
from rackledger.llm.joins import lookup_join, salted_join
from rackledger.llm.rlz import ReferenceBlock
from rackledger.llm.staging import staged
from rackledger.llm.tasks import Columns, flat_map_rows, map_batches
from rackledger.llm.text import (
    hash_words,
    ragged_positions,
    iter_word_blocks,
    word_start_offsets,
)

_BLOCK_KEY = [*ROW_KEY, "offset"]
_REFERENCE_KEY = [f"reference_{name}" for name in _BLOCK_KEY]
_BLOCK_KEY_SCHEMA = "doc_id long, text_hash long, offset long"
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, block_windows: int = 1024
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller ``doc_id``.

    For each input row, returns ``doc_id``, the remaining ``text`` with its original formatting, ``n_words``,
    ``n_removed``, and the removed ``spans`` as zero-based, end-exclusive word positions. Words are split on ASCII
    whitespace and compared without normalization. Matching uses the original texts, before any removal.

    Null text is treated as empty. Repeats within a document are kept, and rows with the same id are not deduplicated
    against each other. Rows with a null id are excluded from matching and lose no words. Long texts are parsed block by
    block without truncation. Other columns are ignored, and empty input returns no rows.
    """
    spans = find_duplicate_spans(documents, window, block_windows)
    spans_by_row = spans.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set(F.array("start", "end"))).alias("spans")
    )
    return flat_map_rows(
        prepare_keyed_texts(documents)
        .join(spans_by_row, list(ROW_KEY), "left")
        .drop("text_hash"),
        _remove_spans,
        "doc_id long, text binary, n_words long, n_removed long, spans array<struct<start: long, end: long>>",
    ).withColumn("text", F.col("text").cast("string"))


def find_duplicate_spans(
    documents: DataFrame, window: int = 50, block_windows: int = 1024
) -> DataFrame:
    """Return word ranges (``doc_id``, ``text_hash``, ``start``, ``end``) that also appear in an earlier document.

    Ranges may overlap. Hashes only select candidates for comparison, so there are no false positives. A range is missed
    only if two different windows have a 64-bit hash collision in the second pass. ``block_windows`` limits the work per
    row and does not affect the result.
    """
    if window < 2 or block_windows < 1:
        raise ValueError("a window needs two words, and a block one window")
    split_text = partial(_split_into_blocks, window, block_windows)
    keyed_texts = prepare_keyed_texts(documents).where(F.col("doc_id").isNotNull())
    blocks = staged(
        flat_map_rows(keyed_texts, split_text, f"{_BLOCK_KEY_SCHEMA}, text binary")
    )
    first_pass = _parse_blocks(blocks, window, anchor_words=(window + 1) // 3)
    unresolved = first_pass.where(F.col("text").isNotNull()).drop("end")
    second_pass = _parse_blocks(unresolved, window, anchor_words=window)
    duplicates = first_pass.union(second_pass).where(F.col("text").isNull())
    return duplicates.select(*ROW_KEY, F.col("offset").alias("start"), "end")


def _parse_blocks(blocks: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return word ranges (``offset``, ``end``), with ``text`` null for duplicates and set for unresolved ranges."""
    links = staged(_link_to_first_occurrences(blocks, window, anchor_words))
    references = blocks.toDF(*_REFERENCE_KEY, "reference")
    reference_text = _extract_word_range(
        "reference", F.col("reference_first"), F.col("reference_end") + (window - 1)
    )
    is_earlier = F.col("reference_doc_id") < F.col("doc_id")
    link = F.struct(
        "first",
        "end",
        "contested",
        F.when(is_earlier, reference_text).alias("reference"),
    )
    joined = salted_join(links, references, _REFERENCE_KEY, spread="doc_id").select(
        *_BLOCK_KEY, link.alias("link")
    )
    # The collected set is bounded because a block has at most one link per window.
    links_by_block = (
        staged(joined).groupBy(*_BLOCK_KEY).agg(F.collect_set("link").alias("links"))
    )
    parse = partial(_parse_block, window)
    return staged(
        flat_map_rows(
            blocks.join(links_by_block, _BLOCK_KEY),
            parse,
            f"{_BLOCK_KEY_SCHEMA}, end long, text binary",
        )
    )


def _link_to_first_occurrences(
    blocks: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Link each block to the reference blocks where its anchors first occur.

    Returns one row per block and reference block, with the window range to compare on each side. ``contested`` lists
    the window ranges whose anchor occurs more than twice and may need the second pass.
    """
    find_runs = partial(_find_anchor_runs, window, anchor_words)
    runs = staged(
        map_batches(
            blocks, find_runs, f"anchor long, {_BLOCK_KEY_SCHEMA}, first int, end int"
        )
    )
    shared_anchors = staged(
        runs.groupBy("anchor")
        .agg(
            F.count("*").alias("count"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        .where("is_shared")
        .drop("is_shared")
    )
    runs = staged(
        lookup_join(
            runs, shared_anchors, ["anchor"], spread="doc_id", counts=shared_anchors
        )
    )
    location = F.struct(*_BLOCK_KEY, "first", "end")
    first_runs = staged(runs.groupBy("anchor").agg(F.min(location).alias("holder")))
    later_runs = lookup_join(
        runs, first_runs, ["anchor"], spread="doc_id", counts=shared_anchors
    ).where(location != F.col("holder"))
    reference_key = [
        F.col("holder")[name].alias(alias)
        for name, alias in zip(_BLOCK_KEY, _REFERENCE_KEY)
    ]
    is_ambiguous = (F.col("count") > 2) & F.lit(anchor_words < window)
    return later_runs.groupBy(*_BLOCK_KEY, *reference_key).agg(
        F.min("first").alias("first"),
        F.max("end").alias("end"),
        F.min("holder.first").alias("reference_first"),
        F.max("holder.end").alias("reference_end"),
        F.collect_set(F.when(is_ambiguous, F.array("first", "end"))).alias("contested"),
    )


def _extract_word_range(column_name: str, start: Column, end: Column) -> Column:
    prefix = F.call_function(
        "substring_index", F.col(column_name).cast("string"), F.lit(" "), end
    )
    return F.call_function("substring_index", prefix, F.lit(" "), start - end).cast(
        "binary"
    )


def _split_into_blocks(
    window: int, block_windows: int, doc_id: int, text_hash: int, text: bytes
) -> Iterator[tuple]:
    for block_index, words in enumerate(
        iter_word_blocks(text, block_windows, window - 1)
    ):
        if len(words) >= window:
            yield doc_id, text_hash, block_index * block_windows, b" ".join(words)


def _find_anchor_runs(
    window: int, anchor_words: int, blocks: pa.RecordBatch
) -> Columns:
    """Return the ranges of consecutive windows that share an anchor within each block."""
    words = [text.split() for text in blocks["text"].to_pylist()]
    lengths = np.array([len(block) for block in words])
    ngram_hashes = _rolling_hashes(hash_words(chain.from_iterable(words)), anchor_words)
    rows, positions = ragged_positions(lengths - window + 1)
    anchors = _rolling_minima(ngram_hashes, window - anchor_words + 1)[
        (np.cumsum(lengths) - lengths)[rows] + positions
    ]
    run_starts = np.flatnonzero((positions == 0) | (anchors != np.roll(anchors, 1)))
    first_windows = positions[run_starts]
    keys = blocks.select(_BLOCK_KEY).take(rows[run_starts]).columns
    return [
        anchors[run_starts].view(np.int64),
        *keys,
        first_windows,
        first_windows + np.diff(run_starts, append=len(anchors)),
    ]


def _rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of ``width`` values by combining the hashes of its halves."""
    if width == 1:
        return hashes
    half = width // 2
    half_hashes = _rolling_hashes(hashes, half)
    combined = (
        half_hashes[:-half] * np.uint64(pow(_HASH_BASE, half, 2**64))
        + half_hashes[half:]
    )
    return (
        combined[:-1] * np.uint64(_HASH_BASE) + hashes[width - 1 :]
        if width % 2
        else combined
    )


def _rolling_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _parse_block(
    window: int, doc_id: int, text_hash: int, offset: int, text: bytes, links: list
) -> Iterator[tuple]:
    words = text.split()
    is_duplicate, is_ambiguous = np.zeros((2, len(words) - window + 1), bool)
    for link in links:
        for first, end in link["contested"]:
            is_ambiguous[first:end] = True
        first, end = link["first"], link["end"]
        if link["reference"] and not is_duplicate[first:end].all():
            reference = ReferenceBlock(link["reference"].split())
            is_duplicate[first:end] |= reference.shared_windows(
                words[first : end + window - 1], window
            )
    for start, end in _covered_ranges(is_duplicate, window):
        yield doc_id, text_hash, offset + start, offset + end, None
    for start, end in _covered_ranges(is_ambiguous & ~is_duplicate, window):
        yield doc_id, text_hash, offset + start, offset + end, b" ".join(
            words[start:end]
        )


def _covered_ranges(window_mask: np.ndarray, window: int) -> list[list[int]]:
    """Return the word range covered by each run of consecutive windows set in ``window_mask``."""
    boundaries = np.flatnonzero(np.diff(window_mask, prepend=False, append=False))
    return (boundaries.reshape(-1, 2) + [0, window - 1]).tolist()


def _remove_spans(
    doc_id: int | None, text: bytes, spans: list[list[int]] | None
) -> Iterator[tuple]:
    merged = []
    for start, end in spans or []:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    offsets = np.append(word_start_offsets(text), len(text))
    boundaries = [0, *offsets[list(chain.from_iterable(merged))], len(text)]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    yield doc_id, remaining_text, len(offsets) - 1, sum(
        end - start for start, end in merged
    ), merged

"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

Each fingerprint is split into ``max_distance + 3`` blocks. Two fingerprints within Hamming distance ``max_distance``
match on at least three blocks, so they share a bucket keyed by three blocks, where their distance is verified.
Oversized buckets are recursively split the same way on their remaining bits, so no matching pair is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.llm.components import connected_components
from rackledger.llm.corpus import (
    ROW_KEY,
    prepare_keyed_texts,
    filter_by_keys,
    text_or_empty,
    exclude_by_keys,
)
from rackledger.llm.joins import lookup_join
from rackledger.llm.staging import staged
from rackledger.llm.tasks import Columns, flat_map_rows, map_batches
from rackledger.llm.text import iter_word_blocks

_SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_KEY_BLOCKS = 3
_BUCKET_KEY = ["mask", "bits"]


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return the ``doc_id``, ``text_hash``, ``fingerprint`` and near-duplicate group of each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component forms a group,
    identified by its smallest id (``component_id``) and its smallest fingerprint (``root``). ``bucket_size`` limits how
    many fingerprints a task compares at once and does not affect the result.

    Null texts and texts without words have fingerprint 0 and are linked as usual. Rows with a null id are grouped too,
    but ``component_id`` is null only if every id in the group is null. Long texts are not truncated, and duplicate rows
    are preserved. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = staged(compute_fingerprints(documents, shingle_words))
    # Exact duplicates share a fingerprint, so any number of them collapses into a single graph node.
    nodes = staged(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("count")
        )
    )
    roots = connected_components(
        find_near_duplicate_links(
            nodes.select("fingerprint"), max_distance, bucket_size
        )
    )
    nodes = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    linked = nodes.where(F.col("root").isNotNull())
    groups = staged(
        linked.groupBy("root").agg(
            F.min("first_id").alias("group_id"), F.count("*").alias("count")
        )
    )
    nodes = nodes.withColumn("root", F.coalesce("root", "fingerprint"))
    nodes = lookup_join(
        nodes,
        groups.drop("count"),
        ["root"],
        "left",
        spread="fingerprint",
        counts=groups,
    )
    component_id = F.coalesce("group_id", "first_id").alias("component_id")
    nodes = staged(nodes.select("fingerprint", "count", "root", component_id))
    grouped = lookup_join(
        fingerprints, nodes, ["fingerprint"], spread="doc_id", counts=nodes
    )
    return grouped.select(*ROW_KEY, "fingerprint", "component_id", "root")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each group found by ``group_near_duplicates``."""
    grouped = group_near_duplicates(documents, shingle_words, max_distance)
    has_min_id = F.col("doc_id").eqNullSafe(F.col("component_id"))
    # Ties for a group's smallest id can only come from null or duplicate ids.
    ties = staged(
        grouped.where(has_min_id)
        .groupBy("root", "doc_id")
        .agg(F.min("text_hash").alias("text_hash"), F.count("*").alias("count"))
        .where(F.col("count") > 1)
    )
    if ties.isEmpty():
        return exclude_by_keys(documents, grouped.where(~has_min_id))
    tied_rows = lookup_join(
        grouped.where(has_min_id),
        ties,
        ["root"],
        "left_semi",
        spread="text_hash",
        counts=ties,
    )
    selected = filter_by_keys(documents, ties).select(
        "doc_id", text_or_empty().alias("text"), F.struct("*").alias("row")
    )
    deduped = (
        selected.groupBy("doc_id", "text")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
    return exclude_by_keys(
        documents, grouped.where(~has_min_id).unionByName(tied_rows)
    ).union(deduped)


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``doc_id``, ``text_hash`` and 64-bit SimHash ``fingerprint`` (a signed long) of each input row.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting duplicates. A shingle is
    ``shingle_words`` words, ASCII-lowercased and joined by spaces; a shorter text forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs a word")

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        fingerprints = [
            _compute_simhash(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        return [batch["doc_id"], batch["text_hash"], fingerprints]

    return map_batches(
        prepare_keyed_texts(documents),
        fingerprint_batch,
        "doc_id long, text_hash long, fingerprint long",
    )


def find_near_duplicate_links(
    nodes: DataFrame, max_distance: int = 3, bucket_size: int = 1024
) -> DataFrame:
    """Return edges (``node``, ``other``) between distinct ``fingerprint`` values within ``max_distance`` bits.

    Each bucket emits only a spanning forest of its matching pairs. This yields the same connected components as
    emitting every pair, without a bucket ever producing more edges than it has members.
    """
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError("a bucket must be able to hold 2 ** max_distance fingerprints")
    masks = [
        sum(blocks)
        for blocks in combinations(
            _split_bits(~0, max_distance + _KEY_BLOCKS), _KEY_BLOCKS
        )
    ]
    members = nodes.select(
        "fingerprint",
        F.explode(F.array(*(F.lit(m).cast("long") for m in masks))).alias("mask"),
    )
    buckets = None
    while True:
        members = members.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        sizes = staged(members.groupBy(*_BUCKET_KEY).count().where(F.col("count") > 1))
        within_limit, oversized = sizes.where(
            F.col("count") <= bucket_size
        ), sizes.where(F.col("count") > bucket_size)
        new_buckets = (
            _filter_bucket_members(within_limit, members, sizes)
            .groupBy(*_BUCKET_KEY)
            .agg(F.collect_list("fingerprint"))
        )
        buckets = new_buckets if buckets is None else buckets.union(new_buckets)
        # Safe to collect: the possible masks depend only on the parameters, so there are few for any input size.
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            build_edges = partial(_build_spanning_forest, max_distance)
            return flat_map_rows(
                buckets.drop(*_BUCKET_KEY), build_edges, "node long, other long"
            )
        mask_pairs = [
            (mask, mask | block)
            for mask in masks
            for block in _split_bits(~mask, max_distance + 1)
        ]
        refined_masks = F.broadcast(
            nodes.sparkSession.createDataFrame(mask_pairs, "mask long, finer long")
        )
        rebucketed = _filter_bucket_members(oversized, members, sizes).join(
            refined_masks, "mask"
        )
        members = staged(
            rebucketed.select("fingerprint", F.col("finer").alias("mask")).distinct()
        )


def _filter_bucket_members(
    buckets: DataFrame, members: DataFrame, sizes: DataFrame
) -> DataFrame:
    return lookup_join(
        members, buckets, _BUCKET_KEY, "left_semi", spread="fingerprint", counts=sizes
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for words in iter_word_blocks(text.lower(), _SHINGLE_BATCH_SIZE, shingle_words - 1):
        shingles = map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SHINGLE_SEED)))
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(digests) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _split_bits(mask: int, num_parts: int) -> list[int]:
    """Partition the set bits of a signed 64-bit mask into ``num_parts`` masks with nearly equal bit counts."""
    bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if mask & bit
    ]
    return [
        sum(bits[len(bits) * i // num_parts : len(bits) * (i + 1) // num_parts])
        for i in range(num_parts)
    ]


def _build_spanning_forest(
    max_distance: int, bucket: list[int]
) -> Iterator[tuple[int, int]]:
    """Link each fingerprint to the smallest one in its connected component within the bucket."""
    unvisited = np.sort(np.array(bucket, np.int64))
    while len(unvisited) > 1:
        root = int(unvisited[0])
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            is_neighbor = (
                np.bitwise_count((unvisited[:, None] ^ frontier).view(np.uint64))
                <= max_distance
            ).any(axis=1)
            frontier = unvisited[is_neighbor]
            unvisited = unvisited[~is_neighbor]
            yield from zip(frontier.tolist(), repeat(root))

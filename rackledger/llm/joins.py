"""Skew-resistant joins that minimize the amount of text shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.operators.skew import salted_join

MAX_BROADCAST_ROWS = 200_000
# Number of 64-bit words in the Bloom filter. Each word is one row of a broadcast table.
SIEVE_WORDS = 2**20

_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in (40, 46, 52, 58)
)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a staged, narrow ``table``, using a broadcast join if it is small, else ``salted_join``."""
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how, spread=spread, counts=counts)


def split_by_keys(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread: str,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with and without a key in a staged ``table``. Only candidate matches are shuffled."""
    join_types = ("left_semi", "left_anti")
    if is_broadcastable(table):
        return tuple(
            rows.join(F.broadcast(table), list(keys), how) for how in join_types
        )
    candidates, non_candidates = split_by_bloom_filter(
        rows, F.xxhash64(*keys), table.select(F.xxhash64(*keys))
    )
    matched, unmatched = (
        salted_join(candidates, table, keys, how, spread=spread, counts=counts)
        for how in join_types
    )
    return matched, unmatched.unionByName(non_candidates)


def split_by_bloom_filter(
    rows: DataFrame, row_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose 64-bit hash may be in the single-column ``hashes``, and definite non-matches.

    Uses a blocked Bloom filter (Putze, Sanders and Singler, 2007) of at most ``SIEVE_WORDS`` words, so the rows are
    not shuffled. The false positive rate rises with tens of millions of hashes, but there are no false negatives.
    """
    word_index = F.pmod("hash", F.lit(SIEVE_WORDS))
    bit_mask = F.expr(_BLOOM_MASK_SQL)
    bloom_filter = (
        hashes.toDF("hash")
        .groupBy(word_index.alias("word"))
        .agg(F.bit_or(bit_mask).alias("filled"))
    )
    hashed = rows.select(F.struct("*").alias("row"), row_hash.alias("hash"))
    probed = hashed.join(F.broadcast(bloom_filter), word_index == F.col("word"), "left")
    might_match = F.zeroifnull("filled").bitwiseAND(bit_mask) == bit_mask
    return probed.where(might_match).select("row.*"), probed.where(~might_match).select(
        "row.*"
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a staged, narrow table has few enough rows to broadcast."""
    return table.count() <= MAX_BROADCAST_ROWS

"""Key salting for the few operations that would otherwise send all rows of a hot key to one task."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.functions import ColumnOrName
from rackledger.functions.text import fill_null
from rackledger.operators.lookup import broadcast_if_small, is_obviously_small

ROWS_PER_SALT = 1000
# Any key outside the 1,000 most frequent holds at most 0.1% of the rows.
MAX_HOT_KEYS = 1000
MAX_SALTS = 4096


def with_shard(
    rows: DataFrame,
    keys: Sequence[str],
    shard_size: int,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add a ``shard`` column that splits each key evenly into shards of up to about ``shard_size`` rows; 0 for small keys.

    The shard is a hash of the row's content, so it is deterministic across task retries. ``counts`` optionally provides
    the precomputed ``count`` of each key.
    """
    key = F.struct(*keys).alias("_key")
    counts = rows.groupBy(*keys).count() if counts is None else counts
    hot_keys = counts.select(
        key, F.ceil(F.col("count") / shard_size).alias("_shards")
    ).where("_shards > 1")
    shard = F.pmod(F.xxhash64(*rows.columns), fill_null("_shards", 1)).alias("shard")
    return (
        rows.select("*", key)
        .join(broadcast_if_small(hot_keys), "_key", "left")
        .select(*rows.columns, shard)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread: ColumnOrName,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``rows`` to distribute them across tasks.

    The salt is a hash of the ``spread`` column, and matching rows of ``table`` are replicated for each salt value.
    ``counts`` optionally provides the precomputed ``count`` of each key in ``rows``.
    """
    keys = list(keys)
    counts = rows.groupBy(*keys).count() if counts is None else counts
    hot_keys = F.broadcast(
        counts.where(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(
            *keys,
            F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS)).alias(
                "_salts"
            ),
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread), num_salts)
    )
    replicated = table.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Force a sort-merge join: a text-heavy table can be far larger than its compressed file size suggests.
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def choose_join_strategy(
    source: DataFrame, spread: ColumnOrName
) -> Callable[..., DataFrame]:
    """Return a join function for rows derived from ``source``: plain if it fits in one task, else salted by ``spread``."""
    return (
        (lambda rows, *how: rows.join(*how))
        if is_obviously_small(source)
        else partial(salted_join, spread=spread)
    )

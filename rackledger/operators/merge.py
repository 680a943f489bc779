"""Merge a batch into existing rows: insert-if-absent and upsert."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.operators.latest import null_key_discriminator
from rackledger.operators.lookup import broadcast_if_small


def find_new_rows(
    batch: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    origin: Sequence[str] = (),
    arrival: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``existing``.

    With ``origin``, a row with a null in its key conflicts only with an existing row of the same origin, i.e. with
    itself on a reload. With ``arrival``, a row also counts as new if it arrived before the existing one.
    """
    discriminator = [null_key_discriminator(keys, origin)] if origin else []
    key = F.struct(*keys, *discriminator)
    existing_keys = existing.select(
        key.alias("_stored_key"), F.struct(*arrival).alias("_stored_arrival")
    )
    conflict = key == F.col("_stored_key")
    if arrival:
        conflict &= F.col("_stored_arrival") <= F.struct(*arrival)
    return batch.join(existing_keys, conflict, "left_anti")


def find_missing_duplicates(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the multiset difference of ``batch`` and ``existing``. Rows with equal ``keys`` must be identical."""
    key = F.struct(*keys).alias("_key")
    existing_counts = existing.groupBy(key).agg(F.count("*").alias("_stored"))
    keyed = batch.select("*", key)
    surplus_keys = (
        keyed.groupBy("_key")
        .agg(F.count("*").alias("_offered"))
        .join(existing_counts, "_key")
        .where("_offered > _stored")
    )
    copy_no = F.explode(F.sequence(F.col("_stored") + 1, "_offered"))
    missing_copies = (
        keyed.join(surplus_keys, "_key")
        .dropDuplicates(["_key"])
        .withColumn("_copy_no", copy_no)
    )
    return (
        keyed.join(existing_counts, "_key", "left_anti")
        .select(batch.columns)
        .union(missing_copies.select(batch.columns))
    )


def upsert(
    existing: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Upsert a batch, keeping the entire highest-version row per key. Keys absent from the batch are retained.

    The first of ``version_cols`` is the observation time, which populates ``first_observed`` and ``last_observed``.
    Existing rows keep their version, so the merge is idempotent and independent of batch order.
    """
    df = batch.withColumns(
        {
            "first_observed": F.col(version_cols[0]),
            "last_observed": F.col(version_cols[0]),
        }
    )
    if existing is not None:
        df = df.unionByName(existing, allowMissingColumns=True)
    return _merge_by_key(df, keys, version_cols)


def apply_changes(
    existing: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Merge ``changes`` into ``existing`` and return the current state.

    ``changes`` is the union of any number of batches, each the output of ``upsert`` with no existing rows. Only rows
    with a changed key are merged. If the changed keys are small enough to broadcast, the other rows are not shuffled.
    """
    key = F.struct(*keys)
    changed_keys = broadcast_if_small(changes.select(key.alias("_key")))
    matched, unmatched = (
        existing.join(changed_keys, key == F.col("_key"), how)
        for how in ("left_semi", "left_anti")
    )
    return unmatched.unionByName(
        _merge_by_key(matched.unionByName(changes), keys, version_cols)
    )


def _merge_by_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    value_cols = [
        name
        for name in df.columns
        if name not in (*keys, "first_observed", "last_observed")
    ]
    merged = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("_winner"),
        F.min("first_observed").alias("first_observed"),
        F.max("last_observed").alias("last_observed"),
    )
    return merged.select(*keys, "_winner.*", "first_observed", "last_observed")

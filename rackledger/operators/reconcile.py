"""Reconciliation checks: referential integrity between sources and coverage of expected keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.operators.lookup import broadcast_if_small
from rackledger.operators.reshape import union_with_tag
from rackledger.session import checkpointed


def check_referential_integrity(
    parents: DataFrame,
    children: DataFrame,
    scope: Sequence[str],
    key: str,
    child_id: str,
) -> DataFrame:
    """Return one row per ``scope`` and non-null ``key`` declared by a parent or referenced by a child.

    ``finding`` is ``orphan`` if the key is only referenced, ``unused`` if it is only declared, and ``ok`` otherwise.
    Each row includes its count of distinct ``children`` and the scope's ``declared_keys`` and ``referenced_keys`` totals.
    """
    sides = {
        "parent": parents.select(*scope, key),
        "child": children.select(*scope, key, child_id),
    }
    key_stats = checkpointed(
        union_with_tag(sides, "side")
        .dropna(subset=key)
        .groupBy(*scope, key)
        .agg(
            F.bool_or(F.col("side") == "parent").alias("declared"),
            F.bool_or(F.col("side") == "child").alias("referenced"),
            F.count_distinct(child_id).alias("children"),
        )
    )
    totals = key_stats.groupBy(*scope).agg(
        *(F.count_if(flag).alias(f"{flag}_keys") for flag in ("declared", "referenced"))
    )
    finding = (
        F.when(~F.col("declared"), "orphan")
        .when(~F.col("referenced"), "unused")
        .otherwise("ok")
    )
    return key_stats.select(*scope, key, finding.alias("finding"), "children").join(
        broadcast_if_small(totals), list(scope)
    )


def compute_key_coverage(
    records: DataFrame, source_keys: Mapping[str, str]
) -> DataFrame:
    """For each target column in ``source_keys``, count the records whose ``keys`` array contains its source key.

    A key ending in ``*`` matches by prefix. Every target column gets a row, even if there are no records.
    """

    def has_key(key: str) -> Column:
        if key.endswith("*"):
            return F.exists("keys", lambda candidate: candidate.startswith(key[:-1]))
        return F.array_contains("keys", key)

    counts = records.agg(
        F.count("*").alias("total_records"),
        *(
            F.count_if(has_key(key)).alias(target)
            for target, key in source_keys.items()
        ),
    )
    return counts.unpivot(
        "total_records", list(source_keys), "target_column", "records_with_key"
    ).select(
        "target_column",
        "records_with_key",
        "total_records",
        F.when(F.col("records_with_key") > 0, "OK")
        .otherwise("MISSING")
        .alias("status"),
    )

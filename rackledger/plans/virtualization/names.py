"""Name lookups for managed objects. Reports use current names, even for historical data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.functions.text import extract_site_prefix
from rackledger.operators.latest import last_per_key
from rackledger.operators.lookup import broadcast_if_small, is_obviously_small

OBJECT_KEY = ["vcenter_uuid", "moid"]


def get_current_objects(scans: DataFrame, *columns: str) -> DataFrame:
    """Return the latest scan record for each object, selecting its key, ``scanned_at`` and ``columns``."""
    return last_per_key(
        scans.select(*OBJECT_KEY, "scanned_at", *columns), OBJECT_KEY, ["scanned_at"]
    )


def get_latest_name(
    df: DataFrame, keys: list[str], timestamp_col: str, name_col: str
) -> DataFrame:
    """Return the latest non-null ``name_col`` per key, breaking ties by name in ascending order."""
    sort_key = F.struct(-F.unix_micros(timestamp_col), F.col(name_col))
    return (
        df.where(F.col(name_col).isNotNull())
        .groupBy(keys)
        .agg(F.min_by(name_col, sort_key).alias(name_col))
    )


def build_name_lookup(df: DataFrame, scans: DataFrame, levels: list[str]) -> DataFrame:
    """Build a lookup table of current names for the moids that ``df`` references at the given levels.

    Most scanned objects are VMs, which are never looked up here. Unless the lookup is already small, it is filtered
    to the referenced objects so it can still be broadcast, which avoids shuffling ``df`` on skewed moid join keys.
    """
    name_lookup = get_current_objects(scans, "object_name").drop("scanned_at")
    if is_obviously_small(name_lookup):
        return name_lookup
    moids = F.explode(F.array(*(f"{level}_moid" for level in levels))).alias("moid")
    return name_lookup.join(
        df.select("vcenter_uuid", moids).distinct(), OBJECT_KEY, "left_semi"
    )


def with_names(df: DataFrame, scans: DataFrame, *levels: str) -> DataFrame:
    """Add a ``<level>_name`` column for each requested level: ``vcenter``, ``datacenter``, ``cluster`` or ``host``.

    Names are null for objects that were never scanned. ``cluster`` also adds ``location``, the name's site prefix.
    """
    if "vcenter" in levels:
        vcenters = get_latest_name(
            scans.where("object_type = 'vcenter'"),
            ["vcenter_uuid"],
            "scanned_at",
            "object_name",
        )
        vcenters = broadcast_if_small(
            vcenters.withColumnRenamed("object_name", "vcenter_name")
        )
        df = df.join(vcenters, "vcenter_uuid", "left")
    if child_levels := [level for level in levels if level != "vcenter"]:
        name_lookup = broadcast_if_small(build_name_lookup(df, scans, child_levels))
        for level in child_levels:
            join_keys = ["vcenter_uuid", f"{level}_moid"]
            df = df.join(
                name_lookup.toDF(*join_keys, f"{level}_name"), join_keys, "left"
            )
    return (
        df.withColumn("location", extract_site_prefix("cluster_name"))
        if "cluster" in levels
        else df
    )


def get_polled_clusters(host_polls: DataFrame, scans: DataFrame) -> DataFrame:
    """Return each cluster in a single poll with its ancestor names, preferring its polled name to its scanned name."""
    clusters = host_polls.groupBy("vcenter_uuid", "cluster_moid").agg(
        F.min("cluster_name").alias("polled_name"),
        F.min("datacenter_moid").alias("datacenter_moid"),
    )
    name = F.coalesce("polled_name", "cluster_name")
    enriched_df = with_names(clusters, scans, "vcenter", "datacenter", "cluster")
    return enriched_df.withColumns(
        {"cluster_name": name, "location": extract_site_prefix(name)}
    ).drop("polled_name")

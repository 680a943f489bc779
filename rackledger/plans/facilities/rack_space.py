"""Rollup of used and free rack units over the asset register's location hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.units import positive_or_null
from rackledger.jobs import job
from rackledger.operators.hierarchy import with_ancestor_path
from rackledger.operators.lookup import broadcast_if_small
from rackledger.session import checkpointed
from rackledger.sources.api_pages import get_current_records
from rackledger.sources.endpoints import assets
from rackledger.sources.landing import Landing

# SQL expressions evaluated per rack and summed for its location and all ancestor locations.
_RACK_METRIC_EXPRS = {
    "rack_count": "1",
    "device_count": "devices",
    "total_units": "u_height",
    "used_units": "used",
    "free_units": "greatest(nvl(u_height, 0) - used, 0)",
    "overfull_racks": "int(used > u_height)",
}


def compute_rack_usage(pages: DataFrame) -> DataFrame:
    """Return each rack's ``location_id``, ``u_height``, device count (``devices``) and occupied units (``used``)."""
    type_heights = get_current_records(
        pages, assets.DEVICE_TYPES.only("u_height")
    ).toDF("type_id", "type_height")
    usage_by_rack = (
        get_current_records(pages, assets.DEVICES.only("device_type.id", "rack.id"))
        .selectExpr("rack.id AS asset_id", "device_type.id AS type_id")
        .join(broadcast_if_small(type_heights), "type_id", "left")
        .groupBy("asset_id")
        .agg(F.count("*").alias("devices"), F.sum("type_height").alias("used"))
    )
    racks = get_current_records(
        pages, assets.RACKS.only("location.id", "u_height")
    ).join(usage_by_rack, "asset_id", "left")
    return racks.selectExpr(
        "location.id AS location_id", "u_height", "devices", "nvl(used, 0) AS used"
    )


def build_location_paths(pages: DataFrame) -> DataFrame:
    """Return each location with its ancestor path in ``trail``.

    The path starts with the location itself and stops before an unknown parent or a cycle.
    """
    locations = get_current_records(pages, assets.LOCATIONS.only("name", "parent.id"))
    locations = checkpointed(
        locations.selectExpr(
            "asset_id AS location_id", "name AS location_name", "parent.id"
        )
    )
    edges = locations.selectExpr(
        "location_id AS node", "id AS parent", "location_id AS landmark"
    )
    return with_ancestor_path(locations.drop("id"), "location_id", edges, scope=[])


@job
def rack_space_rollup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Roll up used and free rack units through the location hierarchy to show available capacity.

    Each rack counts toward its location and all ancestors. Free units are floored at zero per rack, so an overfull
    rack does not offset the free capacity of other racks.
    """
    pages = Landing(spark, landing_dir).table("api_pages")
    sum_exprs = (
        F.expr(f"sum({expr}) AS {name}") for name, expr in _RACK_METRIC_EXPRS.items()
    )
    direct_totals = compute_rack_usage(pages).groupBy("location_id").agg(*sum_exprs)
    location_paths = build_location_paths(pages)
    # Racks are pre-aggregated by location, so each ancestor path is exploded once rather than once per rack.
    rollup_totals = (
        location_paths.join(direct_totals, "location_id")
        .withColumn("location_id", F.explode("trail"))
        .groupBy("location_id")
        .agg(*(F.sum(name).alias(name) for name in _RACK_METRIC_EXPRS))
    )
    return (
        location_paths.selectExpr(
            "location_id",
            "location_name",
            "size(trail) AS depth",
            "element_at(trail, -1) AS root_id",
        )
        .join(rollup_totals, "location_id", "left")
        .fillna(0, list(_RACK_METRIC_EXPRS))
        .withColumn(
            "used_percent", 100 * F.col("used_units") / positive_or_null("total_units")
        )
    )

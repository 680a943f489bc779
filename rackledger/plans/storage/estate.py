"""Daily capacity and usage summary across all storage platforms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions import ColumnOrName, as_column
from rackledger.functions.arrays import total
from rackledger.functions.times import utc_date
from rackledger.functions.units import GB
from rackledger.jobs import job
from rackledger.operators.latest import last_per_key
from rackledger.operators.reshape import explode_with_position, union_with_tag
from rackledger.sources.api_pages import RECORD_ORDER, Endpoint, records
from rackledger.sources.endpoints import backup, hci, storage
from rackledger.sources.landing import Landing

CRITICAL_PERCENT = 95

_OBJECT_DAY_KEY = ["source", "object_id", "usage_date"]


def get_daily_readings(host_polls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the last valid ``capacity`` and ``used`` per object and day. Divide by ``per_gb`` to convert to GB."""

    def get_endpoint_readings(
        endpoint: Endpoint,
        fields: list[str],
        capacity: Column,
        used: Column,
        per_gb: int = GB,
    ) -> DataFrame:
        column_map = {
            "source": "source_host",
            "object_id": endpoint.id_column,
            "time": "fetched_at",
        }
        return _get_last_reading_per_day(
            records(pages, endpoint.only(*fields)),
            column_map,
            RECORD_ORDER,
            capacity,
            used,
            per_gb,
        )

    poll_key = ["vcenter_uuid", "collection_timestamp", "host_moid"]
    datastores = explode_with_position(host_polls, poll_key, "datastores").select(
        *poll_key, "member_no", "member.*"
    )
    pool_used = _to_decimal_size("attributes.used_capacity_bytes")
    pool_free = _to_decimal_size(total("attributes.disk_volumes.free_size_bytes"))
    readings_by_platform = {
        "datastore": _get_last_reading_per_day(
            datastores,
            {
                "source": "vcenter_uuid",
                "object_id": "moid",
                "time": "collection_timestamp",
            },
            ["collection_timestamp", "host_moid", "member_no"],
            _to_decimal_size("capacity"),
            _to_decimal_size("capacity") - _to_decimal_size("free_space"),
            GB,
        ),
        "hci": get_endpoint_readings(
            hci.HOSTS,
            ["usage_stats"],
            _to_decimal_size("usage_stats.storage_capacity"),
            _to_decimal_size("usage_stats.storage_usage"),
        ),
        "object": get_endpoint_readings(
            storage.VAULTS,
            ["usableSize", "usedLogicalSizeFromStorage"],
            _to_decimal_size("usable_size_bytes"),
            _to_decimal_size("used_logical_size_bytes"),
        ),
        "veeam": get_endpoint_readings(
            backup.REPOSITORIES,
            ["capacityGB", "freeGB"],
            _to_decimal_size("capacity_gb"),
            _to_decimal_size("capacity_gb") - _to_decimal_size("free_gb"),
            per_gb=1,
        ),
        "netbackup": get_endpoint_readings(
            backup.DISK_POOLS, ["attributes"], pool_used + pool_free, pool_used
        ),
    }
    return union_with_tag(readings_by_platform, "platform")


def _to_decimal_size(size: ColumnOrName) -> Column:
    """Cast a size to decimal to avoid floating-point error when an object is exactly at a threshold."""
    return as_column(size).try_cast("decimal(31, 12)")


def _get_last_reading_per_day(
    df: DataFrame,
    column_map: dict[str, str],
    order_cols: list[str],
    capacity: Column,
    used: Column,
    per_gb: int,
) -> DataFrame:
    readings = df.select(
        F.col(column_map["source"]).alias("source"),
        F.col(column_map["object_id"]).cast("string").alias("object_id"),
        utc_date(column_map["time"]).alias("usage_date"),
        capacity.alias("capacity"),
        used.alias("used"),
        *order_cols,
    ).where("object_id IS NOT NULL AND used IS NOT NULL AND capacity > 0")
    return (
        last_per_key(readings, _OBJECT_DAY_KEY, order_cols)
        .drop(*order_cols)
        .withColumn("per_gb", F.lit(per_gb))
    )


@job
def storage_estate_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sum the capacity and usage of datastores, hyperconverged nodes, vaults and backup storage per source and day.

    A datastore mounted by multiple hosts is counted once. Days without a reading are not forward-filled.
    """
    landing = Landing(spark, landing_dir)
    capacity_gb, used_gb = (
        F.sum(name).cast("double") / F.max("per_gb") for name in ("capacity", "used")
    )
    return (
        get_daily_readings(landing.table("host_polls"), landing.table("api_pages"))
        .groupBy("platform", "source", "usage_date")
        .agg(
            F.count("*").alias("object_count"),
            capacity_gb.alias("capacity_gb"),
            used_gb.alias("used_gb"),
            (100 * used_gb / capacity_gb).alias("used_percent"),
            F.count_if(
                F.col("used") * 100 >= F.col("capacity") * CRITICAL_PERCENT
            ).alias("critical_objects"),
        )
    )

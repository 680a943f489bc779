"""Storage array I/O statistics, derived from the cumulative counters in node dumps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackledger.functions.text import fill_null
from rackledger.jobs import job
from rackledger.operators.deltas import with_previous_counters
from rackledger.operators.lookup import broadcast_if_small
from rackledger.plans.storage.block import get_volume_pools
from rackledger.session import cached, checkpointed
from rackledger.sinks.tables import SeriesTable, SnapshotTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.iostat import (
    COUNTERS,
    DUMP_KEY,
    NODE_KEY,
    validate_dumps,
    get_latest_valid_files,
    explode_dump_objects,
    parse_dumps,
    get_valid_dumps,
    with_file_name_parts,
)
from rackledger.sources.landing import Landing

LATEST_DELTAS = SnapshotTable("iostat_latest_deltas", replace_by=NODE_KEY)
REJECTED_DUMPS = SeriesTable(
    "iostat_rejected_files", ["landed_at", "file_id"], "landed_at"
)


def filter_latest_two_timestamps(
    dumps: DataFrame, partition_cols: list[str]
) -> DataFrame:
    """Keep the dumps at the two latest distinct timestamps per partition, ranked by ``recency`` (1 or 2)."""
    # Spark applies the rank limit before the shuffle, so a long history is never shuffled into a single task.
    recency = F.dense_rank().over(
        Window.partitionBy(partition_cols).orderBy(F.desc("dump_time"))
    )
    return dumps.withColumn("recency", recency).where("recency <= 2")


def parse_latest_dumps(files: DataFrame, counters: list[str]) -> DataFrame:
    """Return each array's valid dumps at the two latest timestamps that have a valid dump.

    Parsing is expensive, so the first pass covers only the files with each array's two latest file name timestamps.
    An array's older files are parsed only if one of those timestamps has no valid dump.
    """
    array_key = ["source_host"]
    timestamp_key = ["source_host", "dump_time"]

    def get_latest_timestamps(df: DataFrame) -> DataFrame:
        return broadcast_if_small(
            filter_latest_two_timestamps(df.select(timestamp_key).distinct(), array_key)
        )

    timestamped_files = with_file_name_parts(files).where("dump_time IS NOT NULL")
    candidate_timestamps = get_latest_timestamps(timestamped_files)
    recent_dumps = checkpointed(
        get_valid_dumps(
            parse_dumps(
                timestamped_files.join(
                    candidate_timestamps, timestamp_key, "left_semi"
                ),
                counters,
            )
        )
    )
    complete_arrays = broadcast_if_small(
        get_latest_timestamps(recent_dumps).where("recency = 2").select(array_key)
    )
    older_files = timestamped_files.join(complete_arrays, array_key, "left_anti").join(
        candidate_timestamps, timestamp_key, "left_anti"
    )
    dumps = recent_dumps.unionByName(
        checkpointed(get_valid_dumps(parse_dumps(older_files, counters)))
    )
    return dumps.join(get_latest_timestamps(dumps), timestamp_key, "left_semi").select(
        dumps.columns
    )


def compute_latest_deltas(dumps: DataFrame) -> DataFrame:
    """Compute the delta since the previous dump for each object and parseable counter in a node's latest dump.

    Values missing from the previous dump are treated as 0, and a counter reset produces a negative delta.
    """
    node_window = Window.partitionBy(NODE_KEY)
    dump_pairs = (
        filter_latest_two_timestamps(dumps, NODE_KEY)
        .withColumns(
            {
                "dump_time": F.max("dump_time").over(node_window),
                "previous_time": F.min("dump_time").over(node_window),
            }
        )
        .where("previous_time < dump_time")
    )
    group_cols = [*NODE_KEY, "object_id", "dump_time", "previous_time"]
    delta_exprs = (
        F.expr(
            f"max(IF(recency = 1, {name}, NULL)) - coalesce(max(IF(recency = 2, {name}, NULL)), 0) AS {name}"
        )
        for name in COUNTERS
    )
    return (
        explode_dump_objects(dump_pairs)
        .groupBy(group_cols)
        .agg(*delta_exprs)
        .unpivot(group_cols, COUNTERS, "counter", "delta")
        .where("delta IS NOT NULL")
        .select(
            *NODE_KEY, "object_id", "counter", "delta", "dump_time", "previous_time"
        )
    )


def compute_volume_iops(dumps: DataFrame) -> DataFrame:
    """Compute read and write IOPS per volume and node since the node's previous dump.

    Volumes that are new, or whose counters are unparseable or were reset between the dumps, are excluded.
    """
    counters = ["ro", "wo"]
    volumes = with_previous_counters(
        explode_dump_objects(dumps, counters),
        NODE_KEY,
        "object_id",
        "dump_time",
        counters,
        polls=dumps,
    )
    elapsed_seconds = (
        F.unix_micros("dump_time") - F.unix_micros("previous_time")
    ) / 1_000_000
    return volumes.where("ro >= previous.ro AND wo >= previous.wo").select(
        *DUMP_KEY,
        F.col("object_id").alias("vdisk_name"),
        (F.expr("ro - previous.ro") / elapsed_seconds).alias("read_iops"),
        (F.expr("wo - previous.wo") / elapsed_seconds).alias("write_iops"),
    )


@job
def iostat_latest_deltas(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute counter deltas between each node's two latest dumps and overwrite that node's stored deltas.

    All files are validated, and malformed or misnamed ones are quarantined. Objects are parsed only from the selected
    files.
    """
    files = Landing(spark, landing_dir).files("iostat")
    validated = validate_dumps(files)
    rejected = validated.where("problem IS NOT NULL").select(
        *REJECTED_DUMPS.keys, "source_host", "file_name", "problem", "file_text"
    )
    with cached(validated):
        latest_file_ids = broadcast_if_small(
            filter_latest_two_timestamps(
                get_latest_valid_files(validated), NODE_KEY
            ).select("file_id")
        )
        dumps = parse_dumps(files.join(latest_file_ids, "file_id", "left_semi")).select(
            *DUMP_KEY, "objects"
        )
        batches = {
            LATEST_DELTAS: compute_latest_deltas(dumps),
            REJECTED_DUMPS: rejected,
        }
        return Warehouse(spark, warehouse_dir).load(batches)[LATEST_DELTAS]


@job
def iostat_newest_dumps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Parse the dumps at each array's two latest timestamps into typed counter rows."""
    counters = ["ro", "wo", "rb", "wb", "re", "we", "rl", "wl"]
    return explode_dump_objects(
        parse_latest_dumps(Landing(spark, landing_dir).files("iostat"), counters),
        counters,
    )


@job
def pool_io_rates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute read and write IOPS per storage pool over the full dump history.

    Each volume is attributed to the pool it was last listed in, or to ``unknown`` if there is none.
    """
    landing = Landing(spark, landing_dir)
    volume_files = landing.files("iostat").where(F.col("file_name").startswith("Nv_"))
    dumps = checkpointed(get_valid_dumps(parse_dumps(volume_files, ["ro", "wo"])))
    pools = broadcast_if_small(
        get_volume_pools(landing.table("api_pages"), ["source_host"])
    )
    return (
        compute_volume_iops(dumps)
        .join(pools, ["source_host", "vdisk_name"], "left")
        .groupBy(
            "source_host",
            fill_null("pool_name", "unknown").alias("pool_name"),
            "dump_time",
        )
        .agg(
            F.count_distinct("vdisk_name").alias("volume_count"),
            F.sum("read_iops").alias("read_iops"),
            F.sum("write_iops").alias("write_iops"),
        )
    )

"""Read the landing zone, the directory where collectors and operators write the warehouse's raw inputs."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rackledger.folders import exists
from rackledger.operators.latest import get_latest_snapshot, filter_at_timestamps
from rackledger.sinks.indexed import PollIndex, get_poll_index
from rackledger.sinks.tables import SeriesTable, open_table, find_series_table
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.raw_files import RAW_LAYOUTS, RAW_SCHEMA, RawLayout

SAN_COUNTERS = [
    "in_octets",
    "out_octets",
    "in_frames",
    "out_frames",
    "crc_errors",
    "class_3_discards",
    "link_failures",
    "loss_of_signal",
    "loss_of_sync",
    "invalid_transmission_words",
]

SCHEMAS = {
    # One row per counter series, host or VM, and vCenter poll.
    "perf_series": """
        vcenter_uuid string, entity_moid string, entity_type string, collection_timestamp timestamp, series_no int,
        counter_id bigint, instance string, window_start timestamp, interval_seconds int,
        sample_values array<bigint>, landed_at timestamp""",
    # The catalog of performance counters.
    "perf_counters": """
        counter_id bigint, counter_group string, short_name string, rollup_type string, unit_key string,
        unit_scale int""",
    # One row per host and poll.
    "host_polls": """
        vcenter_uuid string, host_moid string, collection_timestamp timestamp, datacenter_moid string,
        cluster_moid string, cluster_name string, host_name string,
        hardware struct<vendor: string, model: string, uuid: string, memory_size: bigint, cpu_mhz: int,
                        num_cpu_pkgs: int, num_cpu_cores: int, num_cpu_threads: int>,
        runtime struct<connection_state: string, power_state: string, in_maintenance_mode: boolean,
                       in_quarantine_mode: boolean, boot_time: timestamp, health_info: string>,
        quick_stats struct<cpu_usage_mhz: int, memory_usage_mb: int, uptime_seconds: int>,
        datastores array<struct<moid: string, name: string, kind: string, capacity: bigint, free_space: bigint,
                                accessible: boolean>>,
        landed_at timestamp""",
    # One row per VM and poll.
    "vm_polls": """
        vcenter_uuid string, vm_moid string, collection_timestamp timestamp, datacenter_moid string,
        cluster_moid string, host_moid string,
        config struct<name: string, template: boolean, instance_uuid: string, num_cpu: int, memory_size_mb: int,
                      guest_full_name: string, vm_path_name: string, annotation: string>,
        runtime struct<power_state: string, boot_time: timestamp, max_cpu_usage: int>,
        quick_stats struct<cpu_usage_mhz: int, guest_memory_mb: int>,
        disk_usage struct<committed: bigint, uncommitted: bigint>,
        datastores array<struct<moid: string, name: string>>,
        landed_at timestamp""",
    # One row per managed object and vCenter discovery scan.
    "inventory_scans": """
        vcenter_uuid string, moid string, scanned_at timestamp, object_type string, object_name string,
        parent_moid string, folder_moid string, object_uuid string, object_state string, in_maintenance boolean,
        is_template boolean,
        cluster_config struct<num_hosts: int, total_cpu_mhz: bigint, total_memory: bigint, ha_enabled: boolean,
                              drs_enabled: boolean, drs_behavior: string, dpm_enabled: boolean>,
        landed_at timestamp""",
    # One row of cumulative counters per fabric switch port and poll.
    "san_port_counters": f"""
        switch_host string, port_name string, collection_timestamp timestamp,
        {", ".join(f"{counter} bigint" for counter in SAN_COUNTERS)}, landed_at timestamp""",
    # One row per monitored host (e.g. a network device or power strip) and poll, with the host's items.
    "monitor_polls": """
        hostid bigint, collection_timestamp timestamp, host_name string, group_name string, host_status int,
        host_tags array<struct<tag: string, value: string>>,
        host_items array<struct<itemid: bigint, name: string, lastvalue: string, units: string, lastclock: bigint,
                                status: int, state: int>>,
        landed_at timestamp""",
    # One row per vendor API response.
    "api_pages": """
        page_id bigint, endpoint string, source_host string, fetched_at timestamp, landed_at timestamp,
        http_status int, body string""",
    # One row per file sent by a remote site.
    "landed_files": """
        file_id bigint, file_kind string, source_host string, file_name string, produced_at timestamp,
        landed_at timestamp, file_text string""",
    # Reference tables maintained by operators.
    "customer_aliases": """
        crm_accountid string, crm_account_name string, canonical_customer_key string, vm_customer_label string,
        notes string, alias_source string, created_at timestamp, updated_at timestamp""",
    "product_mappings": "productid string, layer string, page_key string, entered_by string",
    "service_pages": "page_key string, category_label string, gui_tab_binding string, resource_unit string",
}


@dataclass(frozen=True)
class Landing:
    """Reader for a landing directory that stores each input as ``<name>.parquet``, either a file or a directory.

    API pages and site files may instead be stored in their raw format; see ``rackledger.sources.raw_files``. The root
    may also be a warehouse with tables named after the inputs, so that reports can run on all deliveries.

    Attributes:
        landed_from: Inclusive lower bound on ``landed_at``.
        landed_before: Exclusive upper bound on ``landed_at``.
    """

    spark: SparkSession
    root: str
    landed_from: datetime | None = None
    landed_before: datetime | None = None

    def table(self, name: str) -> DataFrame:
        """Read an input with its declared schema."""
        if layout := self._raw_layout(name):
            return self._due(
                layout.to_rows(
                    self.spark.read.format("binaryFile").load(layout.pattern(self.root))
                )
            )
        if (
            not self._is_landed(name)
            and (stored_df := open_table(self._warehouse, name)) is not None
        ):
            return self._as_landed(name, stored_df)
        return self._due(
            self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.root}/{name}.parquet")
        )

    def newest(self, name: str, scope: Sequence[str] = ("vcenter_uuid",)) -> DataFrame:
        """Return an input's rows from the latest poll of each source, using the warehouse's poll index if available."""
        if index := self._poll_index(name, scope):
            return self.at(name, index.newest(self._warehouse, scope))
        return get_latest_snapshot(self.table(name), scope)

    def polls(self, name: str, source_columns: Sequence[str]) -> DataFrame:
        """Return an input's distinct polls by source and timestamp, using the warehouse's poll index if available."""
        if index := self._poll_index(name, source_columns):
            return index.polls(self._warehouse)
        return (
            self.table(name).select(*source_columns, "collection_timestamp").distinct()
        )

    def at(self, name: str, timestamps_df: DataFrame) -> DataFrame:
        """Return an input's rows at the given distinct timestamps. Warehouse reads are pruned to the matching days."""
        if table := self._stored_series(name):
            return self._as_landed(name, table.at(self._warehouse, timestamps_df))
        return filter_at_timestamps(self.table(name), timestamps_df)

    def deliveries(self, cutoffs: Iterable[datetime]) -> list["Landing"]:
        """Split the landing zone into deliveries by ``landed_at``. Inputs without that column are not filtered."""
        bounds = pairwise([None, *sorted(cutoffs), None])
        return [
            replace(self, landed_from=start, landed_before=end) for start, end in bounds
        ]

    def files(self, file_kind: str) -> DataFrame:
        """Return the site files of the given kind."""
        return self.table("landed_files").where(F.col("file_kind") == file_kind)

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read an input as a file stream, oldest files first."""
        reader = self.spark.readStream
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        if layout := self._raw_layout(name):
            return layout.to_rows(
                reader.format("binaryFile")
                .schema(RAW_SCHEMA)
                .load(layout.pattern(self.root))
            )
        # The braces turn the path into a glob. A non-glob streaming path must be a directory.
        return reader.schema(SCHEMAS[name]).parquet(f"{self.root}/{{{name}.parquet}}")

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.root)

    def _is_landed(self, name: str) -> bool:
        return exists(self.spark, f"{self.root}/{name}.parquet")

    def _stored_series(self, name: str) -> SeriesTable | None:
        return (
            None if self._is_landed(name) else find_series_table(self._warehouse, name)
        )

    def _poll_index(self, name: str, source_columns: Sequence[str]) -> PollIndex | None:
        if (
            self.landed_from
            or self.landed_before
            or not (table := self._stored_series(name))
        ):
            return None
        index = get_poll_index(name, source_columns, table.time)
        return index if index.exists(self._warehouse) else None

    def _as_landed(self, name: str, stored_df: DataFrame) -> DataFrame:
        return self._due(stored_df.select(StructType.fromDDL(SCHEMAS[name]).names))

    def _due(self, df: DataFrame) -> DataFrame:
        if self.landed_from and "landed_at" in df.columns:
            df = df.where(F.col("landed_at") >= self.landed_from)
        if self.landed_before and "landed_at" in df.columns:
            df = df.where(F.col("landed_at") < self.landed_before)
        return df

    def _raw_layout(self, name: str) -> RawLayout | None:
        layout = RAW_LAYOUTS.get(name)
        if layout is None or self._is_landed(name):
            return None
        return layout if exists(self.spark, f"{self.root}/{layout.folder}") else None

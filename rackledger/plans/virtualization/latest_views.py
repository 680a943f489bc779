"""Materialized latest-state views that dashboards query instead of the full history."""

import functools
import json
import logging
import threading
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.units import to_readable_units
from rackledger.jobs import job
from rackledger.operators.latest import last_per_key, filter_at_timestamps
from rackledger.operators.reshape import union_all
from rackledger.plans.virtualization.counters import SERIES_KEY, CounterSeries
from rackledger.plans.virtualization.inventory import (
    build_host_inventory,
    build_vm_inventory,
)
from rackledger.plans.virtualization.metrics import (
    HOST_METRICS,
    VM_METRICS,
    compute_host_metrics,
    compute_vm_metrics,
)
from rackledger.plans.virtualization.names import (
    OBJECT_KEY,
    get_current_objects,
    get_polled_clusters,
    with_names,
)
from rackledger.plans.virtualization.polls import (
    HOST_POLL_KEY,
    VM_POLL_KEY,
    flatten_host_polls,
    host_placements,
    newest_poll,
    vm_placements,
)
from rackledger.plans.virtualization.rollups import datacenter_metrics, rollup_hosts
from rackledger.plans.virtualization.summaries import (
    CLUSTER_KEY,
    summarize_clusters,
    summarize_datacenters,
)
from rackledger.session import run_concurrently
from rackledger.sinks.exports import JsonExport
from rackledger.sinks.parts import TableNotFoundError
from rackledger.sinks.tables import SnapshotTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing

log = logging.getLogger(__name__)

Input = TypeVar("Input")

# Each version records the results of one refresh of all views.
REFRESH_LOG = JsonExport("view_refresh_log")
_LOG_COLUMNS = ("view_name", "status", "duration_ms", "refreshed_at")
# Each release's note is a manifest that maps every view to its version at the end of that refresh.
_RELEASES_DIR = "_view_releases"


def _lazy(factory: Callable[[], Input]) -> Callable[[], Input]:
    factory, lock = functools.cache(factory), threading.Lock()

    def get_value() -> Input:
        with lock:
            return factory()

    return get_value


def carried_over(
    warehouse: Warehouse,
    name: str,
    landed: DataFrame,
    reduce: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Union the landed rows with the state table ``name``, apply ``reduce``, and write the result back."""
    table = SnapshotTable(name)
    previous_state = table.read_if_present(warehouse)
    return warehouse.write(
        table,
        reduce(
            landed if previous_state is None else landed.unionByName(previous_state)
        ),
    )


class LatestViews:
    """Builds the eight latest-state views over all data loaded into a warehouse so far.

    The warehouse stores each vCenter's latest poll of each input, and the current names. A refresh merges the landing
    directory into these small state tables and builds every view from them. The directory therefore only needs to
    contain the new batch, and vCenters missing from that batch remain in the views.

    Each state table is updated lazily on first access, so a corrupt input fails only the views
    that depend on it.
    """

    def __init__(
        self, landing: Landing, warehouse: Warehouse, per_vcenter: bool = True
    ):
        merge_state = functools.partial(carried_over, warehouse)

        def load_latest(name: str, keys: list[str]) -> DataFrame:
            state = merge_state(
                f"newest_{name}",
                landing.newest(name),
                lambda df: newest_poll(df).dropDuplicates(keys),
            )
            return state if per_vcenter else newest_poll(state, per_vcenter=False)

        def load_series() -> CounterSeries:
            catalog = landing.table("perf_counters")
            return replace(
                CounterSeries.from_tables(
                    load_latest("perf_series", SERIES_KEY), catalog
                ),
                has_repeats=False,
            )

        def load_objects() -> DataFrame:
            columns = ["object_type", "object_name", "parent_moid"]
            scans = landing.table("inventory_scans").select(
                *OBJECT_KEY, "scanned_at", *columns
            )
            return merge_state(
                "newest_objects", scans, lambda df: get_current_objects(df, *columns)
            )

        def load_cluster_names() -> DataFrame:
            keys = ["vcenter_uuid", "cluster_moid", "cluster_name"]
            order_by = ["collection_timestamp"]
            polls = landing.table("host_polls").select(*keys, *order_by)
            return merge_state(
                "polled_cluster_names",
                polls,
                lambda df: last_per_key(df, keys, order_by),
            )

        self._landing = landing
        self._warehouse = warehouse
        self._host_polls = _lazy(lambda: load_latest("host_polls", HOST_POLL_KEY))
        self._vm_polls = _lazy(lambda: load_latest("vm_polls", VM_POLL_KEY))
        self._series = _lazy(load_series)
        self._objects = _lazy(load_objects)
        self._cluster_names = _lazy(load_cluster_names)

    def views(self) -> dict[str, Callable[[], DataFrame]]:
        """Return the builder function for each view, keyed by view name."""
        return {
            "datacenter_latest": self._datacenters,
            "datacenter_metrics_latest": self._datacenter_metrics,
            "cluster_latest": self._clusters,
            "cluster_metrics_latest": self._cluster_metrics,
            "host_latest": lambda: build_host_inventory(
                self._host_polls(), self._objects(), self._cluster_names()
            ),
            "host_metrics_latest": self._host_metrics,
            "vm_latest": lambda: build_vm_inventory(self._vm_polls(), self._objects()),
            "vm_metrics_latest": self._vm_metrics,
        }

    def _named(self, df: DataFrame, *levels: str) -> DataFrame:
        return with_names(df, self._objects(), "vcenter", *levels)

    def _datacenters(self) -> DataFrame:
        return self._named(
            summarize_datacenters(
                self._objects(), flatten_host_polls(self._host_polls())
            )
        )

    def _clusters(self) -> DataFrame:
        return self._named(
            summarize_clusters(self._objects(), flatten_host_polls(self._host_polls()))
        )

    def _datacenter_metrics(self) -> DataFrame:
        return self._named(
            datacenter_metrics(self._host_polls(), self._vm_polls(), self._series()),
            "datacenter",
        )

    def _cluster_metrics(self) -> DataFrame:
        rollup = rollup_hosts(
            self._host_polls(), self._vm_polls(), self._series(), "cluster"
        )
        return rollup.join(
            get_polled_clusters(self._host_polls(), self._objects()), CLUSTER_KEY
        )

    def _host_metrics(self) -> DataFrame:
        placements = self._placements("host_polls", self._host_polls(), host_placements)
        metrics = compute_host_metrics(self._series(), list(HOST_METRICS)).join(
            placements, HOST_POLL_KEY, "left"
        )
        return self._named(metrics, "datacenter", "cluster", "host")

    def _vm_metrics(self) -> DataFrame:
        placements = self._placements("vm_polls", self._vm_polls(), vm_placements)
        metrics = compute_vm_metrics(self._series(), list(VM_METRICS)).join(
            placements, VM_POLL_KEY, "left"
        )
        return self._named(metrics, "datacenter", "cluster", "host")

    def _placements(
        self,
        name: str,
        latest_polls: DataFrame,
        get_placements: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return placements as of the latest counter poll, which may lag behind the ``latest_polls`` of ``name``.

        Placements from ``latest_polls`` are retained too, for counters that arrive in the next batch.
        """
        poll_key = ["vcenter_uuid", "collection_timestamp"]
        counter_polls = self._series().rows.select(poll_key).distinct()
        retained_polls = counter_polls.union(latest_polls.select(poll_key)).distinct()
        placements = get_placements(
            self._landing.at(name, counter_polls).union(latest_polls)
        )
        return carried_over(
            self._warehouse,
            f"placed_{name}",
            placements,
            lambda df: filter_at_timestamps(df, retained_polls).distinct(),
        )


class PublishedViews:
    """A consistent snapshot of the views, by name, as of the last completed refresh. Unaffected by later refreshes."""

    def __init__(self, warehouse: Warehouse):
        releases = warehouse.versions(_RELEASES_DIR)
        release = releases.current()
        self._warehouse = warehouse
        self._versions = json.loads(releases.note(release)) if release else {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._versions:
            raise TableNotFoundError(self._warehouse.path(name))
        return SnapshotTable(name).read(
            self._warehouse, self._warehouse.path(f"{name}/{self._versions[name]}")
        )


@dataclass(frozen=True)
class RefreshResult:
    """The result of refreshing one view, and its currently published rows, if any."""

    view_name: str
    status: str
    duration_ms: int
    refreshed_at: datetime
    published: DataFrame | None


def refresh_views(
    warehouse: Warehouse, views: Mapping[str, Callable[[], DataFrame]]
) -> list[RefreshResult]:
    """Rebuild and publish every view, with sizes also converted to GB and GHz, and log each result.

    A failed view keeps its previous rows and does not block the others. ``PublishedViews`` sees all updates atomically.
    """

    def refresh_view(name: str) -> RefreshResult:
        table = SnapshotTable(name)
        start_time = time.monotonic()
        try:
            df = views[name]()
            status, published = "SUCCESS", warehouse.write(
                table, df.withColumns(to_readable_units(df.columns))
            )
        except Exception as error:
            log.exception("view %s was not refreshed", name)
            cause = (str(error).strip() or type(error).__name__).splitlines()[0]
            status, published = f"ERROR: {cause}", table.read_if_present(warehouse)
        result = RefreshResult(
            name,
            status,
            int((time.monotonic() - start_time) * 1000),
            datetime.now(UTC),
            published,
        )
        log.info(
            "view %s: %s after %d ms, at %s",
            name,
            status,
            result.duration_ms,
            result.refreshed_at.isoformat(),
        )
        return result

    results = run_concurrently(warehouse.spark, refresh_view, views)
    manifest = {
        name: version.rpartition("/")[2]
        for name in views
        if (version := warehouse.versions(name).current())
    }
    releases = warehouse.versions(_RELEASES_DIR)
    releases.commit(releases.upcoming(), json.dumps(manifest))
    log_entries = pa.Table.from_pylist(
        [{name: getattr(result, name) for name in _LOG_COLUMNS} for result in results]
    )
    warehouse.store(
        REFRESH_LOG, warehouse.spark.createDataFrame(log_entries).coalesce(1)
    )
    return results


@job
def latest_views_refresh(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    per_vcenter: bool = True,
) -> DataFrame:
    """Rebuild and publish the eight latest-state dashboard views, continuing if any of them fails.

    If ``per_vcenter`` is false, only the latest poll across all vCenters is shown. Returns each view's status and size.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    latest_views = LatestViews(Landing(spark, landing_dir), warehouse, per_vcenter)
    empty_df = spark.range(0).selectExpr("string(id) AS vcenter_uuid")
    return union_all(
        (empty_df if result.published is None else result.published).select(
            F.lit(result.view_name).alias("view_name"),
            F.lit(result.status).alias("status"),
            F.count("*").alias("row_count"),
            F.count_distinct("vcenter_uuid").alias("vcenter_count"),
        )
        for result in refresh_views(warehouse, latest_views.views())
    )

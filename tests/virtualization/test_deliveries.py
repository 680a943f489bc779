"""Tests for warehouse tables that are loaded incrementally, one delivery at a time."""

from random import Random

import pyarrow.parquet as pq
import pytest

from rackledger.jobs import load_job_sql
from rackledger.plans.virtualization.changes import VERSIONS, vm_change_history
from rackledger.plans.virtualization.completeness import poll_completeness
from rackledger.plans.virtualization.counters import CPU_USAGE
from rackledger.plans.virtualization.deliveries import (
    CURRENT_ENTITIES,
    POLL_TABLES,
    SERIES_STATISTICS,
    warehouse_delivery_cycle,
)
from rackledger.plans.virtualization.health import host_health_status
from rackledger.plans.virtualization.rankings import top_vms_by_memory
from rackledger.sources.landing import Landing
from tests.builders import at, host, make_scanned_object, series, vm
from tests.support import assert_same_rows, corrupt_data_files, rows, run_sql, stopping


def test_delivery_cycle_handles_split_polls_missing_vcenters_and_retries(
    spark, land, warehouse
):
    first_landing = land(
        host_polls=[host("host-1", 0, vcenter="other", cluster_name="Polled")],
        vm_polls=[
            vm("vm-1", 0),
            vm("vm-1", 15),
            vm("vm-template", 30, config={"template": True}),
        ],
        perf_series=[
            series("vm-1", 9999, [1], 0),
            series("vm-1", CPU_USAGE, [10], 15),
            series("vm-1", 2, [1], 5),
        ],
        inventory_scans=[
            make_scanned_object("vm-1", "vm", minute=10, object_name="newer")
        ],
    )
    second_landing = land(
        perf_series=[series("vm-1", CPU_USAGE, [20, None, 60], 15, window_start=at(-5))]
        * 2,
        inventory_scans=[
            make_scanned_object("vm-1", "vm", object_name="older"),
            make_scanned_object("cl", "cluster", object_name="Scanned"),
        ],
    )
    rows_before_failure = rows(
        warehouse_delivery_cycle(spark, first_landing, warehouse.root, cuts=())
    )
    with stopping(after=SERIES_STATISTICS):
        warehouse_delivery_cycle(spark, second_landing, warehouse.root, cuts=())
    assert rows(CURRENT_ENTITIES.read(warehouse)) == rows_before_failure
    assert rows(
        warehouse_delivery_cycle(spark, second_landing, warehouse.root, cuts=())
    ) == [
        (
            "other",
            "host",
            "host-1",
            at(0),
            None,
            "Polled",
            None,
            None,
            None,
            None,
            1,
            0,
        ),
        (
            "vc",
            "vm",
            "vm-1",
            at(15),
            "newer",
            "Scanned",
            at(-5),
            at(10),
            30.0,
            None,
            2,
            4,
        ),
    ]


def test_incremental_load_and_latest_poll_query_skip_unaffected_partitions(
    spark, land, warehouse
):
    def make_delivery(minute, vcenter="vc"):
        return {
            "host_polls": [host("host-1", minute, vcenter)],
            "vm_polls": [vm("vm-1", minute, vcenter)],
            "perf_series": [
                series("vm-1", CPU_USAGE, [minute, minute], minute, vcenter)
            ],
        }

    warehouse_delivery_cycle(
        spark,
        land(land(**make_delivery(-3000)), **make_delivery(-3000, "idle")),
        warehouse.root,
        cuts=(),
    )
    corrupt_data_files(warehouse.root, day="2025-06-28")
    # This interrupted load is never retried, so the next load must count the rows it already wrote.
    with stopping(after=SERIES_STATISTICS):
        warehouse_delivery_cycle(
            spark, land(**make_delivery(-15)), warehouse.root, cuts=()
        )
    entities_df = warehouse_delivery_cycle(
        spark, land(**make_delivery(15)), warehouse.root, cuts=()
    )
    columns = ["vcenter_uuid", "cpu_usage_avg", "stored_polls", "stored_samples"]
    assert rows(entities_df.where("entity_type = 'vm'"), *columns) == [
        ("idle", -3000, 1, 2),
        ("vc", 15, 3, 6),
    ]
    corrupt_data_files(warehouse.root, day="2025-06-30")
    assert rows(
        Landing(spark, warehouse.root).newest("perf_series", scope=[]), "sample_values"
    ) == [([15, 15],)]


def test_reports_match_between_warehouse_and_landing_area(spark, warehouse, test_data):
    landing = str(test_data / "sf0.001")
    entities_df = warehouse_delivery_cycle(
        spark, landing, warehouse.root, cuts=[at(100)]
    )
    assert_same_rows(
        entities_df, run_sql(load_job_sql(warehouse_delivery_cycle), landing)
    )
    for report in (host_health_status, top_vms_by_memory):
        assert_same_rows(report(spark, warehouse.root), report(spark, landing))
    for table in POLL_TABLES:
        corrupt_data_files(warehouse.path(table.name))
    assert_same_rows(
        poll_completeness(spark, warehouse.root),
        run_sql(load_job_sql(poll_completeness), landing),
    )


def test_poll_completeness_requires_hosts_vms_and_counters(spark, land):
    landing = land(
        host_polls=[host("host-1", minute) for minute in (-30, -15, -15, 15)],
        vm_polls=[vm("vm-1", -15), vm("vm-1", 15)],
        perf_series=[series("vm-1", CPU_USAGE, [], -15)],
    )
    assert rows(poll_completeness(spark, landing).drop("vcenter_uuid")) == [
        (at(-30), True, False, False, None, None),
        (at(-15), True, True, True, 15, at(-15)),
        (at(15), True, True, False, 30, at(-15)),
    ]


def test_change_history_forward_fills_nulls_and_creates_version_per_change(spark, land):
    polls = [
        vm("vm-1", -30, host_moid=None),
        vm("vm-1", -15, host_moid="a"),
        vm("vm-1", 0, host_moid=None, config=None),
        vm("vm-1", 45, host_moid="b", runtime={"power_state": "poweredOff"}),
        vm("vm-1", 60, host_moid="a"),
        vm("vm-gone", 0),
        vm("vm-1", 75, config={"template": True}),
    ]
    result = vm_change_history(spark, land(vm_polls=polls * 2))
    columns = [
        "valid_from",
        "valid_to",
        "last_seen",
        "poll_count",
        "host_moid",
        "changed_columns",
        "is_current",
    ]
    assert [row[1:] for row in rows(result, "vm_moid", "version_no", *columns)] == [
        (1, at(-30), at(-15), at(-30), 1, None, "", False),
        (2, at(-15), at(45), at(0), 2, "a", "host_moid", False),
        (3, at(45), at(60), at(45), 1, "b", "host_moid,power_state", False),
        (4, at(60), None, at(60), 1, "a", "host_moid,power_state", True),
        (1, at(0), None, at(0), 1, "host-1", "", False),
    ]


def test_change_history_recovers_polls_stored_by_interrupted_run(
    spark, land, warehouse
):
    def load_poll(minute, host_moid):
        return vm_change_history(
            spark,
            land(vm_polls=[vm("vm-1", minute, host_moid=host_moid)]),
            warehouse.root,
        )

    load_poll(-3000, "a")
    with stopping(before=VERSIONS):
        load_poll(-15, "b")
    assert rows(load_poll(15, "a"), "version_no", "host_moid", "poll_count") == [
        (1, "a", 1),
        (2, "b", 1),
        (3, "a", 1),
    ]


def test_incremental_change_history_with_late_and_duplicate_polls_matches_full_load(
    spark, land, warehouse, test_data
):
    source_dir, rng = test_data / "sf0.001", Random(1)
    early_polls, recent_polls, late_polls = [], [], []
    for poll in pq.read_table(source_dir / "vm_polls.parquet").to_pylist():
        (
            late_polls
            if rng.random() < 0.2
            else early_polls if poll["collection_timestamp"] < at(60) else recent_polls
        ).append(poll)
    for delivery in (early_polls, recent_polls, [], late_polls + recent_polls[:9]):
        result = vm_change_history(spark, land(vm_polls=delivery), warehouse.root)
    assert_same_rows(result, run_sql(load_job_sql(vm_change_history), source_dir))

"""Tests for rankings, KPI tiles, listings and rollups on a small fleet with hand-computed expected values."""

import pytest

from rackledger.plans.virtualization import listings, panels, rankings, rollups
from rackledger.plans.virtualization.counters import (
    CPU_USAGE,
    CPU_UTILIZATION,
    MEMORY_USAGE,
    NET_USAGE,
)
from tests.builders import GB, at, datastore, host, make_scanned_object, series, vm
from tests.support import rows


@pytest.fixture
def fleet(land):
    """Write landing data for two vCenters, with every row duplicated.

    One vCenter has a busy datacenter and a datacenter with no counter samples. The other has stopped reporting.
    """
    small_hardware = {
        "num_cpu_cores": 5,
        "cpu_mhz": 201,
        "memory_size": 20 * GB + GB // 8,
    }
    maintenance_runtime = {
        "connection_state": "disconnected",
        "in_maintenance_mode": True,
    }
    hosts = [
        host("host-gone", 0),
        host(
            "host-1",
            15,
            cpu_used=30_000,
            host_name="b",
            datastores=[datastore("shared", 100, 40)],
        ),
        host(
            "host-2",
            15,
            host_name="B",
            cluster_name="Polled",
            datastores=[datastore("shared", 100, 70)],
        ),
        host(
            "host-3",
            15,
            cluster_moid="quiet",
            datacenter_moid="cold",
            hardware=small_hardware,
            runtime=maintenance_runtime,
        ),
        host(
            "host-1",
            0,
            vcenter="stopped",
            cluster_moid=None,
            datacenter_moid=None,
            runtime=None,
        ),
    ]
    vms = [
        vm("vm-gone", 0),
        vm("vm-1", 15),
        vm("vm-2", 15, host_moid="host-2", runtime=None),
        vm("vm-template", 15, config={"template": True}),
        vm("vm-1", 0, vcenter="stopped", config={"name": "far"}),
    ]
    counters = [
        series("host-1", CPU_USAGE, [9900], 15),
        series("host-1", CPU_USAGE, [1000, 3000], 15),
        series("host-1", CPU_USAGE, [None], 15),
        series("host-2", CPU_USAGE, [6000], 15),
        series("host-2", MEMORY_USAGE, [2500], 15),
        series("host-1", NET_USAGE, [8], 15),
        series("host-2", NET_USAGE, [4], 15),
        series("host-2", CPU_UTILIZATION, [10, 20], 15, instance="0"),
        series("host-2", CPU_UTILIZATION, [5], 15, instance="1"),
        series("vm-1", MEMORY_USAGE, [100], 15),
        series("vm-2", CPU_USAGE, [7], 15),
        series("vm-1", CPU_USAGE, [7], 0, vcenter="stopped"),
    ]
    scans = [
        make_scanned_object("Main", "vcenter"),
        make_scanned_object("dc", "datacenter", "Main", object_name="Busy"),
        make_scanned_object("cold", "datacenter", "Main", object_name="Silent"),
        make_scanned_object("bare", "datacenter", "Main", object_name="Annex"),
        make_scanned_object("cl", "cluster", "dc", object_name="A-1"),
        make_scanned_object("quiet", "cluster", "cold", object_name="B-1"),
        make_scanned_object("host-2", "host", "cl"),
    ]
    return land(
        host_polls=hosts * 2,
        vm_polls=vms * 2,
        perf_series=counters * 2,
        inventory_scans=scans * 2,
    )


def test_cpu_rankings_default_missing_usage_to_zero_for_hosts_and_nulls_last_for_vms(
    spark, fleet
):
    assert rows(rankings.top_cpu_consumers(spark, fleet, top_hosts=3)) == [
        ("cluster", 1, "vc", "cl", 40.0),
        ("cluster", 2, "vc", "quiet", 0.0),
        ("host", 1, "vc", "host-2", 15.0),
        ("host", 2, "stopped", "host-1", 0.0),
        ("host", 3, "vc", "host-1", 0.0),
        ("vm", 1, "stopped", "vm-1", 7.0),
        ("vm", 2, "vc", "vm-2", 7.0),
        ("vm", 3, "vc", "vm-1", None),
    ]


def test_cpu_rankings_distinguish_nearly_equal_averages(spark, land):
    counters = [
        series(moid, CPU_USAGE, [1] + [0] * num_zeros)
        for moid, num_zeros in [("vm-1", 400_000), ("vm-2", 399_999)]
    ]
    result = rankings.top_cpu_consumers(spark, land(perf_series=counters))
    assert rows(result, "rank_no", "moid") == [(1, "vm-2"), (2, "vm-1")]


def test_name_filters_apply_before_ranking(spark, fleet):
    result = rankings.top_cpu_consumers(
        spark, fleet, host_names=["b"], vm_names=["vm-1"], cluster_names=["B-1"]
    )
    assert rows(result, "rank_no", "vcenter_uuid", "moid") == [
        (1, "vc", moid) for moid in ("host-1", "quiet", "vm-1")
    ]
    assert rows(
        rankings.top_vms_by_memory(spark, fleet, top=1, vm_names=["far"]), "vm_name"
    ) == [("far",)]
    assert rows(
        rankings.cluster_usage_ranking(spark, fleet, cluster_names=["B-1"]), "cpu_rank"
    ) == [(1,)]


def test_clusters_without_samples_rank_last(spark, fleet):
    assert rows(rankings.cluster_usage_ranking(spark, fleet).drop("vcenter_uuid")) == [
        ("cl", "Main", "A", "A-1", 2, 2, 40.0, 25.0, 1, 1),
        ("quiet", "Main", "B", "B-1", 1, 0, None, None, 2, 2),
    ]


def test_kpis_use_latest_poll_per_vcenter(spark, fleet):
    assert rows(rankings.fleet_kpis(spark, fleet)) == [
        ("ALL", 3, 2, 4, 2, 1, 3, 2),
        ("stopped", 0, 0, 1, 0, 0, 1, 1),
        ("vc", 3, 2, 3, 2, 1, 2, 1),
    ]
    filtered_df = rankings.fleet_kpis(
        spark, fleet, datacenter_names=["Busy"], host_names=["B"], vm_names=["unknown"]
    )
    assert rows(filtered_df.where("scope = 'ALL'")) == [("ALL", 1, 2, 1, 1, 0, 0, 0)]


def test_vm_listing_sorts_by_name_with_nulls_last(spark, fleet):
    assert rows(
        listings.vm_fleet_listing(spark, fleet),
        "row_no",
        "host_name",
        "vm_name",
        "in_newest_poll",
    ) == [
        (1, "host-2", "vm-2", True),
        (2, None, "vm-1", True),
        (3, None, "far", False),
    ]


def test_host_listing_sorts_by_code_point_and_includes_counters(spark, fleet):
    result = listings.host_fleet_listing(spark, fleet)
    assert rows(
        result,
        "row_no",
        "datacenter_name",
        "host_name",
        "cpu_utilization_avg",
        "mem_usage_avg",
    ) == [
        (1, "Busy", "B", 15.0, 2500.0),
        (2, "Busy", "b", None, None),
        (3, "Silent", None, None, None),
        (4, None, None, None, None),
    ]


def test_cluster_listing_joins_vms_and_counters_on_host_poll_timestamp(
    spark, land, fleet
):
    land(
        fleet,
        vm_polls=[vm("vm-later", 30)],
        perf_series=[series("host-3", CPU_USAGE, [1], 30)],
    )
    assert [row[2:] for row in rows(listings.cluster_fleet_listing(spark, fleet))] == [
        (1, "Main", "Busy", "Polled", 2, 2, 200.0, 200.0, 40.0, 25.0),
        (2, "Main", "Silent", "B-1", 1, 0, 1.01, 20.13, None, None),
    ]
    assert rows(
        listings.cluster_fleet_listing(spark, fleet, cluster_names=["B-1"]), "row_no"
    ) == [(1,)]


def test_datacenter_listing_sorts_by_name_and_ranks_by_memory(spark, fleet):
    result = listings.datacenter_fleet_listing(spark, fleet).drop(
        "vcenter_uuid", "datacenter_moid", "vcenter_name"
    )
    assert rows(result) == [
        (1, 3, "Annex", 0, 0, 0, 0, None, None, None, None),
        (2, 2, "Busy", 1, 2, 2, 0, 200.0, 200.0, 15.0, 10.0),
        (3, 1, "Silent", 1, 1, 0, 1, 1.01, 20.13, 0.0, 49.69),
    ]
    filtered_df = listings.datacenter_fleet_listing(
        spark, fleet, datacenter_names=["Busy"]
    )
    assert rows(filtered_df, "row_no", "memory_rank") == [(1, 1)]


def test_datacenter_rollup_deduplicates_shared_storage_and_defaults_missing_metrics_to_zero(
    spark, fleet
):
    result = rollups.datacenter_metrics_rollup(spark, fleet)
    assert rows(result.drop("vcenter_uuid", "datacenter_moid")) == [
        (at(0), "Busy", 1, 1, 0, 100.0, 0.0, 100.0, 10.0, 0, 0, 0.0, 0.0, 0.0, 0.0),
        (
            at(15),
            "Busy",
            1,
            2,
            2,
            200.0,
            30.0,
            200.0,
            20.0,
            100,
            30,
            40.0,
            10.0,
            60.0,
            6.0,
        ),
        (at(15), "Silent", 1, 1, 0, 1.005, 0.0, 20.125, 10.0, 0, 0, 0.0, 0.0, 0.0, 0.0),
    ]


def test_rollup_panels_omit_missing_cluster_metrics_and_zero_fill_datacenter_metrics(
    spark, fleet
):
    result = panels.dashboard_rollup_series(
        spark, fleet, start=at(15), end=at(15), names=["A-1", "B-1", "Silent"]
    )
    assert rows(result, "entity_name", "panel", "value") == [
        ("A-1", "cluster_cpu", 40.0),
        ("A-1", "cluster_memory", 25.0),
        ("A-1", "cluster_network", 6.0),
        *(
            ("Silent", f"datacenter_{panel}", 0.0)
            for panel in ("cpu", "disk", "memory", "network")
        ),
    ]

"""Tests for dashboard datasets: filter options, metric series, rankings and latest-state views."""

from collections import defaultdict
from pathlib import Path

from rackledger.plans.virtualization import latest_views, panels, rankings
from rackledger.plans.virtualization.counters import CPU_USAGE, MEMORY_USAGE
from rackledger.sinks.tables import SnapshotTable
from tests.builders import at, host, make_scanned_object, series, vm
from tests.support import read_export_json, rows


def test_filter_options_cascade_from_parent_selections(spark, land):
    hierarchy = [
        ("root", "vcenter"),
        ("dc", "datacenter", "root"),
        ("A-1", "cluster", "dc"),
        ("B-1", "cluster", "dc"),
        ("h1", "host", "A-1"),
        ("h2", "host", "A-1"),
        ("h3", "host", "B-1"),
        ("on h1", "vm", "h1"),
        ("on h2", "vm", "h2"),
    ]
    objects = [
        *(make_scanned_object(*fields) for fields in hierarchy),
        make_scanned_object("template", "vm", "h1", is_template=True),
    ]
    objects += [
        make_scanned_object("far", "vcenter", vcenter="other"),
        make_scanned_object("far dc", "datacenter", "far", vcenter="other"),
    ]
    result = panels.dashboard_filter_options(
        spark,
        land(inventory_scans=objects),
        vcenters=["root"],
        datacenters=[],
        locations=["A"],
        hosts=["h1"],
    )
    choices_by_level = defaultdict(list)
    for level, _, choice in rows(result, "level", "choice_no", "choice"):
        choices_by_level[level].append(choice)
    assert choices_by_level == {
        "vcenter": ["far", "root"],
        "datacenter": ["dc"],
        "location": ["A", "B"],
        "cluster": ["A-1"],
        "host": ["h1", "h2"],
        "vm": ["on h1"],
    }


def test_panel_series_filter_by_inclusive_time_range_and_name(spark, land):
    polls = [(moid, minute) for moid in ("vm-1", "vm-2") for minute in (0, 15, 30, 45)]
    landing = land(
        vm_polls=[vm(moid, minute) for moid, minute in polls],
        perf_series=[
            series(moid, MEMORY_USAGE, [minute * 100], minute) for moid, minute in polls
        ],
    )
    result = panels.dashboard_metric_series(
        spark, landing, start=at(15), end=at(30), names=["vm-2"]
    )
    assert rows(result, "panel", "entity_name", "value") == [
        ("vm_memory", "vm-2", 15.0),
        ("vm_memory", "vm-2", 30.0),
    ]


def test_top_vms_use_latest_poll_per_vcenter(spark, land):
    landing = land(
        vm_polls=[vm("vm-1", 15)],
        perf_series=[
            series("vm-0", MEMORY_USAGE, [9900], 0),
            series("vm-1", MEMORY_USAGE, [5000], 15),
            series("vm-2", CPU_USAGE, [1], 15),
            series("vm-1", MEMORY_USAGE, [7000], 0, vcenter="stopped"),
        ],
    )
    result = rankings.top_vms_by_memory(spark, landing)
    assert rows(result, "rank_no", "vcenter_uuid", "memory_percent", "vm_name") == [
        (1, "stopped", 70.0, None),
        (2, "vc", 50.0, "vm-1"),
        (3, "vc", 0.0, None),
    ]


def test_failed_view_refresh_keeps_existing_rows_and_does_not_block_other_views(
    spark, land, warehouse
):
    landing = land(
        vm_polls=[vm("vm-1"), vm("vm-1", 1, vcenter="later")],
        host_polls=[host("host-1")],
    )
    latest_views.latest_views_refresh(spark, landing, warehouse.root, per_vcenter=False)
    assert rows(SnapshotTable("vm_latest").read(warehouse), "vcenter_uuid") == [
        ("later",)
    ]

    land(landing, host_polls=[host("host-1", 15), host("host-2", 15)])
    Path(landing, "vm_polls.parquet", "part-damaged.parquet").write_text(
        "deliberately corrupted for the test"
    )
    result = latest_views.latest_views_refresh(spark, landing, warehouse.root)
    view_results = {
        name: (status[:7], count) for name, status, count, _ in rows(result)
    }
    assert (
        view_results["vm_latest"],
        view_results["host_latest"],
        len(view_results),
    ) == (("ERROR: ", 1), ("SUCCESS", 2), 8)
    assert set(
        rows(
            SnapshotTable("host_latest").read(warehouse),
            "cpu_free_ghz",
            "memory_free_gb",
        )
    ) == {(100.0, 90.0)}
    log_entries = read_export_json(warehouse, latest_views.REFRESH_LOG.name)
    assert {
        entry["view_name"]
        for entry in log_entries
        if entry["duration_ms"] and entry["refreshed_at"]
    } == set(view_results)


def test_views_retain_vcenters_without_newer_polls_and_forward_fill_names(
    spark, land, warehouse
):
    first_landing = land(
        host_polls=[
            host("host-1", 0, cluster_name="A-1"),
            host("host-9", 30, vcenter="other"),
        ]
    )
    second_landing = land(
        host_polls=[host("host-1", 15), host("host-8", 0, vcenter="other")]
    )
    for landing in (first_landing, second_landing):
        latest_views.latest_views_refresh(spark, landing, warehouse.root)
    assert rows(
        SnapshotTable("host_latest").read(warehouse),
        "host_moid",
        "collection_timestamp",
        "cluster_name",
    ) == [
        ("host-1", at(15), "A-1"),
        ("host-9", at(30), None),
    ]

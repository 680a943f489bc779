"""Tests for inventory history, summaries and hierarchy discovery."""

from rackledger.plans.virtualization import discovery, inventory, summaries
from rackledger.sources.landing import Landing
from tests.builders import GB, at, datastore, host, make_scanned_object, vm
from tests.support import rows


def test_host_history_uses_latest_scanned_names_with_fallback_to_polled_names(
    spark, land
):
    landing = land(
        host_polls=[
            host("host-1", 0, cluster_name="OLD-1"),
            host("host-1", 15, cluster_name="NEW-1"),
            host("host-1", 0, vcenter="other", cluster_name="POLLED-1"),
        ],
        inventory_scans=[
            make_scanned_object(
                "cl", "cluster", vcenter="other", minute=-99, object_name="BEFORE-1"
            ),
            make_scanned_object(
                "cl", "cluster", vcenter="other", minute=99, object_name="AFTER-1"
            ),
        ],
    )
    result = inventory.host_inventory_history(spark, landing)
    assert rows(result, "vcenter_uuid", "location") == [
        ("other", "AFTER"),
        ("vc", "NEW"),
        ("vc", "NEW"),
    ]


def test_vm_history_deduplicates_storage_and_requires_positive_divisors(spark, land):
    busy_vm = vm(
        "vm-1",
        config={"name": "db", "memory_size_mb": 800},
        runtime={"max_cpu_usage": 3000},
        quick_stats={"cpu_usage_mhz": 2000, "guest_memory_mb": 1},
        disk_usage={"committed": 7, "uncommitted": 3},
        datastores=[datastore(name, None, None) for name in ("b", "a", "b", None)],
    )
    minimal_vm = vm(
        "vm-2",
        host_moid=None,
        runtime={"max_cpu_usage": 0},
        disk_usage={"committed": 7},
    )
    scans = [
        make_scanned_object("cl", "cluster", object_name="HALL-1-a"),
        make_scanned_object("host-1", "host", object_name="esx"),
    ]
    scans.append(make_scanned_object("dc", "datacenter", vcenter="other"))
    landing = land(
        vm_polls=[busy_vm, busy_vm, minimal_vm, vm("vm-3", config={"template": True})],
        inventory_scans=scans,
    )
    result = inventory.vm_inventory_history(spark, landing)
    assert rows(
        result.drop(
            "vcenter_uuid", "collection_timestamp", "power_state", "cluster_name"
        )
    ) == [
        ("vm-1", "db", None, "esx", "HALL", 66.67, 0.13, 7, 10, 2, "a, b"),
        ("vm-2", "vm-2", None, None, "HALL", None, None, 7, None, 0, None),
    ]


def test_cluster_history_keeps_scanned_names_and_nulls_non_positive_capacity(
    spark, land
):
    config = {
        "num_hosts": 2,
        "total_cpu_mhz": 1005,
        "total_memory": GB + GB // 8,
        "ha_enabled": False,
    }
    scans = [
        make_scanned_object(
            "cl", "cluster", minute=0, object_name="OLD-1", cluster_config=config
        ),
        make_scanned_object(
            "cl",
            "cluster",
            minute=10,
            object_name="OLD-1",
            cluster_config={"total_cpu_mhz": 0},
        ),
        make_scanned_object("cl", "cluster", minute=20, object_name="NEW"),
        *(make_scanned_object(moid, "vcenter") for moid in ("tie b", "tie a")),
    ]
    result = inventory.cluster_config_history(spark, land(inventory_scans=scans * 2))
    assert set(rows(result, "cluster_name", "location", "vcenter_name")) == {
        ("NEW", "NEW", "tie a")
    }
    assert rows(
        result,
        "scanned_at",
        "scanned_name",
        "ha_enabled",
        "total_cpu_ghz",
        "total_memory_gb",
    ) == [
        (at(0), "OLD-1", False, 1.01, 1.13),
        (at(10), "OLD-1", None, None, None),
        (at(20), "NEW", None, None, None),
    ]


def test_datacenter_history_has_one_row_per_scan(spark, land):
    scans = [
        make_scanned_object(
            "dc", "datacenter", minute=0, object_name="before", object_state="green"
        ),
        make_scanned_object("dc", "datacenter", minute=10, object_name="after"),
        make_scanned_object("root", "vcenter", vcenter="other"),
    ]
    assert rows(
        inventory.datacenter_config_history(spark, land(inventory_scans=scans * 2))
    ) == [
        ("vc", "dc", at(0), "before", "after", None, "green"),
        ("vc", "dc", at(10), "after", "after", None, None),
    ]


def test_summaries_keep_empty_groups_and_weight_hosts_by_capacity(spark, land):
    small_hardware = {"num_cpu_cores": 10, "cpu_mhz": 2500}
    landing = land(
        host_polls=[
            host("host-0", -15),
            host("host-1"),
            host("host-2", cpu_used=25_000, hardware=small_hardware),
        ],
        inventory_scans=[
            make_scanned_object("hall", "datacenter"),
            make_scanned_object("bare", "datacenter"),
            make_scanned_object("folder", "folder", "hall"),
            make_scanned_object("cl", "cluster", "folder", object_name="B-1"),
            make_scanned_object("idle", "cluster", "hall", object_name="A"),
        ],
    )
    clusters = summaries.cluster_latest_summary(spark, landing)
    assert rows(clusters, "cluster_moid", "total_hosts", "cpu_percent") == [
        ("cl", 2, 20.0),
        ("idle", 0, None),
    ]
    datacenters = summaries.datacenter_latest_summary(spark, landing)
    assert rows(
        datacenters,
        "cpu_rank",
        "datacenter_moid",
        "total_clusters",
        "locations",
        "total_hosts",
    ) == [
        (1, "hall", 2, ["A", "B"], 2),
        (2, "bare", 0, None, 0),
    ]


def test_discovery_skips_folders_drops_orphans_and_keeps_latest_state_on_late_scans(
    spark, land, warehouse
):
    def make_scan(minute, *objects):
        tree = [
            ("root", "vcenter"),
            ("f", "folder", "root"),
            ("dc", "datacenter", "f"),
            *objects,
        ]
        return [make_scanned_object(*fields, minute=minute) for fields in tree]

    newer_scan = make_scan(
        10,
        ("h", "host", "dc"),
        ("lost", "host", "nowhere"),
        ("x", "cluster", "y"),
        ("y", "folder", "x"),
    )
    older_scan = make_scan(0, ("cl", "cluster", "dc"), ("h", "host", "cl"))
    discovery.inventory_discovery_upsert(
        spark, land(inventory_scans=newer_scan), warehouse.root
    )
    result = discovery.inventory_discovery_upsert(
        spark, land(inventory_scans=older_scan), warehouse.root
    )
    assert rows(
        result,
        "moid",
        "parent_component_moid",
        "status",
        "first_observed",
        "last_observed",
    ) == [
        ("cl", "dc", "passive", at(0), at(0)),
        ("dc", "root", "active", at(0), at(10)),
        ("h", "dc", "passive", at(0), at(10)),
        ("root", None, "passive", at(0), at(10)),
    ]


def test_merged_scan_is_reprocessed_only_if_changed(spark, land, warehouse):
    scans = [
        make_scanned_object("root", "vcenter", minute=minute) for minute in (0, 10)
    ] + [make_scanned_object("h", "host", "dc", minute=10)]
    discovery.inventory_discovery_upsert(
        spark, land(inventory_scans=scans), warehouse.root
    )
    complete_landing = land(
        inventory_scans=[
            make_scanned_object("dc", "datacenter", "root", minute=10),
            *reversed(scans),
        ]
    )
    scans_df = Landing(spark, complete_landing).table("inventory_scans")
    assert (
        rows(discovery.find_unmerged_scans(warehouse, scans_df), "scanned_at")
        == [(at(10),)] * 3
    )

    for _ in range(2):
        result = discovery.inventory_discovery_upsert(
            spark, complete_landing, warehouse.root
        )
        assert rows(result, "moid", "first_observed") == [
            ("dc", at(10)),
            ("h", at(10)),
            ("root", at(0)),
        ]
    assert discovery.find_unmerged_scans(warehouse, scans_df).isEmpty()


def test_folder_paths_exclude_system_folders_and_terminate_on_cycles(spark, land):
    folder_parents = {
        "top": "outside",
        "vm": "dc",
        "a/b": "vm",
        "VM": "a/b",
        "ring1": "ring2",
        "ring2": "ring1",
    }
    objects = [
        make_scanned_object("dc", "datacenter", "top"),
        *(
            make_scanned_object(name, "folder", parent)
            for name, parent in folder_parents.items()
        ),
    ]
    objects += [
        make_scanned_object(f"vm-{i}", "vm", folder_moid=folder)
        for i, folder in enumerate(["VM", "vm", "ring1", None])
    ]
    result = discovery.vm_folder_paths(spark, land(inventory_scans=objects))
    assert [
        row[1:]
        for row in rows(result, "vm_moid", "folder_path", "depth", "reached_datacenter")
    ] == [
        ("a/b/VM", 2, True),
        ("", 0, True),
        ("ring2/ring1", 2, False),
        ("", 0, False),
    ]

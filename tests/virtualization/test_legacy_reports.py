"""Tests for exporting, loading and backfilling legacy text reports."""

from rackledger.plans.virtualization import (
    legacy_backfill,
    legacy_intake,
    legacy_reports,
)
from rackledger.plans.virtualization.counters import CPU_USAGE
from tests.builders import GB, at, host, make_scanned_object, series, make_site_file, vm
from tests.support import list_data_files, read_export_text, rows


def test_exported_vm_report_round_trips_and_links_to_its_vm(spark, land, warehouse):
    config = {
        "name": "web: 1",
        "instance_uuid": "u",
        "num_cpu": 2,
        "vm_path_name": "[store] a/b /c.vmx",
    }
    landing = land(
        vm_polls=[vm("vm-1", 20, config=config, disk_usage={"committed": 3 * GB // 2})],
        perf_series=[
            series("vm-1", CPU_USAGE, [1250], 20),
            series("vm-1", "disk.read.average", [5], 20),
        ],
        inventory_scans=[make_scanned_object("cl", "cluster", object_name="NORTH-1")],
        host_polls=[host("host-1", 20, hardware={"uuid": "AB-1"})],
    )
    report = legacy_reports.legacy_vm_interval_report(
        spark, landing, warehouse.root, scanned_names=True
    )
    assert rows(report, "interval_start", "folder", "disk_avg") == [(at(0), "a/b", 0.0)]
    assert "Number of CPUs: 2\nESXi System UUID: AB-1\n" in read_export_text(
        warehouse, legacy_reports.VM_REPORT.name
    )

    land(
        landing,
        landed_files=[
            make_site_file(
                "vm_report", read_export_text(warehouse, legacy_reports.VM_REPORT.name)
            )
        ],
    )
    loaded = legacy_intake.legacy_report_load(spark, landing)
    columns = [
        "datacenter",
        "cluster_name",
        "vm_name",
        "collection_time",
        "num_cpus",
        "cpu_usage_avg",
        "used_space_gb",
    ]
    assert rows(loaded, *columns) == [("dc", "NORTH-1", "web: 1", at(0), 2, 12.5, 1.5)]
    links = legacy_intake.legacy_vm_link(spark, landing)
    assert rows(links, "legacy_uuid", "link") == [("VirtualMachine-vm-1:u", "both")]


def test_host_report_formats_two_decimals_and_requires_only_one_disk_counter(
    spark, land, warehouse
):
    landing = land(
        host_polls=[host("host-1", cpu_used=1)],
        perf_series=[series("host-1", "disk.read.average", [1, 2])],
    )
    legacy_reports.legacy_host_interval_report(spark, landing, warehouse.root)
    lines = set(
        read_export_text(warehouse, legacy_reports.HOST_REPORT.name).splitlines()
    )
    assert {
        "CPU GHz Free: 100.00",
        "Memory Free GB: 90.00",
        "Disk Usage Avg KBps: 1.50",
    } <= lines


def test_report_load_keeps_earliest_duplicate_and_all_blocks_with_incomplete_keys(
    spark, land, warehouse
):
    def make_block(cpus, uuid="u"):
        key = f"Datacenter: d\nCluster: c\nVMHost: h\nUUID: {uuid}\nTimestamp: 2025-07-01 03:00"
        return f"{key}\nVMName: v\nNumber of CPUs: {cpus}\n\n"

    late_file = make_site_file(
        "vm_report", make_block(1) + make_block(2, uuid=""), minute=9
    )
    early_file = make_site_file(
        "vm_report",
        "Warning - no counters\n\n"
        + make_block(3)
        + make_block(4)
        + make_block(5, uuid=""),
    )
    result = legacy_intake.legacy_report_load(
        spark, land(landed_files=[late_file, early_file]), warehouse.root
    )
    assert rows(result, "num_cpus", "block_no") == [(2, 1), (3, 1), (5, 3)]
    assert rows(legacy_intake.REJECTED_BLOCKS.read(warehouse), "block_text") == [
        ("Warning - no counters",)
    ]


def test_polls_backfill_legacy_table_gaps_until_a_report_arrives(
    spark, land, warehouse
):
    def make_report(time_of_day, cpus, minute):
        key = (
            f"UUID: VirtualMachine-vm-1:uuid-vm-1\nTimestamp: 2025-07-01 {time_of_day}"
        )
        return make_site_file(
            "vm_report", f"VMName: reported\n{key}\nNumber of CPUs: {cpus}\n", minute
        )

    def run_backfill(landing):
        return rows(
            legacy_backfill.legacy_vm_table_backfill(
                spark, landing, warehouse.root
            ).drop("legacy_uuid")
        )

    renamed_config = {"name": "second poll", "instance_uuid": "uuid-vm-1"}
    polls_landing = land(
        vm_polls=[
            vm("vm-1", 16),
            vm("vm-1", 29, config=renamed_config),
            vm("vm-1", 30),
            vm("vm-2", config={"name": "no id"}),
        ],
        host_polls=[host("host-1", 16, host_name="esx", hardware={"uuid": "AB-1"})],
        perf_series=[
            series("vm-1", CPU_USAGE, [1000], 16),
            series("vm-1", CPU_USAGE, [2000], 16, instance="0"),
        ],
        landed_files=[make_report("02:45", 1, minute=50)],
    )
    poll_only_row = (at(15), "poll", None, "vm-1", None, None, 0.0)
    backfilled_row = (at(0), "poll", "AB-1", "vm-1", "esx", None, 15.0)
    assert run_backfill(polls_landing) == [
        (at(-15), "report", None, "reported", None, 1, None),
        backfilled_row,
        poll_only_row,
    ]

    reports_landing = land(
        landed_files=[
            make_report("03:00", 3, minute=70),
            make_report("03:00", 4, minute=60),
            make_report("02:45", 2, 40),
        ]
    )
    expected = [
        (at(-15), "report", None, "reported", None, 2, None),
        (at(0), "both", "AB-1", "reported", None, 4, None),
    ]
    assert run_backfill(reports_landing) == expected
    files_before = list_data_files(warehouse.path(legacy_backfill.LEGACY_VMS.name))
    assert run_backfill(polls_landing) == [*expected, poll_only_row]
    assert (
        list_data_files(warehouse.path(legacy_backfill.LEGACY_VMS.name)) == files_before
    )
    blocks = read_export_text(warehouse, legacy_backfill.LEGACY_VM_BLOCKS.name)
    assert (
        blocks.count("ESXi System UUID: AB-1\n")
        == blocks.count("Timestamp: 2025-07-01 03:00\n")
        == 1
    )

import json

import pytest

from rackledger.plans.facilities import (
    network,
    power_strips,
    rack_space,
    register_audit,
    server_hardware,
    server_state,
)
from rackledger.sources.landing import Landing
from tests.builders import at, make_monitor_poll, make_api_page, vm
from tests.support import read_export_text, rows

ENABLED_STATUS = {"Status": {"State": "Enabled", "Health": "OK"}}


def server(serial="S1", minute=0, **sections):
    return make_api_page(
        "redfish/server",
        {"Chassis": {"SerialNumber": serial, "Model": "M"}, **sections},
        minute,
    )


def test_server_hardware_load_includes_only_enabled_components(spark, land, warehouse):
    document = server(
        System={"ProcessorSummary": {"Count": 2}},
        SystemUsage={"CPU0Power": "90", "AvgCPU1Freq": 2100},
        Bios={"BootMode": "Uefi"},
        PowerSupplies=[
            {"MemberId": "0", **ENABLED_STATUS},
            {"MemberId": "Battery", **ENABLED_STATUS},
            {"MemberId": "1"},
        ],
    )
    no_processors = server(
        "S2", System={"ProcessorSummary": {"Count": 0}}, SystemUsage={}
    )
    result = server_hardware.server_hardware_load(
        spark, land(api_pages=[document, no_processors]), warehouse.root
    )
    assert rows(result, "serial", "data_type", "component_id", "reading") == [
        ("S1", "inventory", "", 2),
        ("S1", "inventory_bios", "", None),
        ("S1", "inventory_psu", "0", None),
        ("S1", "metric_cpu", "1", 90),
        ("S1", "metric_cpu", "2", None),
        ("S1", "metric_system", "", None),
        ("S2", "inventory", "", 0),
        ("S2", "metric_system", "", None),
    ]
    tables = server_hardware.HARDWARE_TABLES
    assert rows(tables["metric_cpu"].read(warehouse), "frequency_mhz") == [
        (None,),
        (2100,),
    ]
    assert rows(tables["inventory_bios"].read(warehouse), "boot_mode", "sriov") == [
        ("Uefi", None)
    ]


def test_processors_are_numbered_consecutively_across_chunks(spark, land, monkeypatch):
    monkeypatch.setattr(server_hardware, "PROCESSORS_AT_ONCE", 2)
    counts = {"even": 4, "negative": -3, "odd": 5, "one": 1}
    pages = [
        server(name, System={"ProcessorSummary": {"Count": n}}, SystemUsage={})
        for name, n in counts.items()
    ]
    documents = server_hardware.parse_server_documents(
        Landing(spark, land(api_pages=pages)).table("api_pages")
    )
    cpu_rows = rows(
        server_hardware.build_hardware_rows(documents)["metric_cpu"],
        "serial",
        "member_no",
    )
    assert cpu_rows == [
        (name, number) for name, n in counts.items() for number in range(n)
    ]


def test_processor_rows_of_one_document_span_multiple_partitions(
    spark, land, monkeypatch
):
    monkeypatch.setattr(server_hardware, "PROCESSORS_AT_ONCE", 10)
    pages = [server(System={"ProcessorSummary": {"Count": 1000}}, SystemUsage={})]
    documents = server_hardware.parse_server_documents(
        Landing(spark, land(api_pages=pages)).table("api_pages")
    )
    partition_ids = rows(
        server_hardware.build_hardware_rows(documents)["metric_cpu"].selectExpr(
            "spark_partition_id()"
        )
    )
    assert len(partition_ids) == 1000 and len(set(partition_ids)) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_current_state_uses_latest_poll_per_section_without_merging_fields(spark, land):
    earlier = {
        "Bios": {"BootMode": "Uefi"},
        "Memory": [{"Id": "m"}],
        "Drives": [{"Id": "gone"}],
    }
    later = {
        "Memory": [{"Model": "no id"}],
        "Drives": [{"Id": "d", "CapacityMiB": 1}, {"Id": "d", "CapacityMiB": 2}],
    }
    landing = land(
        api_pages=[
            server(minute=0, System={"HostName": "old"}, **earlier),
            server(minute=15, System={"PowerState": "On"}, **later),
            server("no system", Bios={}),
        ]
    )
    summary = server_state.server_current_summary(spark, landing)
    assert rows(summary, "inventory_at", "host_name", "bios_at", "usage_at") == [
        (at(15), None, at(0), None)
    ]
    components = server_state.server_component_inventory(spark, landing)
    assert rows(components, "component_id", "size_value", "collected_at") == [
        ("d", 2 * 2**20, at(15)),
        ("m", None, at(0)),
    ]


def test_bios_audit_reports_server_that_differs_from_majority(spark, land):
    modes = {"S1": "Uefi", "S2": "Uefi", "S3": "Legacy"}
    landing = land(
        api_pages=[
            server(serial, System={}, Bios={"BootMode": mode})
            for serial, mode in modes.items()
        ]
    )
    result = server_state.server_bios_audit(spark, landing)
    assert rows(result) == [("S3", None, "M", "boot_mode", "Legacy", "Uefi", 2, 3)]


def test_network_items_are_split_into_device_and_interface_metrics(spark, land):
    items = [
        ("Interface Gi1: Operational status", "1"),
        ("Interface Gi1(late alias): Duplex status", "2"),
        ("Interface Gi2 ( uplink ): Operational status", "1"),
        ("Interface Gi2(uplink): Duplex status", ""),
        ("Interface Gi2(uplink): Bits-received", "10"),
        ("Interface Gi2(uplink): Speed", "5"),
        ("Interface Gi2(uplink): Speed", "timeout"),
        ("Interface Gi3(): Uptime", "77"),
        ("ICMP response time", "0.00123456", "s"),
        (None, "1"),
    ]
    tags = [{"tag": "Location", "value": "first"}, {"tag": "CITY", "value": "last"}]
    polls = [
        make_monitor_poll("dl-x", items, host_tags=tags),
        make_monitor_poll("dl-x", None, 2),
        make_monitor_poll("lab", items, 3),
    ]
    landing = land(monitor_polls=polls * 2)

    columns = [
        "hostid",
        "location",
        "total_ports",
        "active_ports",
        "icmp_response_time_ms",
        "uptime_seconds",
    ]
    assert rows(network.network_device_load(spark, landing), *columns) == [
        (1, "last", 2, 1, 1.2346, 77.0),
        (2, "N/A", 0, 0, None, None),
    ]
    columns = ["interface_name", "interface_alias", "bits_received", "speed"]
    assert rows(network.network_interface_load(spark, landing), *columns) == [
        ("Gi1", "N/A", None, None),
        ("Gi2", "uplink", 10, None),
    ]


def test_only_enabled_items_of_enabled_hosts_are_exported(spark, land, warehouse):
    poll = make_monitor_poll(
        "dl-a-b", [("kept", ""), ("unsupported", "1"), ("unknown state", "1")]
    )
    poll["host_items"][1]["state"], poll["host_items"][2]["state"] = 1, None
    excluded_polls = [
        make_monitor_poll("dl-", [("no vendor", "1")], 2),
        make_monitor_poll("dl-a", [("off", "1")], 3, host_status=1),
    ]
    result = network.active_monitor_item_export(
        spark, land(monitor_polls=[poll, *excluded_polls]), warehouse.root
    )
    assert rows(result, "vendor", "item_name", "lastvalue") == [("a-b", "kept", "")]
    text = read_export_text(warehouse, network.ACTIVE_ITEMS.name)
    assert text.startswith("vendorname: a-b\n") and text.count("\n\n") == 1


def test_pdu_items_are_assigned_to_first_matching_section(spark, land, warehouse):
    expected_by_name = {
        "Group (Breaker) 1.2 Power (Watts)": ("breaker", "1.2", "power_watts"),
        "Input Phase 1.1 Voltage": ("phase", "1.1", "voltage"),
        "Outlet: OUTLET 12  Power  Watts": ("outlet", "OUTLET12", "power_watts"),
        "Temperature Probe 1.3 Value": ("sensor", "Temperature_1.3", "value"),
        "HID 1.1 Aisle": ("hid", "1.1", "aisle"),
        "Input Phase Count": ("inventory", "", "input_phase_count"),
        "Input Total Energy": ("input", "", "total_energy"),
        "INPUT Frequency": ("input", "", "input_frequency"),
        "Powershare Mode": ("powershare", "", "mode"),
        "An Outlet 1 Note": ("global", "", "an_outlet_1_note"),
    }
    landing = land(
        monitor_polls=[
            make_monitor_poll(
                "pdu",
                [(name, "07") for name in expected_by_name],
                host_name="HALL-R1-A-2",
            )
        ]
    )
    result = power_strips.pdu_metrics_load(spark, landing, warehouse.root)
    assert rows(result, "section", "component", "metric") == sorted(
        expected_by_name.values()
    )
    assert set(rows(result, "value", "location", "rack_id")) == {("07", "HALL", "R1")}
    breakers = power_strips.PDU_TABLES.table("breaker").read(warehouse)
    assert rows(breakers, "component", "power_watts") == [("1.2", 7.0)]


def test_pdu_ranking_weights_polls_by_breaker_count_and_ranks_null_watts_first(
    spark, land
):
    def make_poll(name, minute, watts, loads):
        breakers = [
            (f"Group (Breaker) 1.{i} Current Percent Load", load)
            for i, load in enumerate(loads)
        ]
        items = [
            ("System name", f"HALL-1-{name}"),
            ("Device Model", "M"),
            ("Input Power Watts", watts),
            *breakers,
        ]
        return make_monitor_poll("pdu", items, ord(name), minute)

    polls = [
        make_poll("A", 0, "100", ["5"]),
        make_poll("A", 15, "200", ["1", "9", ""]),
        make_poll("B", 0, "timeout", ["2"]),
    ]
    polls += [make_poll("A", -1500, "9999", ["99"]), make_poll("C", 0, "50", [])]
    result = power_strips.pdu_load_ranking(spark, land(monitor_polls=polls))
    assert rows(result, "rank_no", "pdu_name", "avg_watts", "max_breaker_load") == [
        (1, "HALL-1-B", None, 2.0),
        (2, "HALL-1-A", 175.0, 9.0),
    ]


def test_pdu_ranking_matches_item_names_exactly(spark, land):
    exact = [
        ("Device Model", "M"),
        ("Input Power (Watts)", "100"),
        ("Group (Breaker) 1 Current Percent Load", "5"),
    ]
    similar = [
        ("DEVICE MODEL", "X"),
        ("Input power watts", "9"),
        ("Group (Breaker) 1 current percent load", "99"),
    ]
    items = [
        ("Group (Breaker) 1 Current Percent Load", "80"),
        *exact,
        *similar,
        (None, "1"),
    ]
    result = power_strips.pdu_load_ranking(
        spark, land(monitor_polls=[make_monitor_poll("pdu", items, host_name="A-1-x")])
    )
    assert rows(result, "device_model", "avg_watts", "max_breaker_load") == [
        ("M", 100.0, 5.0)
    ]


def test_daily_energy_is_split_at_midnight_and_skips_meter_resets(spark, land):
    def make_poll(hours, meter_reading, hostid=1, name="old"):
        items = [("Input Total Energy", "0"), ("Input Total Energy", meter_reading)]
        return make_monitor_poll("pdu", items, hostid, hours * 60, host_name=name)

    polls = [
        make_poll(-26, "1000"),
        make_poll(-25, "timeout"),
        make_poll(0, "3600"),
        make_poll(1, "5"),
        make_poll(3, "505", name="H-R1-A-2"),
    ]
    result = power_strips.pdu_energy_daily(
        spark, land(monitor_polls=[*polls, *polls, make_poll(0, "7", 2, "lone-1")])
    )
    assert [(row[0], row[1].day, *row[3:]) for row in rows(result)] == [
        (1, 29, "H", "R1", "A-2", 2, 7200.0, pytest.approx(0.2), pytest.approx(100)),
        (1, 30, "H", "R1", "A-2", 0, 86400.0, pytest.approx(2.4), pytest.approx(100)),
        (1, 1, "H", "R1", "A-2", 3, 7200.0, 0.5, 250.0),
        (2, 1, None, None, "lone-1", 1, 0.0, None, None),
    ]


def test_disk_history_keeps_last_document_and_disk_entry_per_poll(spark, land):
    def make_page(minute, *drives):
        return make_api_page(
            "redfish/server",
            {"Chassis": {"SerialNumber": "S"}, "Drives": drives},
            minute,
        )

    disk = {"Id": "0", "CapacityMiB": 2, "PowerOnHours": 10}
    pages = [
        make_page(0, {"Id": "replaced"}),
        make_page(0, disk, None, {}, disk | {"PowerOnHours": 11}),
    ]
    pages.append(make_page(15, {"Id": "0", "CurrentTemperatureCelsius": "31"}))
    result = server_hardware.server_disk_history(spark, land(api_pages=pages))
    assert rows(
        result,
        "fetched_at",
        "disk_id",
        "capacity_bytes",
        "power_on_hours",
        "temperature",
    ) == [
        (at(0), "0", 2**21, 11, None),
        (at(15), "0", None, None, 31),
    ]


def test_bios_history_lists_changes_between_polls_with_system_and_bios_sections(
    spark, land
):
    def make_page(minute, bios):
        return make_api_page(
            "redfish/server",
            {"Chassis": {"SerialNumber": "S"}, "System": {}, "Bios": bios},
            minute,
        )

    pages = [
        make_page(45, {"BootMode": "uefi", "Sriov": ""}),
        make_page(-2000, {"BootMode": "Uefi", "Sriov": "Enabled"}),
        make_page(15, {"BootMode": "Legacy"}),
        make_page(15, None),
        make_page(30, {"BootMode": "uefi"}),
    ]
    result = server_hardware.server_bios_history(spark, land(api_pages=pages))
    assert rows(result, "fetched_at", "previous_at", "changed_settings") == [
        (at(-2000), None, None),
        (at(30), at(-2000), "sriov,boot_mode"),
        (at(45), at(30), ""),
    ]


def test_vm_reconciliation_matches_only_uuids_unique_on_both_sides(spark, land):
    def make_register_entry(entry_id, uuid, **fields):
        return {
            "id": entry_id,
            "custom_fields": {"config_instance_uuid": uuid},
            **fields,
        }

    def make_vm_poll(moid, uuid):
        return vm(
            moid,
            config={
                "name": "db",
                "instance_uuid": uuid,
                "num_cpu": 2,
                "memory_size_mb": 512,
            },
        )

    entries = [
        make_register_entry(1, " SAME ", vcpus=2),
        make_register_entry(2, "off", name="DB", vcpus=2, memory=9),
        make_register_entry(3, "clone"),
    ]
    entries += [
        make_register_entry(4, "old"),
        make_register_entry(4, "left"),
        make_register_entry(5, " "),
    ]
    vms = [
        make_vm_poll(*fields)
        for fields in zip("abcdef", ["same", "off", "clone", "CLONE", "new", None])
    ]
    landing = land(api_pages=[make_api_page("netbox/vms", entries)], vm_polls=vms * 2)
    result = register_audit.vm_register_reconciliation(spark, landing)
    assert rows(result, "finding", "register_id", "vm_moid", "differences") == [
        ("ambiguous", None, "c", None),
        ("ambiguous", None, "d", None),
        ("ambiguous", 3, None, None),
        ("drift", 2, "b", "name,memory"),
        ("in_sync", 1, "a", ""),
        ("no_uuid", None, "f", None),
        ("no_uuid", 5, None, None),
        ("not_polled", 4, None, None),
        ("unregistered", None, "e", None),
    ]


def test_rack_rollup_counts_each_rack_once_per_ancestor_location(spark, land):
    def make_record(record_id, **fields):
        return {
            "id": record_id,
            **{
                key: value if key == "u_height" else {"id": value}
                for key, value in fields.items()
            },
        }

    parents = {1: None, 2: 1, 3: 2, 4: 99, 5: 6, 6: 5}
    racks = [(1, 3, 10), (2, 2, 1), (3, 5, None), (4, 99, 42)]
    devices = [(1, 1, 1), (2, 1, 99), (3, 2, 1), (4, 3, 1), (5, None, 1)]
    pages = [
        make_api_page(
            "netbox/locations",
            [
                make_record(location_id, parent=parent)
                for location_id, parent in parents.items()
            ],
        ),
        make_api_page("netbox/racks", [make_record(1, location=4, u_height=99)], -60),
        make_api_page(
            "netbox/racks",
            [
                make_record(rack_id, location=location_id, u_height=height)
                for rack_id, location_id, height in racks
            ],
        ),
        make_api_page(
            "netbox/devices",
            [
                make_record(device_id, rack=rack_id, device_type=type_id, location=4)
                for device_id, rack_id, type_id in devices
            ]
            * 2,
        ),
        make_api_page("netbox/device_types", [make_record(1, u_height=2.75)]),
    ]
    assert rows(
        rack_space.rack_space_rollup(spark, land(api_pages=pages)).drop("location_name")
    ) == [
        (1, 1, 1, 2, 3, 11, 5.5, 7.25, 1, 50),
        (2, 2, 1, 2, 3, 11, 5.5, 7.25, 1, 50),
        (3, 3, 1, 1, 2, 10, 2.75, 7.25, 0, 27.5),
        (4, 1, 4, 0, 0, 0, 0, 0, 0, None),
        (5, 2, 6, 1, 1, 0, 2.75, 0, 0, None),
        (6, 2, 5, 1, 1, 0, 2.75, 0, 0, None),
    ]

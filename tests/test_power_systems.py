import csv

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rackledger.plans.power_systems import (
    energy,
    flat_records,
    measurements,
    reports,
    wide_tables,
)
from rackledger.session import run_concurrently
from rackledger.sinks.warehouse import Warehouse
from tests.builders import at, make_api_page, make_site_file
from tests.support import read_export_json, read_export_text, rows

FRAME = {"name": "Frame", "mtms": "9000-A*S*1"}


def sample(status=0, minute=0, **sections):
    return {
        "sampleInfo": {"timeStamp": at(minute).isoformat(), "status": status},
        **sections,
    }


def lpar(name, state="Running"):
    adapter = {
        "physicalLocation": "U1",
        "receivedBytes": [5, 1, 9],
        "sentBytes": [],
        "transmittedBytes": [5],
    }
    processor = {"entitledProcUnits": [0.5], "utilizedProcUnits": ["0.25"]}
    return {
        "id": 1,
        "name": name,
        "state": state,
        "processor": processor,
        "network": {"sriovLogicalPorts": [adapter]},
    }


def test_server_report_stops_reading_page_at_third_error(spark, land):
    valid = sample(viosUtil=[])
    without_vios = sample()
    pages = [
        make_api_page(
            "hmc/server",
            [valid, sample(1), sample(None), valid, sample(2), without_vios, valid],
            header=FRAME,
        ),
        make_api_page("hmc/server", [valid, without_vios], header=FRAME),
    ]
    result = reports.hmc_server_report(spark, land(api_pages=pages))
    assert rows(result, "page_id", "sample_no", "vios_cpu_used") == [
        (pages[0]["page_id"], i, 0.0) for i in (0, 3)
    ]


def test_server_totals_sum_all_adapters_across_vios(spark, land):
    network_keys = [
        "genericAdapters",
        "sharedAdapters",
        "virtualEthernetAdapters",
        "sriovLogicalPorts",
    ]
    storage_keys = [
        "genericVirtualAdapters",
        "genericPhysicalAdapters",
        "fiberChannelAdapters",
        "sharedStoragePools",
    ]
    vios = {
        "memory": {"utilizedMem": [100, 999]},
        "processor": {"utilizedProcUnits": ["0.25"]},
        "network": {
            key: [{"receivedBytes": [2**i], "sentBytes": [1]}, None]
            for i, key in enumerate(network_keys)
        },
        "storage": {
            key: [{"readBytes": [10**i], "writeBytes": []}] * 2
            for i, key in enumerate(storage_keys)
        },
    }
    pages = [
        make_api_page(
            "hmc/server", [sample(viosUtil=[vios, None, {}, vios])], header=FRAME
        )
    ]
    result = reports.hmc_server_report(spark, land(api_pages=pages))
    assert rows(result, *result.columns[-6:]) == [(200.0, 0.5, 30.0, 8.0, 4444.0, 0.0)]


def test_server_export_includes_available_and_configurable_proc_units(
    spark, land, warehouse
):
    server = {
        "processor": {"availableProcUnits": [1.5], "configurableProcUnits": ["8"]}
    }
    pages = [
        make_api_page(
            "hmc/server", [sample(serverUtil=server, viosUtil=[])], header=FRAME
        )
    ]
    reports.hmc_server_report(spark, land(api_pages=pages), warehouse.root)
    (record,) = csv.DictReader(
        read_export_text(
            warehouse, reports.SERVER_REPORT.name, "*/part-*.gz"
        ).splitlines()
    )
    assert (record["cpu_avail"], record["cpu_conf"]) == ("1.50", "8.00")


def test_rare_measurements_are_exported_but_not_returned(spark, land, warehouse):
    server = {
        "memory": {"totalMem": [8]},
        "physicalProcessorPool": {"assignedProcUnits": [2]},
    }
    landing = land(
        api_pages=[
            make_api_page("hmc/server", [sample(serverUtil=server)], header=FRAME)
        ]
    )
    result = measurements.hmc_measurement_extract(spark, landing, warehouse.root)
    assert rows(result, "measurement") == [("server_memory",)]
    assert len(read_export_json(warehouse, measurements.MEASUREMENT_LINES.name)) == 2


def test_lpar_report_is_compressed_and_partitioned_by_lpar(spark, land, warehouse):
    pages = [
        make_api_page(
            "hmc/lpar",
            [sample(lparsUtil=[None, lpar(name), lpar("second")])],
            header=FRAME,
        )
        for name in "ab"
    ]
    reports.hmc_lpar_report(spark, land(api_pages=pages), warehouse.root)
    header, line = read_export_text(
        warehouse, reports.LPAR_REPORT.name, "*/by_lpar_name=b/*.csv.gz"
    ).splitlines()
    record = dict(zip(header.split(","), line.split(",")))
    assert (
        record.items()
        >= {
            "lpar_name": "b",
            "cpu_entitled": "0.50",
            "cpu_used": "",
            "net_rbytes": "5.0",
        }.items()
    )


def test_sample_errors_are_counted_once_per_page(spark, land):
    failed = sample(2)
    failed["sampleInfo"]["errorInfo"] = [
        {"errId": "301", "errMsg": ""},
        {"errId": "ignored"},
    ]
    pages = [
        make_api_page(
            "hmc/lpar",
            [None, sample(lparsUtil=[lpar("db")]), failed, sample(None), failed],
            header=FRAME,
        )
    ]
    result = reports.hmc_sample_errors(spark, land(api_pages=pages))
    assert rows(result.drop("page_id")) == [
        (2, "301", "None", "None", "Frame", "db", 2, 2)
    ]


def test_pool_sample_without_nodes_produces_one_row(spark, land):
    nodes = [None, {"name": "vio1.example.test", "readBytes": [512]}]
    samples = [
        sample(poolUtil={"nodeUtil": [None]}),
        sample(poolUtil={"nodeUtil": nodes}),
        sample(),
    ]
    result = reports.hmc_storage_pool_stats(
        spark, land(api_pages=[make_api_page("hmc/ssp", samples)])
    )
    expected = [(0, -1, None, None), (1, 1, "vio1", 0.5), (2, -1, None, None)]
    assert rows(result, "sample_no", "node_no", "node_name", "read_kb") == expected


def test_missing_sensors_default_to_zero_and_missing_groups_to_minus_one(spark, land):
    sensors = [{"temperatureReading": [30]}, {"temperatureReading": []}]
    readings = {
        "thermalUtil": {"baseboardTemperatures": sensors, "inletTemperatures": sensors}
    }
    samples = [
        sample(minute=minute, energyUtil=readings) for minute in (-16, -15, 1)
    ] + [sample(minute=-15)]
    result = energy.hmc_energy_load(
        spark, land(api_pages=[make_api_page("hmc/energy", samples, header=FRAME)])
    )
    assert rows(
        result,
        "sample_time",
        "machine_type",
        "serial",
        "watts",
        "mb0",
        "mb1",
        "mb3",
        "cpu7",
        "inlet",
    ) == [(at(-15), "9000-A", "S*1", 0.0, 30.0, 0.0, 0.0, -1.0, -1.0)]


def test_extracted_measurements_load_into_wide_tables(spark, land, warehouse):
    pages = [
        make_api_page(
            "hmc/lpar",
            [sample(lparsUtil=[lpar("On"), lpar("Off", "Not Activated")])],
            header=FRAME,
        )
    ]
    result = measurements.hmc_measurement_extract(
        spark, land(api_pages=pages), warehouse.root
    )
    assert rows(
        result.where("location IS NOT NULL"),
        "measurement",
        "unit_name",
        "field",
        "value",
    ) == [("lpar_network_sriov", "On", "receivedBytes", 5.0)]

    site_file = make_site_file(
        "measurements", read_export_text(warehouse, measurements.MEASUREMENT_LINES.name)
    )
    wide_df = wide_tables.hmc_wide_table_load(
        spark, land(landed_files=[site_file]), warehouse.root
    )
    assert rows(wide_df, "servername", "unit_name", "state", "utilized_proc_units") == [
        ("frame", "off", "Not Activated", 0.25),
        ("frame", "on", "Running", 0.25),
    ]


def test_extracts_all_metrics_for_each_server_object_type(spark, land, warehouse):
    port = {
        "id": 0,
        "physicalLocation": "P1",
        "sentPackets": [7],
        "transmittedBytes": [9],
    }
    server = {
        "sharedMemoryPool": [{"totalMem": [4]}],
        "network": {"sriovAdapters": [{"physicalPorts": [port]}, {}]},
    }
    vios = {
        "name": "v",
        "network": {
            "clientLpars": ["a", "b"],
            "sharedAdapters": [{"bridgedAdapters": ["1"]}],
        },
    }
    pages = [
        make_api_page(
            "hmc/server",
            [sample(3, serverUtil=server, viosUtil=[None, vios])],
            header=FRAME,
        )
    ]
    measurements.hmc_measurement_extract(spark, land(api_pages=pages), warehouse.root)
    lines = read_export_json(warehouse, measurements.MEASUREMENT_LINES.name)
    server_lines = [line for line in lines if "viosname" not in line["tags"]]
    assert {
        line["measurement"]: (line["tags"].get("location"), line["fields"])
        for line in server_lines
    } == {
        "server_sharedMemoryPool": (None, {"totalMem": 4.0}),
        "server_sriov": (
            "P1",
            {"id": "0", "physicalLocation": "P1", "sentPackets": 7.0},
        ),
    }
    assert {
        line["measurement"]: line["fields"]
        for line in lines
        if line["tags"].get("viosname") == "v"
    } == {
        "vios_details": {"name": "v"},
        "vios_network_lpars": {"clientlpars": "2"},
        "vios_network_shared": {},
    }


def test_wide_load_keeps_last_value_per_cell_and_one_row_per_adapter(
    spark, land, warehouse
):
    def make_line(measurement, tags, fields, **offset):
        tags = {"servername": "S", **tags}
        return repr(
            {
                "measurement": measurement,
                "time": at(**offset).isoformat(),
                "tags": tags,
                "fields": fields,
            }
        )

    lines = [
        make_line(
            "server_sharedProcessorPool", {"poolname": "tag"}, {"PoolName": "it's True"}
        ),
        make_line("server_processor", {}, {"utilizedProcUnits": 1.5}),
        make_line("server_processor", {"servername": "s"}, {"utilizedProcUnits": None}),
        make_line("server_details", {}, {"state": "off the minute"}, seconds=-1),
        make_line("server_details", {}, {"state": "too old"}, minutes=-16),
        *(
            make_line(
                "vios_storage_FC", {"viosname": "V", "id": port}, {"readBytes": 1}
            )
            for port in ("fcs0", "fcs1")
        ),
        "{'measurement': 'cut off for the test",
    ]
    landing = land(landed_files=[make_site_file("measurements", "\n".join(lines))])
    result = wide_tables.hmc_wide_table_load(spark, landing, warehouse.root)
    assert rows(result) == [
        ("server", "s", "", at(0), 4, None, None, "it's True", None)
    ]
    servers_df = wide_tables.UNIT_TABLES.table("server").read(warehouse)
    assert rows(servers_df, "server_sharedProcessorPool_poolname") == [("it's True",)]
    adapters_df = wide_tables.ADAPTER_TABLES.table("vios_storage_FC").read(warehouse)
    assert rows(adapters_df, "unit_name", "id", "readbytes") == [
        ("v", "fcs0", 1.0),
        ("v", "fcs1", 1.0),
    ]
    assert rows(wide_tables.REJECTED_LINES.read(warehouse), "line_text") == [
        (lines[-1],)
    ]


def test_newer_line_updates_only_its_own_fields_regardless_of_load_order(
    spark, land, warehouse
):
    def load(minute, **fields):
        line = {
            "measurement": "server_processor",
            "time": at(0).isoformat(),
            "tags": {"servername": "s"},
        }
        landing = land(
            landed_files=[
                make_site_file("measurements", repr(line | {"fields": fields}), minute)
            ]
        )
        return wide_tables.hmc_wide_table_load(spark, landing, warehouse.root)

    load(5, utilizedProcUnits=1.0, kept=3, cleared=4)
    load(10, utilizedProcUnits=2.0, added=5, cleared=None)
    result = load(0, utilizedProcUnits=9.0, cleared=9, oldest=6)
    assert rows(result, "cell_count", "utilized_proc_units") == [(6, 2.0)]
    columns = (
        f"server_processor_{key}"
        for key in ("utilizedprocunits", "kept", "cleared", "added", "oldest")
    )
    assert rows(wide_tables.UNIT_TABLES.table("server").read(warehouse), *columns) == [
        (2, 3, None, 5, 6)
    ]


def test_incremental_loads_match_full_load_in_any_order(
    spark, land, test_data, tmp_path
):
    files = pq.read_table(
        test_data / "sf0.001/landed_files.parquet",
        filters=[("file_kind", "=", "measurements")],
    )
    sorted_files = files.sort_by("produced_at").to_pylist()
    splits = {
        "whole": [sorted_files],
        "forward": [sorted_files[::2], sorted_files[1::2]],
        "backward": [sorted_files[1::2], sorted_files[::2]],
    }

    def load_and_collect(name):
        warehouse = Warehouse(spark, str(tmp_path / name))
        for landing in landings[name]:
            wide_tables.hmc_wide_table_load(spark, landing, warehouse.root)
        table_groups = wide_tables.UNIT_TABLES, wide_tables.ADAPTER_TABLES
        dfs = [
            group.table(kind).read(warehouse)
            for group in table_groups
            for kind in group.kinds
        ]
        return [
            sorted(df.select(F.to_json(F.struct(*sorted(df.columns)))).collect())
            for df in dfs
        ]

    landings = {
        name: [land(landed_files=batch) for batch in batches]
        for name, batches in splits.items()
    }
    full, forward, backward = run_concurrently(spark, load_and_collect, splits)
    assert all(full[:3]) and full == forward == backward


def test_flat_records_keep_adapter_lists_and_drop_given_keys_at_any_depth(
    spark, land, warehouse
):
    landing = land(
        api_pages=[
            make_api_page("hmc/lpar", [sample(lparsUtil=[lpar("db")])], header=FRAME)
        ]
    )
    flat_records.hmc_flat_metrics_load(
        spark, landing, warehouse.root, drop_keys=["transmittedBytes", "state"]
    )
    (record,) = read_export_json(warehouse, flat_records.FLAT_METRICS.name)
    assert record["network_sriovlogicalports"] == [
        {"physicalLocation": "U1", "receivedBytes": 5.0}
    ]
    assert (record["data_type"], record["processor_entitledprocunits"]) == (
        "metric_lpar",
        0.5,
    )
    assert "state" not in record

import pytest

from rackledger.plans.quarantine import get_rejected_pages_table
from rackledger.plans.storage import (
    block,
    estate,
    fabric,
    io_statistics,
    port_counters,
    vaults,
)
from tests.builders import (
    GB,
    at,
    datastore,
    make_iostat_dump,
    host,
    make_api_page,
    make_port_reading,
)
from tests.support import get_column_values, corrupt_data_files, read_export_json, rows


def port_history(values):
    """Build port readings at 15-minute intervals; ``...`` marks a poll that the port is missing from."""
    port_readings = [
        make_port_reading("p", 15 * i, value)
        for i, value in enumerate(values)
        if value is not ...
    ]
    return port_readings + [
        make_port_reading("other", 15 * i, 0) for i in range(len(values))
    ]


def test_port_deltas_handle_resets_gaps_nulls_and_large_counters(spark, land):
    landing = land(
        san_port_counters=port_history(
            [100, 150, 20, 50, ..., 90, None, 2**60, 2**60 + 1]
        )
        * 2
    )
    result = port_counters.san_port_deltas(spark, landing).where("port_name = 'p'")
    assert get_column_values(result, "in_octets_delta", "collection_timestamp") == [
        0,
        50,
        0,
        30,
        0,
        0,
        2**60,
        1,
    ]
    assert get_column_values(result, "time_difference_seconds", "collection_timestamp")[
        :5
    ] == [0, 900, 900, 900, 0]


def test_incremental_load_continues_from_last_stored_poll(spark, land, warehouse):
    port_counters.san_port_deltas(
        spark, land(san_port_counters=port_history([100, 150])), warehouse.root
    )
    next_landing = land(san_port_counters=[make_port_reading("p", 3 * 1440, 175)])
    result = port_counters.san_port_deltas(spark, next_landing, warehouse.root).where(
        "port_name = 'p'"
    )
    assert get_column_values(result, "in_octets_delta", "collection_timestamp") == [
        0,
        50,
        25,
    ]


def test_out_of_order_loads_match_single_load(spark, land, warehouse):
    readings = {
        minute: make_port_reading("p", minute, value)
        for minute, value in [(0, 100), (15, 130), (30, 190)]
    }
    # The poll at minute 15 is split across two deliveries, and port "p" is missing from the first.
    for delivery in (
        [readings[30]],
        [readings[0]],
        [make_port_reading("other", 15, 0)],
        [readings[15], readings[0]],
    ):
        result = port_counters.san_port_deltas(
            spark, land(san_port_counters=delivery), warehouse.root
        )
    port_df = result.where("port_name = 'p'")
    assert rows(port_df, "time_difference_seconds", "in_octets_delta") == [
        (0.0, 0),
        (900.0, 30),
        (900.0, 60),
    ]


def test_port_health_excludes_null_and_reset_counters(spark, land):
    history = [(0, 5000), (900, None), (10, 5000), (1810, 5002)]
    readings = [
        make_port_reading(
            "p", 15 * i, octets, crc_errors=errors, in_frames=500_000 * i, out_frames=0
        )
        for i, (octets, errors) in enumerate(history)
    ]
    result = port_counters.san_port_health_daily(
        spark, land(san_port_counters=readings)
    )
    metric_columns = [
        "intervals",
        "avg_bytes_per_second",
        "crc_errors",
        "link_failures",
        "crc_errors_per_million_frames",
    ]
    assert rows(result, *metric_columns) == [(3, 1.5, 2, 0, 4.0)]


def test_port_health_counts_only_intervals_between_consecutive_polls(spark, land):
    landing = land(san_port_counters=port_history([0, 900, 3600, ..., 9_000_000]))
    result = port_counters.san_port_health_daily(spark, landing).where(
        "port_name = 'p'"
    )
    assert rows(
        result, "intervals", "avg_bytes_per_second", "peak_bytes_per_second"
    ) == [(2, 2.0, 3.0)]


def test_fabric_ports_distinguish_empty_from_null_neighbors(spark, land, warehouse):
    ports = [
        {"name": "0", "neighbor": {"wwn": ["b", "a"]}},
        {"name": "1", "neighbor": {"wwn": []}},
        {"name": "2"},
    ]
    pages = [
        make_api_page("san/ports", ports),
        make_api_page("san/switch", {"user-friendly-name": ""}),
        make_api_page("san/name_server", None),
    ]
    result = fabric.san_fabric_load(spark, land(api_pages=pages), warehouse.root)
    assert rows(result, "entry_name", "switch_host", "neighbor_wwns") == [
        ("0", "source", "b,a"),
        ("1", "source", ""),
        ("2", "source", None),
    ]
    rejected_df = get_rejected_pages_table("san_fabric").read(warehouse)
    assert rows(rejected_df, "endpoint", "problem") == [
        ("san/name_server", "unreadable")
    ]


def test_lpar_is_matched_to_port_on_same_switch(spark, land, warehouse):
    adapters = {"virtualFiberChannelAdapters": [{"wwpn": "c001", "wwpn2": "c0ab"}]}
    pages = [
        make_api_page(
            "hmc/lpar",
            [{"lparsUtil": [{"name": "db", "storage": adapters}]}] * 2,
            header={"name": "frame"},
        ),
        make_api_page(
            "san/name_server",
            [
                {"port-name": "c0:01", "port-index": 3},
                {"port-name": "C0:AB", "port-index": 3},
            ],
        ),
        make_api_page(
            "san/ports",
            [{"name": "elsewhere", "default-index": 3}],
            source_host="another",
        ),
        make_api_page(
            "san/ports",
            [
                {"name": "0/3", "default-index": 3},
                {"name": "later", "default-index": 3},
            ],
        ),
    ]
    result = fabric.san_lpar_port_match(spark, land(api_pages=pages), warehouse.root)
    assert rows(result, "device_wwpn", "server_name", "lpar_name", "port_name") == [
        ("c0:01", "frame", "db", "0/3")
    ]
    assert len(read_export_json(warehouse, fabric.LPAR_PORTS.name)) == 1


def test_block_inventory_separates_child_rows_and_converts_empty_strings_to_null(
    spark, land, warehouse
):
    pool = {
        "id": "0",
        "name": "fast",
        "capacity": "",
        "tiers": [None, {"tier": "flash", "tier_capacity": "1.50TB"}],
    }
    pages = [
        make_api_page("block/lsmdiskgrp", [pool]),
        make_api_page("block/lshostvdiskmap", [{"name": "h", "vdisk_name": "v"}] * 2),
    ]
    result = block.block_storage_inventory_load(
        spark, land(api_pages=pages), warehouse.root
    )
    assert rows(
        result, "child_no", "name", "capacity", "child_name", "child_capacity"
    ) == [
        (-1, "fast", None, None, None),
        (1, "fast", None, "flash", "1.50TB"),
    ]
    assert rows(block.HOST_VOLUME_MAPS.read(warehouse), "host_name", "vdisk_name") == [
        ("h", "v")
    ]


def test_block_stats_keep_last_value_even_if_empty(spark, land):
    values = [("cpu_pc", "5"), ("cpu_pc", ""), ("iscsi_mb", "7")]
    stats = [
        {"node_id": "1", "stat_name": name, "stat_current": value}
        for name, value in values
    ]
    landing = land(
        api_pages=[
            make_api_page(
                "block/lsnodestats",
                [*stats, {"stat_name": "cpu_pc", "stat_current": "9"}],
            )
        ]
    )
    result = block.block_storage_stats_load(
        spark, landing, statistics=["cpu_pc", "iscsi_mb"]
    )
    assert rows(result, "level", "unit_id", "cpu_pc", "iscsi_mb") == [
        ("node", "1", None, 7.0)
    ]


def test_mapped_volume_joins_to_last_pool_in_same_run(spark, land):
    volume_pools = [("a", "old"), ("a", "new"), ("b", ""), ("unmapped", "p")]
    host_mappings = [
        ("h1", "a"),
        ("h1", "a"),
        ("h2", "a"),
        ("h1", "b"),
        ("h1", "elsewhere"),
        (None, "a"),
    ]
    other_run_volumes = [{"name": "elsewhere", "mdisk_grp_name": "p"}]
    pages = [
        make_api_page(
            "block/lsvdisk",
            [{"name": name, "mdisk_grp_name": pool} for name, pool in volume_pools],
        ),
        make_api_page(
            "block/lshostvdiskmap",
            [{"name": name, "vdisk_name": volume} for name, volume in host_mappings],
        ),
        make_api_page("block/lsvdisk", other_run_volumes, minute=15),
        make_api_page("block/lsvdisk", other_run_volumes, source_host="another"),
    ]
    result = block.host_volume_pools(spark, land(api_pages=pages)).drop(
        "source_host", "fetched_at"
    )
    assert rows(result) == [("a", "h1", "new"), ("a", "h2", "new"), ("b", "h1", None)]


def test_storage_estate_uses_latest_valid_reading_per_object_and_day(spark, land):
    hosts = [
        host("host-1", -1, datastores=[datastore("shared", 10 * GB, 10 * GB)]),
        host(
            "host-1",
            datastores=[
                datastore("shared", 20 * GB, 9 * GB),
                None,
                datastore(None, GB, 0),
            ],
        ),
        host(
            "host-2",
            datastores=[
                datastore("shared", 20 * GB, GB),
                datastore("own", 20 * GB, GB + 1),
            ],
        ),
        host(
            "host-2",
            15,
            datastores=[datastore("shared", 0, 0), datastore("own", GB, None)],
        ),
    ]
    usage_stats = {"storage.capacity_bytes": 4 * GB, "storage.usage_bytes": str(GB)}
    pool = {
        "usedCapacityBytes": GB,
        "diskVolumes": [{"freeSizeBytes": GB}, {}, {"freeSizeBytes": 2 * GB}],
    }
    pages = [
        make_api_page("nutanix/hosts", [{"uuid": "n", "usage_stats": usage_stats}] * 2),
        make_api_page(
            "s3/vaults",
            [{"id": 1, "usableSize": GB, "usedLogicalSizeFromStorage": 2 * GB}],
        ),
        make_api_page(
            "veeam/repositories_states",
            [{"id": "r", "capacityGB": 1.4, "freeGB": 0.07}],
        ),
        make_api_page(
            "netbackup/disk_pools",
            [{"id": "p", "attributes": pool}, {"id": "q", "attributes": {}}],
        ),
    ]
    result = rows(
        estate.storage_estate_daily(spark, land(host_polls=hosts * 2, api_pages=pages))
    )
    assert [(row[0], row[2].day, *row[3:]) for row in result] == [
        ("datastore", 30, 1, 10.0, 0.0, 0.0, 0),
        ("datastore", 1, 2, 40.0, pytest.approx(38), pytest.approx(95), 1),
        ("hci", 1, 1, 4.0, 1.0, 25.0, 0),
        ("netbackup", 1, 1, 4.0, 1.0, 25.0, 0),
        ("object", 1, 1, 1.0, 2.0, 200.0, 1),
        ("veeam", 1, 1, 1.4, 1.33, pytest.approx(95), 1),
    ]


def test_pool_allocation_shows_overcommitment(spark, land):
    sizes = ["1.00TB", "512.00GB", ""]
    volumes = [
        {"id": str(i), "capacity": size, "mdisk_grp_name": "p"}
        for i, size in enumerate(sizes)
    ]
    pages = [
        make_api_page(
            "block/lsmdiskgrp", [{"id": "0", "name": "p", "capacity": "1.00TB"}]
        ),
        make_api_page("block/lsvdisk", volumes),
    ]
    result = block.block_pool_allocation(spark, land(api_pages=pages))
    assert rows(result, "volume_count", "unsized_volumes", "allocated_percent") == [
        (3, 1, 150.0)
    ]


def test_latest_deltas_keep_negative_values_and_overwrite_per_node(
    spark, land, warehouse
):
    files = [
        make_iostat_dump('<vdsk id="a" ro="1"/>', 0),
        make_iostat_dump('<vdsk id="a" ro="100" wo="1"/><vdsk id="gone" ro="1"/>', 5),
        make_iostat_dump('<vdsk id="a" ro="80" wo="-"/><vdsk id="new" ro="7"/>', 10),
        make_iostat_dump("<vdsk", 15),
        make_iostat_dump('<vdsk id="alone" ro="1"/>', 10, node="n2"),
    ]
    result = io_statistics.iostat_latest_deltas(
        spark, land(landed_files=files), warehouse.root
    )
    assert rows(result, "object_id", "counter", "delta", "previous_time") == [
        ("a", "ro", -20, at(5)),
        ("new", "ro", 7, at(5)),
    ]
    assert rows(io_statistics.REJECTED_DUMPS.read(warehouse), "problem") == [
        ("malformed",)
    ]

    next_files = [
        files[-1],
        make_iostat_dump('<vdsk id="alone" ro="4"/>', 15, node="n2"),
    ]
    result = io_statistics.iostat_latest_deltas(
        spark, land(landed_files=next_files), warehouse.root
    )
    assert rows(result, "node", "delta") == [("n1", -20), ("n1", 7), ("n2", 3)]


def test_newest_dumps_skip_timestamps_without_valid_dump(spark, land):
    files = [
        make_iostat_dump('<vdsk id="a"/>', minute, source_host=array)
        for minute in (0, 5, 10)
        for array in ("sound", "cut")
    ]
    files += [
        make_iostat_dump("<vdsk", minute, source_host="cut") for minute in (15, 20, 25)
    ]
    result = io_statistics.iostat_newest_dumps(spark, land(landed_files=files))
    assert rows(result, "source_host", "dump_time") == [
        (array, at(m)) for array in ("cut", "sound") for m in (5, 10)
    ]


def test_pool_rates_skip_counter_resets_and_volumes_missing_from_previous_dump(
    spark, land
):
    files = [
        make_iostat_dump(
            '<vdsk id="a" ro="0" wo="0"/><vdsk id="b" ro="9" wo="0"/><vdsk id="c" ro="0" wo="0"/>',
            0,
        ),
        make_iostat_dump(
            '<vdsk id="a" ro="600" wo="300"/><vdsk id="b" ro="1" wo="5"/><vdsk id="c" ro="30" wo="0"/>',
            5,
        ),
        make_iostat_dump("", 10),
        make_iostat_dump('<vdsk id="a" ro="900" wo="900"/>', 15),
    ]
    volume_pages = [
        make_api_page("block/lsvdisk", [{"name": "a", "mdisk_grp_name": "fast"}])
    ]
    result = io_statistics.pool_io_rates(
        spark, land(landed_files=files, api_pages=volume_pages)
    )
    assert rows(result.drop("source_host")) == [
        ("fast", at(5), 1, 2.0, 1.0),
        ("unknown", at(5), 1, 0.1, 0.0),
    ]


def test_vault_load_ignores_null_and_empty_pool_entries(spark, land):
    pools = [
        {"name": "z", "usedLogicalSizeFromStorage": 0},
        {},
        None,
        {"id": 2},
        {"name": "a"},
    ]
    vault_records = [
        {
            "id": 1,
            "hardQuota": 0,
            "storagePools": [{"storagePool": pool} for pool in pools],
        },
        {"id": 2},
        {},
    ]
    result = vaults.object_vault_load(
        spark, land(api_pages=[make_api_page("s3/vaults", vault_records)])
    )
    assert rows(
        result,
        "vault_id",
        "hard_quota_bytes",
        "pool_count",
        "pool_used_bytes",
        "pool_names",
    ) == [
        (1, 0, 3, 0, "z,a"),
        (2, None, 0, None, None),
    ]


def test_port_counter_load_reads_only_partitions_of_adjacent_polls(
    spark, land, warehouse
):
    def load_readings(*readings):
        landing = land(
            san_port_counters=[
                make_port_reading("p", day_offset * 1440, value)
                for day_offset, value in readings
            ]
        )
        return port_counters.san_port_deltas(spark, landing, warehouse.root)

    load_readings((-90, 0), (-40, 10), (-2, 100), (-1, 1000))
    for day in ("2025-04-02", "2025-06-30"):
        corrupt_data_files(warehouse.root, day)
    load_readings((-5, 30))
    stored_df = port_counters.PORT_STATISTICS.read(
        warehouse, days=["2025-06-26", "2025-06-29"]
    )
    assert rows(stored_df, "in_octets", "in_octets_delta") == [(30, 20), (100, 70)]

"""Tests that streaming results do not depend on micro-batch boundaries or restarts."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import groupby
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from rackledger.streaming.collector_ingest import collector_stream_ingest
from rackledger.streaming.perf_windows import (
    OPEN_WINDOWS,
    PERF_WINDOWS,
    stream_perf_windows,
)
from rackledger.streaming.port_deltas import LAST_POLLS, stream_port_deltas
from rackledger.streaming.ticket_versions import stream_ticket_versions
from tests.builders import (
    at,
    make_api_page,
    make_port_reading,
    record,
    series,
    make_site_file,
)
from tests.support import corrupt_data_files, rows


def deliveries(table_rows: list[dict], num_batches: int) -> list[list[dict]]:
    """Split rows into ``num_batches`` batches in arrival order, keeping rows with the same ``landed_at`` together."""
    arrival_key = itemgetter("landed_at")
    arrival_groups = [
        list(group)
        for _, group in groupby(sorted(table_rows, key=arrival_key), arrival_key)
    ]
    bounds = [len(arrival_groups) * i // num_batches for i in range(num_batches + 1)]
    return [
        [row for group in arrival_groups[start:end] for row in group]
        for start, end in zip(bounds, bounds[1:])
    ]


def test_collector_ingest_handles_out_of_order_files(spark, land, warehouse):
    def make_batch_file(name, minute):
        return make_site_file(
            "batch",
            [record("reading", "r", name=name), record("thing", "t", name=name)],
            minute,
        )

    landing = land(
        land(landed_files=[make_batch_file("later", 9)]),
        landed_files=[make_batch_file("earlier", 1)],
    )
    routes = {"reading": "series", "thing": "inventory"}
    result = collector_stream_ingest(
        spark, landing, warehouse.root, routes=routes, max_files_per_batch=1
    )
    assert rows(result, "data_type", "stored_rows", "name") == [
        ("reading", 1, "earlier"),
        ("thing", 1, "later"),
    ]


def test_collector_ingest_picks_up_new_plain_files(spark, tmp_path, warehouse):
    site_dir = tmp_path / "landing" / "files" / "batch" / "site"
    site_dir.mkdir(parents=True)

    def ingest():
        return collector_stream_ingest(
            spark,
            str(tmp_path / "landing"),
            warehouse.root,
            routes={"reading": "series"},
        )

    assert rows(ingest()) == []
    (site_dir / "first.json").write_text(
        json.dumps([record("reading", "r", 0), record("reading", "r", 5)])
    )
    assert rows(ingest(), "record_id", "stored_rows") == [("r", 2)]


def test_window_accepts_samples_within_allowed_lateness_and_emits_on_close(
    spark, land, warehouse
):
    def make_sample(minute, value, landed_minute):
        return series(
            "vm-1",
            "cpu.usage.average",
            [value],
            window_start=at(minute),
            landed_at=at(landed_minute),
        )

    first_sample = make_sample(14, 1, landed_minute=15)
    landing = land(perf_series=[first_sample, make_sample(74, 0, landed_minute=74)])
    assert rows(stream_perf_windows(spark, landing, warehouse.root)) == []

    land(
        landing,
        perf_series=[
            first_sample,
            make_sample(0, 3, landed_minute=75),
            make_sample(1, 99, landed_minute=75.01),
            make_sample(75, 0, landed_minute=76),
        ],
    )
    result = stream_perf_windows(spark, landing, warehouse.root)
    assert rows(
        result, "interval_start", "sample_count", "value_first", "value_last"
    ) == [(at(0), 2, 3, 1)]


@pytest.mark.parametrize("max_files", [None, 1])
def test_future_dated_sample_does_not_cause_other_samples_to_be_dropped(
    spark, land, warehouse, max_files
):
    def make_sample(moid, minute, value, landed_minute):
        return series(
            moid,
            "cpu.usage.average",
            [value],
            window_start=at(minute),
            landed_at=at(landed_minute),
        )

    landing = land(perf_series=[make_sample("vm-ahead", 600, 0, landed_minute=1)])
    for delivery in (
        [make_sample("vm-1", 5, 1, landed_minute=16)],
        [make_sample("vm-1", 10, 3, 35), make_sample("vm-1", 20, 9, landed_minute=36)],
    ):
        land(landing, perf_series=delivery)
    lateness = timedelta(minutes=20)
    result = stream_perf_windows(
        spark, landing, warehouse.root, lateness=lateness, max_files_per_batch=max_files
    )
    assert rows(result, "entity_moid", "interval_start", "value_avg") == [
        ("vm-1", at(0), 2.0),
        ("vm-1", at(15), 9.0),
    ]
    assert rows(PERF_WINDOWS.read(warehouse), "interval_start") == [(at(0),)]
    assert rows(OPEN_WINDOWS.read(warehouse), "interval_start") == [
        (at(15),),
        (at(600),),
    ]


def test_micro_batch_reads_only_closing_windows_and_writes_only_new_samples(
    spark, land, warehouse
):
    def make_sample(minute, value, landed_minute):
        return series(
            "vm-1",
            "cpu.usage.average",
            [value],
            window_start=at(minute),
            landed_at=at(landed_minute),
        )

    landing = land(
        perf_series=[
            make_sample(0, 1, landed_minute=31),
            make_sample(15, 2, landed_minute=31),
            make_sample(30, 3, landed_minute=31),
        ]
    )
    stream_perf_windows(spark, landing, warehouse.root)
    closing_dir, *open_dirs = OPEN_WINDOWS.current(warehouse).folders()
    for window_dir in open_dirs:
        corrupt_data_files(window_dir)
    land(
        landing,
        perf_series=[
            make_sample(5, 5, landed_minute=70),
            make_sample(20, 6, landed_minute=76),
            make_sample(75, 7, landed_minute=76),
        ],
    )
    assert rows(
        stream_perf_windows(spark, landing, warehouse.root),
        "interval_start",
        "value_avg",
    ) == [(at(0), 3.0)]
    current_dirs = set(OPEN_WINDOWS.current(warehouse).folders())
    assert closing_dir not in current_dirs and rows(
        spark.read.parquet(*current_dirs - set(open_dirs)), "sample.value"
    ) == [(6,), (7,)]


@pytest.mark.parametrize("max_files", [None, 1])
def test_port_deltas_handle_polls_split_across_files(spark, land, warehouse, max_files):
    landing = land(
        san_port_counters=[
            make_port_reading("p", 0, 10),
            make_port_reading("p", 15, 11),
        ]
    )
    for delivery in (
        [make_port_reading("q", 0, 20), make_port_reading("q", 15, 22)],
        [make_port_reading("q", 30, 25)],
    ):
        land(landing, san_port_counters=delivery)
    result = stream_port_deltas(
        spark, landing, warehouse.root, max_files_per_batch=max_files
    )
    assert rows(result, "port_name", "in_octets_delta") == [
        ("p", 0),
        ("p", 1),
        ("q", 0),
        ("q", 2),
        ("q", 3),
    ]


@pytest.mark.parametrize("max_files", [None, 1])
def test_ticket_versions_keep_earliest_arrival_regardless_of_file_order(
    spark, land, warehouse, max_files
):
    def make_delivery(status, minute):
        incident = {
            "TicketId": 1,
            "LastUpdatedDate": at(0).isoformat(),
            "StatusName": status,
        }
        return [make_api_page("itsm/incidents", [incident], minute)]

    landing = land(
        land(api_pages=make_delivery("later", 30)), api_pages=make_delivery("first", 0)
    )
    result = stream_ticket_versions(
        spark, landing, warehouse.root, max_files_per_batch=max_files
    )
    assert rows(result, "status_name") == [("first",)]


def test_out_of_order_poll_is_dropped_and_state_keeps_only_latest_poll(
    spark, land, warehouse
):
    readings = [
        make_port_reading("p", 0, 10),
        make_port_reading("p", 15, 20, landed_at=at(40)),
        make_port_reading("p", 30, 50),
    ]
    result = stream_port_deltas(spark, land(san_port_counters=readings), warehouse.root)
    assert rows(result, "time_difference_seconds", "in_octets_delta") == [
        (0.0, 0),
        (1800.0, 40),
    ]
    assert rows(LAST_POLLS.read(warehouse), "collection_timestamp") == [(at(30),)]


def test_ticket_versions_deduplicate_arbitrarily_late_redeliveries(
    spark, land, warehouse
):
    def make_incident(ticket_id, updated_at, status):
        return {
            "TicketId": ticket_id,
            "LastUpdatedDate": updated_at,
            "StatusName": status,
        }

    landing = land(
        api_pages=[
            make_api_page(
                "itsm/incidents", [make_incident(1, "2025-07-01T00:00:00Z", "first")]
            )
        ]
    )
    stream_ticket_versions(spark, landing, warehouse.root)
    late_incidents = [
        make_incident("1", "2025-07-01T03:00:00+03:00", "again"),
        make_incident(1, "2025-06-30T12:00:00", "older"),
    ]
    land(
        landing,
        api_pages=[
            make_api_page("itsm/incidents", late_incidents, landed_at=at(days=400))
        ],
    )
    assert rows(
        stream_ticket_versions(spark, landing, warehouse.root), "status_name"
    ) == [("first",), ("older",)]


def test_stream_with_poll_interval_runs_until_stopped(spark, land, warehouse):
    def make_incident_page(ticket_id):
        return make_api_page(
            "itsm/incidents",
            [{"TicketId": ticket_id, "LastUpdatedDate": at(0).isoformat()}],
        )

    landing = land(api_pages=[make_incident_page(1)])
    with ThreadPoolExecutor(1) as executor:
        interval = timedelta(seconds=0.2)
        future = executor.submit(
            stream_ticket_versions,
            spark,
            landing,
            warehouse.root,
            poll_interval=interval,
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            land(landing, api_pages=[make_incident_page(2)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert rows(future.result(), "ticket_id") == [(1,), (2,)]

from pathlib import Path

import pytest

from rackledger.plans.facilities.power_strips import PDU_TABLES
from rackledger.plans.ingest import archive, audit, evolution, routing
from tests.builders import (
    at,
    make_monitor_poll,
    make_api_page,
    make_port_reading,
    record,
    make_site_file,
)
from tests.support import rows

ROUTES = {"reading": "series", "thing": "inventory"}


def test_series_keep_first_arrival_and_inventories_keep_latest_version(
    spark, land, warehouse
):
    def make_batch(name, minute):
        return make_site_file(
            "batch",
            [record("reading", "r", name=name), record("thing", "t", 5, name=name)],
            minute,
        )

    outdated = make_site_file("batch", [record("thing", "t", 0, name="outdated")], 30)
    landing = land(
        landed_files=[make_batch("corrected", 20), make_batch("original", 10), outdated]
    )
    result = routing.collector_batch_load(spark, landing, warehouse.root, routes=ROUTES)
    assert rows(result, "data_type", "name", "first_observed") == [
        ("reading", "original", None),
        ("thing", "corrected", at(0)),
    ]


def test_unknown_route_type_raises_value_error():
    with pytest.raises(ValueError, match="'series' or 'inventory'"):
        routing.get_route_table("reading", "replace")


def test_quarantined_records_are_replayed_without_source_files(spark, land, warehouse):
    records = [
        record("reading", "accepted"),
        record(None, None),
        record("reading", ""),
        record("reading", "r") | {"collection_timestamp": "soon"},
        record("new", "n", name="first"),
        record("new", "n", name="again"),
        record("new", None),
    ]
    landing = land(
        landed_files=[make_site_file("batch", records), make_site_file("batch", None)]
    )
    routing.collector_batch_load(spark, landing, warehouse.root, routes=ROUTES)
    for routes, added_routes in [
        (ROUTES, {"new": "series"}),
        ({**ROUTES, "new": "series"}, {}),
    ]:
        result = routing.rejected_record_replay(
            spark, land(), warehouse.root, routes=routes, added_routes=added_routes
        )
        assert rows(result, "record_no", "reason", "outcome") == [
            (-1, "bad_file", "rejected"),
            (1, "no_data_type", "rejected"),
            (2, "no_id", "rejected"),
            (3, "no_time", "rejected"),
            (4, "no_route", "loaded"),
            (5, "no_route", "duplicate"),
            (6, "no_route", "rejected"),
        ]
    assert rows(spark.read.parquet(warehouse.path("new")), "name") == [("first",)]
    assert rows(routing.STILL_REJECTED.read(warehouse), "record_no", "reason")[-1] == (
        6,
        "no_id",
    )


def test_histogram_reports_zero_counts_for_missing_expected_types(spark, land):
    files = [
        make_site_file(
            "batch",
            [
                record("a", "1"),
                record("a", None),
                record("A", "2"),
                record("", "3"),
                None,
            ],
        )
    ]
    result = audit.batch_type_histogram(
        spark, land(landed_files=files), expected_types=["a", "b"]
    )
    assert rows(result.drop("file_id")) == [
        ("A", False, 1, 1),
        ("a", True, 2, 1),
        ("b", True, 0, 0),
        ("missing_data_type", False, 1, 1),
    ]


def test_freshness_reports_staleness_gaps_and_ingestion_lag(spark, land):
    readings = [
        make_port_reading("p", -1440, 0),
        make_port_reading("p", 0, 0),
        make_port_reading("q", 0, 0, landed_at=at(9)),
    ]
    result = audit.collector_freshness(
        spark, land(san_port_counters=readings), as_of=at(45)
    )
    assert rows(result) == [
        ("san_port_counters", "sw", 2, at(0), at(0), 45.0, 1440.0, 5.0, 9.0)
    ]


def test_source_returning_only_errors_is_stale(spark, land):
    pages = [
        make_api_page("itsm/users", []),
        make_api_page("itsm/users", [], 15, http_status=503),
        make_api_page("itsm/users", None, 30),
    ]
    pages += [
        make_api_page("itsm/users", [], minute, http_status=401, source_host="never")
        for minute in (5, 40)
    ]
    result = audit.collector_freshness(spark, land(api_pages=pages), as_of=at(45))
    assert rows(result, "last_run", "last_good_run", "silent_minutes") == [
        (at(30), at(0), 45.0),
        (at(40), None, 40.0),
    ]


def test_page_audit_assigns_each_page_to_one_category(spark, land):
    pages = [
        make_api_page("itsm/users", [{"UserId": 1}, {"UserId": 1}, None, {}]),
        make_api_page(
            "itsm/users",
            [],
            body='{"value": [{"UserId": 1}, {"UserId": 2, "x": 1, "x": 1}]}',
        ),
        make_api_page("itsm/users", [], 15),
        make_api_page("itsm/users", [{}], 30, http_status=None),
        make_api_page("itsm/users", [], 30, body='{"value": [{'),
        make_api_page("san/ports", {"name": "alone"}),
        make_api_page("san/ports", [], source_host="down", http_status=500),
    ]
    assert rows(audit.api_page_audit(spark, land(api_pages=pages))) == [
        ("itsm/users", "source", 5, 3, 1, 1, 3, 5, at(15)),
        ("san/ports", "down", 1, 1, 1, 0, 0, 0, None),
        ("san/ports", "source", 1, 1, 0, 0, 1, 1, at(0)),
    ]


def test_archive_preserves_raw_response_bodies(spark, land, warehouse):
    bodies = [
        ' {"a": "ğ"}\r\n',
        ' {"a": "ğ"}\r\n',
        "<html>Busy</html>",
        "7",
        None,
        None,
    ]
    pages = [
        make_api_page("itsm/users", [], body=body, http_status=503) for body in bodies
    ]
    archive.payload_archive_load(spark, land(api_pages=pages[1:]), warehouse.root)
    result = archive.payload_archive_load(spark, land(api_pages=pages), warehouse.root)
    assert [
        row[1:] for row in rows(result, "page_id", "body_bytes", "is_json", "is_repeat")
    ] == [
        (14, True, False),
        (14, True, True),
        (17, False, False),
        (1, False, False),
        (None, False, False),
        (None, False, False),
    ]
    assert [
        body
        for _, body in rows(archive.PAGE_ARCHIVE.read(warehouse), "page_id", "body")
    ] == bodies


def test_new_metric_adds_column_without_rewriting_existing_files(
    spark, land, warehouse
):
    old_polls = [make_monitor_poll("pdu", [("Outlet 1 Watts", "5")])]
    evolution.metric_table_schema_evolution(
        spark, land(monitor_polls=old_polls), warehouse.root
    )
    outlets = PDU_TABLES.table("outlet")
    old_files = {
        file: file.read_bytes()
        for file in Path(warehouse.path(outlets.name)).glob("*/part-*")
    }

    new_polls = [
        make_monitor_poll(
            "pdu",
            [("Outlet 1 Watts", "6"), ("Outlet 1 Power Factor", "0.9")],
            minute=15,
        )
    ]
    report = evolution.metric_table_schema_evolution(
        spark, land(monitor_polls=new_polls), warehouse.root
    )
    assert rows(report) == [
        ("pdu_outlet", "power_factor", "double", at(15), at(15), 1, 1),
        ("pdu_outlet", "watts", "double", at(0), at(15), 2, 0),
    ]
    assert rows(outlets.read(warehouse), "watts", "power_factor") == [
        (5.0, None),
        (6.0, 0.9),
    ]
    assert old_files and all(
        file.read_bytes() == content for file, content in old_files.items()
    )


def test_schema_evolution_includes_all_parseable_measurement_lines(spark, land):
    lines = [
        {
            "measurement": "server_memory",
            "time": at(days=-3, seconds=7).isoformat(),
            "fields": {"total": 1},
        },
        {
            "measurement": "vios_storage_FC",
            "time": at(0).isoformat(),
            "tags": {"viosname": "v"},
            "fields": {"read": 2},
        },
    ]
    landing = land(
        landed_files=[make_site_file("measurements", "\n".join(map(repr, lines)))]
    )
    assert rows(
        evolution.metric_table_schema_evolution(spark, landing),
        "table_name",
        "column_name",
    ) == [
        ("hmc_history_server", "server_memory_total"),
        ("hmc_history_vios_storage_fc", "read"),
    ]

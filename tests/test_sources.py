"""Tests for the source parsers. All malformed payloads are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from rackledger.functions.payload import INT, TEXT
from rackledger.sources.api_pages import classify_pages, records, deduplicate_per_run
from rackledger.sources.batches import parse_batch_records, reparse_records
from rackledger.sources.endpoints import ALL_ENDPOINTS, itsm, redfish, storage
from rackledger.sources.iostat import explode_dump_objects, parse_dumps, get_valid_dumps
from rackledger.sources.landing import Landing
from rackledger.sources.measurements import parse_measurement_lines
from rackledger.sources.text_blocks import parse_text_blocks
from tests.builders import at, make_iostat_dump, make_api_page, record, make_site_file
from tests.support import assert_same_rows, get_column_values, rows


def test_pages_are_classified_by_status_syntax_and_envelope(spark, land):
    cases = [
        (make_api_page("itsm/users", [{}, None, {"UserId": 1}]), (2, None)),
        (make_api_page("itsm/users", []), (0, None)),
        (make_api_page("itsm/users", [{}], http_status=503), (None, "failed")),
        (make_api_page("itsm/users", [{}], http_status=None), (None, "failed")),
        (make_api_page("itsm/users", {"UserId": 1}), (None, "unreadable")),
        (
            make_api_page(
                "itsm/users", [], body='{"value": [{"UserId": 1}], "next": "cut o'
            ),
            (None, "unreadable"),
        ),
        (make_api_page("itsm/users", [], body=None), (None, "unreadable")),
        (
            make_api_page("itsm/users", [{}]) | {"endpoint": "itsm/unlisted"},
            (None, "unreadable"),
        ),
        (make_api_page("san/ports", {"name": "0/1"}), (1, None)),
        (make_api_page("block/lshost", {"error": "busy"}), (None, "unreadable")),
        (make_api_page("redfish/server", {"Chassis": {}}), (1, None)),
        (make_api_page("redfish/server", {"System": {}}), (None, "unreadable")),
    ]
    pages_df = Landing(spark, land(api_pages=[page for page, _ in cases])).table(
        "api_pages"
    )
    classified_rows = rows(
        classify_pages(pages_df, *ALL_ENDPOINTS), "page_id", "record_count", "problem"
    )
    assert [row[1:] for row in classified_rows] == [expected for _, expected in cases]
    assert rows(records(pages_df, itsm.USERS), "record_no", "user_id") == [
        (0, None),
        (2, 1),
    ]
    assert rows(records(pages_df, storage.SWITCH_PORTS), "port_name") == [("0/1",)]


def test_batch_records_round_trip_through_raw_text(spark, land):
    content = [
        record("a", "1", memory_mb="n/a", status=2),
        None,
        {"component_moid": "m", "id": "", "memory_mb": 4.0},
    ]
    files = [
        make_site_file("batch", content),
        make_site_file("batch", '[{"id": "cu'),
        make_site_file("batch", []),
    ]
    parsed_df = parse_batch_records(
        Landing(spark, land(landed_files=files)).files("batch")
    )
    assert rows(
        parsed_df, "record_no", "data_type", "record_id", "status", "memory_mb"
    ) == [
        (-1, None, None, None, None),
        (0, "a", "1", "2", None),
        (2, None, "m", None, 4),
    ]
    raw_texts = get_column_values(parsed_df, "raw_text", order_by="record_no")
    assert [raw_texts[0], *map(json.loads, raw_texts[1:])] == [
        '[{"id": "cu',
        content[0],
        content[2],
    ]
    assert_same_rows(reparse_records(parsed_df), parsed_df)


def test_batch_records_preserve_raw_text_and_use_last_duplicate_key(spark, land):
    raw_records = [
        '{"z": 1.50,\n "id": "],{\\"", "a": [1e2, {}]}',
        '{ "id": "first", "id": "last" }',
    ]
    nested_record = '{"id":"deep","x":' + "[" * 40 + "]" * 40 + "}"
    text = f' [ {raw_records[0]} , 7, "a, b",null,{raw_records[1]}, {nested_record}, {{"id":"after"}} ]\n'
    parsed_df = parse_batch_records(
        Landing(spark, land(landed_files=[make_site_file("batch", text)])).files(
            "batch"
        )
    )
    assert rows(parsed_df, "record_no", "record_id", "raw_text") == [
        (0, '],{"', raw_records[0]),
        (4, "last", raw_records[1]),
        (5, "deep", nested_record),
        (6, "after", '{"id":"after"}'),
    ]
    assert_same_rows(reparse_records(parsed_df), parsed_df)


def test_parses_page_with_large_string_value(spark, land):
    content = [{"UserId": 1, "FullName": "x" * 21_000_000}, {"UserId": 2}]
    pages_df = Landing(
        spark, land(api_pages=[make_api_page("itsm/users", content)])
    ).table("api_pages")
    assert rows(
        records(pages_df, itsm.USERS).select("user_id", F.length("full_name"))
    ) == [(1, 21_000_000), (2, None)]


@pytest.mark.slow
def test_parses_page_with_large_array(spark, land):
    content = [{"UserId": user_id, "unknown": "x" * 100_000} for user_id in range(1420)]
    pages_df = Landing(
        spark, land(api_pages=[make_api_page("itsm/users", content)])
    ).table("api_pages")
    assert rows(records(pages_df, itsm.USERS), "user_id") == [
        (user_id,) for user_id in range(1420)
    ]


def test_text_blocks_handle_mixed_line_endings_and_colons_in_values(spark, land):
    report = "\n\nName: a: b \r\nCPUs: 2\r\n\r\n \n\nWarning - no Name: here\n\nCPUs: two\nName:\nNames: x"
    files_df = Landing(
        spark, land(landed_files=[make_site_file("vm_report", report)])
    ).files("vm_report")
    blocks_df = parse_text_blocks(files_df, {"Name": TEXT, "CPUs": INT.named("cpus")})
    assert rows(blocks_df, "block_no", "name", "cpus") == [
        (0, "a: b", 2),
        (1, None, None),
        (2, None, None),
    ]


def test_measurement_lines_parse_python_repr_output(spark, land):
    texts = [
        "it's True",
        'say "None"',
        "both ' and \" False",
        "back\\slash\\x41",
        "bell\x07\ttab",
        "ğ",
        "x" * 200_000,
    ]
    fields = [
        {"text": text, "on": True, "off": False, "none": None, "n": 1.5, "True": "key"}
        for text in texts
    ]
    lines = [
        repr(
            {
                "measurement": "m",
                "time": "2025-07-01T03:00:00+0300",
                "tags": {},
                "fields": f,
            }
        )
        for f in fields
    ]
    malformed_lines = [
        lines[0][:-1],
        lines[0][:40],
        lines[0] + lines[0],
        "Traceback (most recent call last):",
        "{}",
    ]
    files = [
        make_site_file("measurements", "\r\n".join([*lines, "", *malformed_lines]))
    ]
    parsed_df = parse_measurement_lines(
        Landing(spark, land(landed_files=files)).files("measurements")
    )

    assert get_column_values(parsed_df, "readable", order_by="line_no") == [True] * len(
        lines
    ) + [False] * len(malformed_lines)
    assert [
        dict(entries)
        for entries in get_column_values(
            parsed_df.where("readable"), "fields", order_by="line_no"
        )
    ] == [
        {
            "text": text,
            "on": "True",
            "off": "False",
            "none": "",
            "n": "1.5",
            "True": "key",
        }
        for text in texts
    ]
    assert set(rows(parsed_df.where("readable"), "time")) == {(at(0),)}


def test_flags_malformed_and_misnamed_dumps(spark, land):
    valid_dump = make_iostat_dump('<vdsk id="v" ro="1"/>', 0)
    files = [
        valid_dump,
        make_iostat_dump("", 1, file_text=valid_dump["file_text"][:-8]),
        make_iostat_dump("", 2, file_text=valid_dump["file_text"] + "junk"),
        make_iostat_dump("", 3, file_text=valid_dump["file_text"] * 2),
        make_iostat_dump("", 4, file_text=None),
        make_iostat_dump("", 5, file_name=valid_dump["file_name"] + ".part"),
        make_iostat_dump("", 6, file_name="Nv_stats_n1_251341_000000"),
    ]
    parsed_df = parse_dumps(Landing(spark, land(landed_files=files)).files("iostat"))
    assert get_column_values(parsed_df, "problem", order_by="file_id") == [
        None,
        *["malformed"] * 4,
        *["misnamed"] * 2,
    ]


def test_dump_objects_use_kind_specific_ids_and_ignore_child_counters(spark, land):
    files = [
        make_iostat_dump('<vdsk id="replaced" ro="1"/>', 0),
        make_iostat_dump(
            '<vdsk id="a&amp;b" ro="1"/><vdsk id="" ro="2"/><vdsk id="a&amp;b" ro="-" rl="3"><ca ro="9"/></vdsk>',
            0,
        ),
        make_iostat_dump('<mdsk idx="7" id="" ro="4" rl="5"/>', 0, kind="Nd"),
        make_iostat_dump(
            '<node id="n" cluster_id="c1" ro="6"/><node id="n" cluster_id="c2" ro="7"/>',
            0,
            kind="Nn",
        ),
    ]
    dumps_df = get_valid_dumps(
        parse_dumps(Landing(spark, land(landed_files=files)).files("iostat"))
    )
    expected = [("7", 4, None), ("a&b", None, 3), ("c1/n", 6, None), ("c2/n", 7, None)]
    assert rows(explode_dump_objects(dumps_df), "object_id", "ro", "rl") == expected


def test_dump_objects_are_found_at_any_depth_in_document_order(spark, land):
    elements = """
        <vdsk id="a" ro="1"/><group><inner><vdsk id='a' ro="2"><vdsk id="b/>" ro="3" /></vdsk></inner></group>
        <!-- <vdsk id="comment"/> --><note><![CDATA[<vdsk id="text"/>]]></note><vdsks id="other"/><mdsk id="other"/>"""
    dumps_df = get_valid_dumps(
        parse_dumps(
            Landing(spark, land(landed_files=[make_iostat_dump(elements, 0)])).files(
                "iostat"
            )
        )
    )
    assert rows(explode_dump_objects(dumps_df), "object_id", "ro") == [
        ("a", 2),
        ("b/>", 3),
    ]


def test_payloads_can_be_landed_as_plain_files(spark, tmp_path):
    payloads_by_path = {
        "files/batch/site a/first.json": [record("kind", "1")],
        "pages/itsm/users/desk/20250701T000500Z/9.json": {
            "value": [{"UserId": 1, "FullName": "Earlier"}]
        },
        "pages/itsm/users/desk/20250701T000500Z/10.json": {
            "value": [{"UserId": 1, "FullName": "Später"}]
        },
    }
    for path, payload in payloads_by_path.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(
            json.dumps(payload, ensure_ascii=False), encoding="utf-8"
        )
    landing = Landing(spark, str(tmp_path))

    batch_df = parse_batch_records(landing.files("batch"))
    assert rows(batch_df, "source_host", "file_name", "record_id") == [
        ("site a", "first.json", "1")
    ]
    users_df = deduplicate_per_run(landing.table("api_pages"), itsm.USERS)
    assert rows(users_df, "source_host", "fetched_at", "full_name") == [
        ("desk", at(5), "Später")
    ]

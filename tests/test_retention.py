"""Tests for series table retention: expired rows are archived before their partitions are listed for deletion."""

from datetime import date
from pathlib import Path

import pytest

from rackledger import cli
from rackledger.sinks.compaction import compact
from rackledger.sinks.tables import SeriesTable, disposable_folders, open_table
from tests.builders import at, frame, series
from tests.support import corrupt_data_files, rows

READINGS_TABLE = SeriesTable("readings", ["key", "time"], "time")
CUTOFF = at(days=-2)


def readings(spark, *records):
    return frame(
        spark, "key string, time timestamp, value int", list(records)
    ).coalesce(1)


def list_disposable_partitions(warehouse):
    return [
        (Path(path).parent.name, path[-10:]) for path in disposable_folders(warehouse)
    ]


def test_cli_expires_table_by_name_and_compaction_skips_expired_partitions(
    spark, warehouse
):
    warehouse.store(
        READINGS_TABLE,
        readings(spark, ("a", at(days=-9), 1), ("a", at(days=-1), 2), ("a", None, 3)),
    )
    command = [
        "expire",
        "--warehouse",
        warehouse.root,
        "--as-of",
        "2025-07-01",
        "--keep",
        "2d",
        "readings",
    ]
    with pytest.raises(SystemExit, match="misspelled is no series table"):
        cli.main([*command, "misspelled"])
    assert READINGS_TABLE.horizon(warehouse) is None
    cli.main(command)
    corrupt_data_files(warehouse.path("readings"), "2025-06-22")
    assert [
        entry["day"]
        for entry in compact(
            warehouse, READINGS_TABLE, READINGS_TABLE.keys, date(2025, 7, 1)
        )
    ] == ["2025-06-30"]
    assert rows(open_table(warehouse, "readings"), "value") == [(2,), (3,)]
    assert rows(open_table(warehouse, "readings_archive"), "key", "time", "value") == [
        ("a", at(days=-9), 1)
    ]

"""Tests for incremental writes whose cost scales with the batch size: buckets, indexes, upserts and running totals."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rackledger.operators.merge import upsert
from rackledger.session import session_settings
from rackledger.sinks import tables
from rackledger.sinks.exports import JsonBatchExport
from rackledger.sinks.indexed import KeyedSeries, PolledSeries
from rackledger.sinks.tables import (
    InventoryTable,
    SeriesTable,
    SnapshotTable,
    disposable_folders,
    open_table,
)
from rackledger.sinks.totals import RunningTotals
from tests.builders import at, frame
from tests.support import corrupt_data_files, list_data_files, rows, stopping

INVENTORY_TABLE = InventoryTable("things", ["key"], version=["time"])
POLLED_TABLE = PolledSeries("readings", ["key", "time"], "time", source=["key"])
KEYED_TABLE = KeyedSeries("pairs", ["key"], "time", origin=["time"])


def readings(spark, *values):
    return frame(spark, "key string, time timestamp, value bigint", list(values))


def make_bulk_readings(spark, minute=0):
    return readings(
        spark, *((str(number), at(minute), number) for number in range(100))
    )


@pytest.fixture
def large_buckets(monkeypatch):
    """Simulate a large inventory: the rewrite limit allows one bucket but not all, and the backlog holds three batches."""
    monkeypatch.setattr(tables, "MAX_REWRITE_BYTES", 4000)
    monkeypatch.setattr(tables, "BACKLOG_SHARE", 10)
    monkeypatch.setattr(tables, "BACKLOG_BATCHES", 3)


def test_single_key_batch_reads_and_rewrites_one_bucket(spark, warehouse):
    before_df = warehouse.write(INVENTORY_TABLE, make_bulk_readings(spark))
    after_df = warehouse.write(
        INVENTORY_TABLE,
        readings(spark, ("7", at(5), -7)).withColumn("note", F.lit("new column")),
    )
    (rewritten_bucket,) = Path(warehouse.versions("things").current()).glob("_part=*")
    assert rows(before_df, "value") == [(number,) for number in range(100)]
    assert (
        rows(after_df.where("note IS NOT NULL"), "value", "first_observed")
        == [(-7, at(0))]
        and after_df.count() == 100
    )

    for folder in Path(warehouse.path("things/v00000001")).glob("_part=*"):
        corrupt_data_files(folder)
    warehouse.store(INVENTORY_TABLE, readings(spark, ("7", at(1), 0)))
    warehouse.store(INVENTORY_TABLE, readings(spark))
    assert rows(
        INVENTORY_TABLE.near(warehouse, readings(spark, ("7", None, 0))).where(
            "key = '7'"
        ),
        "value",
    ) == [(-7,)]
    assert list(disposable_folders(warehouse)) == [
        warehouse.path(f"things/v00000001/{rewritten_bucket.name}")
    ]


def test_oversized_buckets_are_split_and_failed_writes_leave_table_unchanged(
    spark, warehouse, monkeypatch
):
    warehouse.store(
        SnapshotTable("things"),
        upsert(
            None,
            make_bulk_readings(spark),
            INVENTORY_TABLE.keys,
            INVENTORY_TABLE.version,
        ),
    )
    warehouse.store(INVENTORY_TABLE, readings(spark, ("new", at(0), 100)))
    with pytest.raises(Exception, match="the executor is gone"):
        warehouse.store(
            INVENTORY_TABLE,
            make_bulk_readings(spark, 9).withColumn(
                "value", F.raise_error("the executor is gone").cast("long")
            ),
        )
    with pytest.raises(TypeError, match="things.key"):
        warehouse.store(
            INVENTORY_TABLE, make_bulk_readings(spark).withColumn("key", F.col("value"))
        )
    monkeypatch.setattr(tables, "MAX_BUCKET_BYTES", 1000)
    warehouse.store(INVENTORY_TABLE, readings(spark, ("0", at(1), 101)))
    assert (
        INVENTORY_TABLE.current(warehouse).facts["buckets"]
        > tables.INITIAL_BUCKET_COUNT
    )
    assert rows(open_table(warehouse, "things"), "value") == [
        (number,) for number in range(1, 102)
    ]


def test_multi_bucket_batches_skip_bucket_reads_until_backlog_exceeds_threshold(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_REWRITE_BYTES", 0)
    monkeypatch.setattr(tables, "BACKLOG_SHARE", 1000)
    warehouse.store(INVENTORY_TABLE, make_bulk_readings(spark))
    corrupt_data_files(warehouse.path("things"))
    for minute in (1, 2):
        warehouse.store(INVENTORY_TABLE, make_bulk_readings(spark, minute))
        assert [
            file.parent.name
            for file in list_data_files(warehouse.versions("things").current())
        ] == ["_part=backlog"]
    assert list(disposable_folders(warehouse)) == []
    monkeypatch.setattr(tables, "BACKLOG_SHARE", 0.1)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.store(INVENTORY_TABLE, make_bulk_readings(spark, 3))


def test_inventory_reads_are_consistent_with_and_without_backlog(
    spark, warehouse, large_buckets
):
    def make_batch(minute, step):
        return [
            (str(number) if number else None, at(minute), minute)
            for number in range(0, 100 * step, step)
        ]

    batches = [
        make_batch(0, 1),
        make_batch(9, 2),
        [("6", at(7), 7)],
        make_batch(-5, 3),
        make_batch(9, 2),
        make_batch(4, 5),
    ]
    versions_by_key, backlog_sizes = {}, []
    for batch in batches:
        for key, time, value in batch:
            versions_by_key.setdefault(key, []).append((time, value))
        expected = Counter(
            (key, *max(versions), min(versions)[0], max(versions)[0])
            for key, versions in versions_by_key.items()
        )
        assert (
            Counter(rows(warehouse.write(INVENTORY_TABLE, readings(spark, *batch))))
            == expected
        )
        backlog_sizes.append(
            len(INVENTORY_TABLE.current(warehouse).holders.get("backlog", ()))
        )
        if backlog_sizes[-1] == 2:
            bucket_rows = rows(
                INVENTORY_TABLE.near(warehouse, readings(spark, ("6", None, 0)))
            )
            assert ("6", at(9), 9, at(-5), at(9)) in bucket_rows and Counter(
                bucket_rows
            ) < expected
            with session_settings(
                spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
            ):
                assert Counter(rows(open_table(warehouse, "things"))) == expected
    assert backlog_sizes == [0, 1, 1, 2, 3, 0]


def test_deduplication_includes_keys_in_index_backlog(spark, warehouse, large_buckets):
    for minute, count in enumerate((100, 200, 300)):
        stored_df = warehouse.write(
            KEYED_TABLE,
            readings(spark, *((str(key), at(minute), key) for key in range(count))),
        )
    assert rows(stored_df, "value", "time") == [
        (key, at(key // 100)) for key in range(300)
    ]
    assert len(KEYED_TABLE.index.current(warehouse).holders["backlog"]) == 2


def test_keyed_series_lookup_reads_only_matching_index_buckets(spark, warehouse):
    warehouse.store(KEYED_TABLE, make_bulk_readings(spark, -1440))
    batch_df = readings(spark, ("7", at(0), -1), (None, at(0), -2))
    required_files = set(
        KEYED_TABLE.index.near(warehouse, batch_df.dropna()).inputFiles()
    )
    corrupt_data_files(warehouse.path("pairs"))
    for file in list_data_files(warehouse.path("pairs_keys")):
        if not any(
            path.endswith(f"{file.parent.name}/{file.name}") for path in required_files
        ):
            corrupt_data_files(file.parent)
    for _ in range(2):
        warehouse.store(KEYED_TABLE, batch_df)
    assert rows(KEYED_TABLE.read(warehouse, days=["2025-07-01"]), "value") == [(-2,)]
    assert (
        len(required_files)
        == len(list(warehouse.versions("pairs_keys").committed()))
        == 1
    )


@pytest.mark.parametrize("table", [KEYED_TABLE, POLLED_TABLE], ids=["keys", "polls"])
def test_rows_from_interrupted_load_are_indexed_by_next_load(spark, warehouse, table):
    warehouse.store(
        SeriesTable(table.name, table.keys, table.time),
        readings(spark, ("a", at(days=-9), 1)),
    )
    table.catch_up(warehouse)
    with stopping(before=table.index):
        warehouse.store(table, readings(spark, ("b", at(days=-5), 2)))
    stored_df = warehouse.write(
        table,
        readings(
            spark, ("c", at(0), 3), *([("b", at(0), 4)] if table is KEYED_TABLE else [])
        ),
    )
    assert rows(stored_df, "value") == [(1,), (2,), (3,)]
    assert rows(table.index.read(warehouse), "key") == [("a",), ("b",), ("c",)]


def test_index_finds_latest_and_adjacent_polls_without_reading_data_files(
    spark, warehouse
):
    times = [
        at(days=-70),
        at(days=-40),
        at(days=-40, hours=1),
        at(0),
        at(15),
        at(30),
        at(45),
    ]
    warehouse.store(
        POLLED_TABLE,
        readings(spark, *(("a", time, 0) for time in times[1::2]), ("b", at(20), 0)),
    )
    warehouse.store(
        POLLED_TABLE,
        readings(spark, *(("a", time, 0) for time in times[::2]), ("a", None, 0)),
    )
    corrupt_data_files(warehouse.path("readings"))

    def get_poll_times_around(key, time):
        poll_df = readings(spark, (key, time, 0)).drop("value")
        return [
            poll_time
            for _, poll_time in rows(POLLED_TABLE.index.around(warehouse, poll_df))
        ]

    assert rows(POLLED_TABLE.index.newest(warehouse, ["key"])) == [
        ("a", at(45)),
        ("b", at(20)),
    ]
    assert rows(POLLED_TABLE.index.newest(warehouse, [])) == [(at(45),)]
    assert get_poll_times_around("a", at(20)) == [at(15), at(20), at(30)]
    assert get_poll_times_around("a", at(0)) == times[2:5]
    assert get_poll_times_around("a", at(days=-50)) == [
        times[0],
        at(days=-50),
        times[1],
    ]
    assert get_poll_times_around("new", at(0)) == [at(0)]


def test_running_totals_reflect_upserts_without_reading_other_partitions(
    spark, warehouse
):
    totals = RunningTotals("totals", ["key"], "time", sums=["value"])

    def write(note, *entries):
        return rows(
            warehouse.write(
                totals, readings(spark, *entries).withColumn("note", F.lit(note))
            )
        )

    write(
        "first",
        ("a", at(days=-3), 100),
        ("a", at(0), 10),
        ("a", at(15), 1),
        ("b", at(days=-3), 7),
    )
    corrupt_data_files(warehouse.path("totals/v00000001/_part=2025-06-28"))
    for _ in range(2):
        assert write("second", ("a", at(15), 2)) == [
            ("a", at(15), 112, "second"),
            ("b", at(days=-3), 7, "first"),
        ]
    assert write("late", ("a", at(0), 20), ("a", at(days=-1), 1000))[0] == (
        "a",
        at(15),
        1122,
        "second",
    )


def test_unit_is_reexported_after_new_rows_or_interrupted_export(spark, warehouse):
    export = JsonBatchExport("out", unit=["key", "time"], time="time")
    warehouse.store(export, readings(spark, ("old", at(days=-1), 0)))
    corrupt_data_files(warehouse.path("out"))
    corrupt_data_files(warehouse.path("out_units"))
    initial_rows = [("a", at(0), 1), ("b", at(0), 2)]
    with stopping(after=SeriesTable("out_units", [], "")):
        warehouse.store(export, readings(spark, *initial_rows))
    assert rows(warehouse.write(export, readings(spark, *initial_rows))) == initial_rows
    extended_rows = sorted([*initial_rows, ("a", at(0), 3)])
    assert (
        rows(warehouse.write(export, readings(spark, *extended_rows))) == extended_rows
    )
    assert (
        spark.read.json(f"{warehouse.versions('out').current()}/batches").count() == 2
    )

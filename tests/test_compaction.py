"""Tests that compaction rewrites only closed daily partitions, into few files and without losing keys."""

import re
from datetime import date, timedelta

import pytest

from rackledger import cli
from rackledger.plans.virtualization.history import series_history_compaction
from rackledger.session import session_settings
from rackledger.sinks import compaction
from rackledger.sinks.compaction import MissingKeysError, compact
from rackledger.sinks.tables import SeriesTable
from tests.builders import at, frame, host, series, vm
from tests.support import rows

RAW_TABLE = SeriesTable("raw", ["key", "time"], "time", keeps_repeats=True)
TODAY = date(2025, 7, 1)


def readings(spark, *values):
    return frame(spark, "key string, time timestamp, value int", list(values)).coalesce(
        1
    )


def test_partition_is_unchanged_when_rewrite_loses_a_key(spark, warehouse, monkeypatch):
    values = [("a", at(-15), 1), ("a", at(-15), 1), ("b", at(-15), 2)]
    warehouse.store(RAW_TABLE, readings(spark, *values))
    with monkeypatch.context() as patch, pytest.raises(
        MissingKeysError, match="2025-06-30"
    ):
        patch.setattr(
            compaction, "drop_later_arrivals", lambda df, *_: df.where("key = 'a'")
        )
        compact(warehouse, RAW_TABLE, RAW_TABLE.keys, TODAY)
    assert rows(RAW_TABLE.read(warehouse).drop("collection_date")) == values
    compact(warehouse, RAW_TABLE, RAW_TABLE.keys, TODAY)
    assert rows(RAW_TABLE.read(warehouse).drop("collection_date")) == values[1:]


def test_deduplicates_on_narrower_natural_key_and_treats_nulls_as_distinct(
    spark, warehouse
):
    warehouse.store(
        RAW_TABLE,
        readings(
            spark,
            *((key, at(-15), value) for key, value in zip("dcba", [None, None, 1, 1])),
        ),
    )
    compact(warehouse, RAW_TABLE, ["value"], TODAY)
    assert rows(RAW_TABLE.read(warehouse), "key") == [("a",), ("c",), ("d",)]


def test_large_partition_is_split_into_multiple_files(spark, warehouse):
    partition_df = spark.range(60_000, numPartitions=12).selectExpr(
        "sha(string(id)) AS key", "timestamp_seconds(id) AS time"
    )
    warehouse.store(RAW_TABLE, partition_df)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    ):
        (stats,) = compact(warehouse, RAW_TABLE, RAW_TABLE.keys, TODAY)
    assert (
        stats["rows_after"] == 60_000
        and 1 < stats["files_after"] < 6 < stats["files_before"]
    )


def test_compact_command_drops_superseded_rows_so_reads_skip_deduplication(
    spark, warehouse
):
    table = SeriesTable("readings", ["key", "time"], "time", arrival=["value"])
    for arrival in (5, 3):
        warehouse.store(table, readings(spark, ("a", at(-15), arrival)))
    cli.main(["compact", "--warehouse", warehouse.root, "--as-of", "2025-07-01T02:00"])
    assert rows(table.on_disk(warehouse), "value") == [(3,)]
    assert (
        "Join"
        not in table.read(warehouse)._jdf.queryExecution().executedPlan().toString()
    )
    assert rows(
        warehouse.write(table, readings(spark, ("a", at(-15), 1))), "value"
    ) == [(1,)]


def test_compaction_report_is_stable_across_batch_boundaries_and_reruns(
    spark, land, warehouse
):
    late_series = series("vm-1", 2, [1, None, 2], -15, landed_at=at(100))
    on_time_series = series("vm-2", 2, None, -30)
    landing = land(
        perf_series=[
            late_series,
            late_series,
            on_time_series,
            on_time_series,
            *[series("vm-1", 2, [10])] * 2,
        ],
        vm_polls=[vm("vm-1", -15, config={"template": True})] * 3,
        host_polls=[host("host-1", cpu_used=5)] * 2,
    )
    yesterday = TODAY - timedelta(days=1)
    for cutoffs in ([at(0)], []):
        assert rows(
            series_history_compaction(spark, landing, warehouse.root, cuts=cutoffs)
        ) == [
            ("host_polls", "vc", TODAY, False, 2, 2, 0, 1, 1, 10),
            ("perf_series", "vc", yesterday, True, 4, 2, 2, 2, 2, 3),
            ("perf_series", "vc", TODAY, False, 2, 2, 0, 1, 1, 20),
            ("vm_polls", "vc", yesterday, True, 3, 1, 2, 1, 1, None),
        ]

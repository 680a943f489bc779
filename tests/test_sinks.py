import csv
import io
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from rackledger.sinks.exports import BlockExport, CsvExport, JsonBatchExport, JsonExport
from rackledger.sinks.tables import (
    InventoryTable,
    SeriesTable,
    SnapshotTable,
    TableNotFoundError,
    open_table,
)
from rackledger.sinks.wide_tables import CELLS_COLUMN, WideTables, collect_metrics
from tests.builders import at, frame
from tests.support import assert_same_rows, read_export_json, read_export_text, rows

READINGS_TABLE = SeriesTable("readings", ["key", "time"], "time")


def readings(spark, *records):
    return frame(spark, "key string, time timestamp, value int", list(records))


def with_failing_column(df):
    return df.withColumn("value", F.raise_error("the executor is gone").cast("int"))


def test_reload_preserves_existing_rows_and_inserts_only_new_keys(spark, warehouse):
    warehouse.write(
        READINGS_TABLE,
        readings(spark, ("a", at(-1), 1), ("a", at(0), 2), ("a", None, 3)),
    )
    stored_df = warehouse.write(
        READINGS_TABLE,
        readings(spark, ("a", at(0), 99), ("a", None, 99), ("b", at(0), 4)),
    )
    assert rows(stored_df, "value") == [(1,), (2,), (3,), (4,)]
    partitions = {
        path.name
        for path in Path(warehouse.path("readings")).glob("collection_date=2*")
    }
    assert partitions == {"collection_date=2025-06-30", "collection_date=2025-07-01"}


def test_load_reads_only_date_partitions_in_batch(spark, warehouse):
    warehouse.write(
        READINGS_TABLE, readings(spark, ("a", at(days=-9), 1), ("a", at(0), 2))
    )
    for file in Path(warehouse.path("readings")).glob(
        "collection_date=2025-06-22/part-*"
    ):
        file.write_text("deliberately corrupted for the test")
    stored_df = warehouse.write(READINGS_TABLE, readings(spark, ("a", at(5), 3)))
    assert rows(stored_df.where("collection_date = '2025-07-01'"), "value") == [
        (2,),
        (3,),
    ]


def test_retry_after_partial_commit_completes_load_without_duplicates(spark, warehouse):
    batch_df = readings(spark, ("a", at(-1), 1), ("a", at(0), 2))
    warehouse.write(READINGS_TABLE, batch_df)
    # Simulate an interrupted job commit: one partition is in the table, the other still in the task output directory.
    table_path = Path(warehouse.path("readings"))
    task_output_dir = (
        table_path / "_temporary" / "0" / "task_202507010000_0001_m_000000"
    )
    task_output_dir.mkdir(parents=True)
    shutil.move(table_path / "collection_date=2025-07-01", task_output_dir)
    assert rows(warehouse.write(READINGS_TABLE, batch_df), "value") == [(1,), (2,)]


def test_earlier_arrival_replaces_stored_row(spark, warehouse):
    table = SeriesTable("readings", ["key", "time"], "time", arrival=["value"])
    for arrival in (5, 3, 4, 3):
        stored_df = warehouse.write(table, readings(spark, ("a", at(0), arrival)))
    assert rows(stored_df, "value") == [(3,)]


def test_only_out_of_order_keys_are_deduplicated_on_read(spark, warehouse):
    table = SeriesTable("readings", ["key", "time"], "time", arrival=["value"])
    for batch in (
        [("a", at(0), 5), (None, at(0), 5)],
        [("a", at(0), 6), ("b", at(0), 6)],
    ):
        stored_df = warehouse.write(table, readings(spark, *batch))
    assert "Exchange" not in stored_df._jdf.queryExecution().executedPlan().toString()
    stored_df = warehouse.write(table, readings(spark, (None, at(0), 1)))
    assert rows(stored_df, "key", "value") == [(None, 1), ("a", 5), ("b", 6)]
    assert rows(open_table(warehouse, "readings_contested_keys"), "key") == [(None,)]


def test_table_can_keep_duplicates_while_skipping_reloaded_rows(spark, warehouse):
    table = SeriesTable(
        "readings", ["key", "time"], "time", keeps_repeats=True, file_format="json"
    )
    reading = ("", at(microseconds=1), None)
    warehouse.write(table, readings(spark, reading))
    assert (
        rows(
            warehouse.write(table, readings(spark, reading, reading)),
            "key",
            "time",
            "value",
        )
        == [reading] * 2
    )


def test_schema_evolution_adds_columns_and_rejects_type_changes(spark, warehouse):
    warehouse.write(READINGS_TABLE, readings(spark, ("a", at(0), 1)))
    warehouse.write(
        READINGS_TABLE,
        readings(spark, ("b", at(0), 2)).withColumnRenamed("value", "extra"),
    )
    assert rows(READINGS_TABLE.read(warehouse), "key", "value", "extra") == [
        ("a", 1, None),
        ("b", None, 2),
    ]
    with pytest.raises(TypeError, match="readings.value"):
        warehouse.write(
            READINGS_TABLE, readings(spark).withColumn("value", F.lit("text"))
        )


def test_failed_write_preserves_previous_snapshot(spark, warehouse):
    table = SnapshotTable("state")
    with pytest.raises(TableNotFoundError):
        table.read(warehouse)
    first_snapshot_df = warehouse.write(table, readings(spark, ("a", at(0), 1)))
    with pytest.raises(Exception, match="the executor is gone"):
        warehouse.write(table, with_failing_column(first_snapshot_df))
    assert rows(table.read(warehouse), "value") == [(1,)]
    assert rows(warehouse.write(table, readings(spark, ("a", at(0), 2))), "value") == [
        (2,)
    ]
    assert rows(first_snapshot_df, "value") == [(1,)]


def test_snapshot_can_overwrite_individual_groups(spark, warehouse):
    table = SnapshotTable("state", replace_by=["key"])
    warehouse.write(
        table, readings(spark, ("a", at(0), 1), ("a", at(1), 2), ("b", at(0), 3))
    )
    assert rows(warehouse.write(table, readings(spark, ("a", at(2), 4))), "value") == [
        (3,),
        (4,),
    ]


def test_inventory_accepts_empty_first_batch_and_ignores_older_versions(
    spark, warehouse
):
    table = InventoryTable("things", ["key"], version=["time"], partition_by=["key"])
    for batch in ([], [("a", at(5), 1)], [("a", at(0), 2)]):
        stored_df = warehouse.write(table, readings(spark, *batch))
    assert rows(stored_df) == [("a", at(5), 1, at(0), at(5))]


def test_load_writes_remaining_tables_when_one_fails(spark, warehouse):
    batch_df = readings(spark, ("a", at(0), 1))
    with pytest.raises(Exception, match="the executor is gone"):
        warehouse.load(
            {
                SnapshotTable("broken"): with_failing_column(batch_df),
                READINGS_TABLE: batch_df,
            }
        )
    assert READINGS_TABLE.read(warehouse).count() == 1


def test_json_export_omits_nulls_but_keeps_zero_false_and_empty_strings(
    spark, warehouse
):
    ddl = "a int, b boolean, c string, d string, e timestamp"
    df = frame(spark, ddl, [(0, False, "", None, at(microseconds=7))])
    assert_same_rows(warehouse.write(JsonExport("out"), df), df)
    assert read_export_json(warehouse, "out") == [
        {"a": 0, "b": False, "c": "", "e": "2025-07-01T00:00:00.000007Z"}
    ]


def test_json_batch_export_splits_skewed_units_and_exports_each_unit_once(
    spark, warehouse
):
    export = JsonBatchExport("out", unit=["unit"], batch_size=50)
    df = spark.range(1000).selectExpr("IF(id < 990, 0, id) AS unit", "id")
    warehouse.write(export, df.where("id < 995"))
    batches = read_export_json(warehouse, "out", "batches/part-*")
    assert all(
        len({record["unit"] for record in batch}) == 1 and len(batch) < 100
        for batch in batches
    )

    warehouse.write(export, df)
    assert_same_rows(warehouse.write(export, df), df)
    assert len(list(warehouse.versions("out").committed())) == 2


def test_csv_export_quotes_special_characters_and_partitions_by_group(spark, warehouse):
    names = [' a;"b" ', "Ürün/1", "Örün/1", "two\nlines"]
    export = CsvExport(
        "out",
        separator=";",
        compression="gzip",
        apart_by=["name"],
        decimals={"x": 2, "y": 0},
    )
    warehouse.write(
        export,
        frame(
            spark,
            "name string, x double, y double",
            [(name, 1234.5, None) for name in names],
        ),
    )
    lines = list(
        csv.reader(
            io.StringIO(read_export_text(warehouse, "out", "by_name=*/part-*.gz")),
            delimiter=";",
        )
    )
    assert lines[::2] == [["name", "x", "y"]] * len(names)
    assert sorted(lines[1::2]) == sorted([name, "1234.50", ""] for name in names)


def test_block_export_writes_each_value_on_one_line(spark, warehouse):
    export = BlockExport(
        "out",
        {"Note": "note", "Used GB": "used", "Owner": "owner"},
        decimals={"used": 2},
    )
    warehouse.write(
        export,
        frame(spark, "note string, used double, owner string", [("a\n\nb", 2.0, None)]),
    )
    assert (
        read_export_text(warehouse, "out") == "Note: a  b\nUsed GB: 2.00\nOwner: \n\n"
    )


def load_metrics(spark, warehouse, tables, minute, metrics):
    metric_rows = [("x", at(minute), *metric) for metric in metrics.items()]
    df = frame(
        spark, "kind string, time timestamp, metric string, value string", metric_rows
    )
    (stored_df,) = warehouse.load(
        tables.batches(warehouse, collect_metrics(df, ["kind", "time"], ["time"]))
    ).values()
    return [
        row.asDict()
        for row in stored_df.orderBy("time")
        .drop("time", CELLS_COLUMN, "collection_date")
        .collect()
    ]


def test_wide_tables_add_typed_columns_without_data_loss(spark, warehouse):
    tables = WideTables("wide", ["x"], ["time"], "time")
    load_metrics(spark, warehouse, tables, 0, {"watts": "5", "on": "True", "unset": ""})
    new_metrics = {
        "watts": "timeout",
        "WATTS": "7",
        "door": "open",
        "time": "noon",
        "bad name": "1",
    }
    assert load_metrics(spark, warehouse, tables, 1, new_metrics) == [
        {"watts": 5.0, "on": True, "door": None, "other_metrics": {}},
        {
            "watts": None,
            "on": None,
            "door": "open",
            "other_metrics": {k: v for k, v in new_metrics.items() if k != "door"},
        },
    ]


def test_retyped_columns_are_independent_of_load_order(spark, warehouse):
    loads = [
        (0, {"watts": "down", "on": "1"}),
        (1, {"watts": "5", "on": "True"}),
        (2, {"watts": "7", "on": "false"}),
    ]
    for name, order in {"forward": loads, "backward": loads[::-1]}.items():
        tables = WideTables(name, ["x"], ["time"], "time")
        for minute, metrics in order:
            load_metrics(spark, warehouse, tables, minute, metrics)
        retyped_df = (
            tables.retyped(warehouse, "x")
            .orderBy("time")
            .drop("time", CELLS_COLUMN, "collection_date")
        )
        assert retyped_df.dtypes[:2] == [("on", "boolean"), ("watts", "double")]
        assert retyped_df.collect() == [
            (None, None, loads[0][1]),
            (True, 5.0, {}),
            (False, 7.0, {}),
        ]


def test_wide_tables_create_one_column_per_metric_without_limit(spark, warehouse):
    tables = WideTables("wide", ["x"], ["time"], "time")
    metrics = {f"m{i}": i for i in range(450)} | {"long" * 100: 7}
    stored_rows = load_metrics(
        spark,
        warehouse,
        tables,
        0,
        {name: str(value) for name, value in metrics.items()},
    )
    assert stored_rows == [metrics | {"other_metrics": {}}]
    assert tables.column_report(warehouse).where("filled_rows = 1").count() == 451


def test_wide_tables_preserve_integer_precision(spark, warehouse):
    tables = WideTables("wide", ["x"], ["time"], "time")
    large_int = 2**53 + 1
    load_metrics(
        spark, warehouse, tables, 0, {"octets": str(large_int), "watts": "1.5"}
    )
    assert load_metrics(
        spark, warehouse, tables, 1, {"octets": "0.5", "watts": str(large_int)}
    ) == [
        {"octets": large_int, "watts": 1.5, "other_metrics": {}},
        {
            "octets": None,
            "watts": None,
            "other_metrics": {"octets": "0.5", "watts": str(large_int)},
        },
    ]

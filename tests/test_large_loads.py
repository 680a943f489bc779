"""Tests that large loads stay within memory and disk limits: bounded task sizes, few shuffles and compressed files."""

import pytest
from pyspark.sql import functions as F

from rackledger.functions.times import DAY
from rackledger.operators.partitioning import spread
from rackledger.plans.virtualization import trends
from rackledger.plans.virtualization.counters import perf_sample_rows, perf_window_stats
from rackledger.plans.virtualization.deliveries import warehouse_delivery_cycle
from rackledger.plans.virtualization.metrics import host_metrics_wide, vm_metrics_wide
from rackledger.session import session_settings
from rackledger.sinks.compaction import compact
from rackledger.sinks.days import DatePartitions
from rackledger.sinks.tables import SeriesTable
from rackledger.sources.landing import Landing
from rackledger.sources.measurements import parse_measurement_lines
from rackledger.streaming.perf_windows import get_on_time_samples, window_stats
from tests.builders import at, frame, host, series, vm
from tests.support import list_data_files, rows

CPU = "cpu.usage.average"
ENTITY_COUNT = 120
MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


@pytest.fixture
def small_tasks(monkeypatch):
    """Treat every DataFrame as large and lower the target task size to ten rows."""
    monkeypatch.setattr("rackledger.operators.partitioning.ROWS_PER_TASK", 10)
    monkeypatch.setattr(
        "rackledger.operators.partitioning.is_obviously_small", lambda df: False
    )


def make_duplicated_series(entity_type, minute=0):
    """Build one series for each of ENTITY_COUNT hosts or VMs, with every series appearing twice."""
    return [
        series(f"{entity_type}-{i}", CPU, [1, None, 3], minute)
        for i in range(ENTITY_COUNT)
    ] * 2


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.fixture
def written(monkeypatch):
    """Record the path and DataFrame of each write to a series table."""
    original_write, writes = DatePartitions._write, []

    def recording_write(partitions, df, path, *args):
        writes.append((path, df))
        original_write(partitions, df, path, *args)

    monkeypatch.setattr(DatePartitions, "_write", recording_write)
    return writes


def test_compaction_shuffles_once_and_late_rows_need_one_write(
    spark, warehouse, written
):
    table = SeriesTable("raw", ["key", "time"], "time", keeps_repeats=True)
    ddl = "key string, time timestamp, n int"
    warehouse.store(table, frame(spark, ddl, [("a", at(-15), 1)] * 2))
    compact(warehouse, table, table.keys, at(0).date())
    assert (
        written[-1][1]._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    written.clear()
    stored_df = warehouse.write(
        table, frame(spark, ddl, [("a", at(-15), 1), ("b", at(-15), 2)])
    )
    assert rows(stored_df, "n") == [(1,), (2,)] and len(written) == 1


def test_compaction_deduplicates_large_partition_after_appends(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("rackledger.sinks.compaction.LARGE_DAY_BYTES", 1)
    table = SeriesTable("raw", ["key", "time"], "time", keeps_repeats=True)
    ddl = "key string, time timestamp, n int"
    initial_rows = [("a", at(-15), 1), ("b", at(-30), 2)]
    late_rows = [("c", at(-15), 3), (None, at(-15), 4)]
    for batch in (
        initial_rows,
        initial_rows + late_rows,
        [("d", at(-15), 5), ("a", at(days=-3), 6)],
    ):
        warehouse.store(table, frame(spark, ddl, batch * 2))
        stats = compact(warehouse, table, table.keys, at(0).date())
    assert [
        (day["rows_before"], day["rows_after"], day["files_after"]) for day in stats
    ] == [(2, 1, 1), (6, 5, 1)]
    assert rows(table.read(warehouse), "n") == [(n,) for n in range(1, 7)]


def test_vm_metrics_parallelism_scales_with_series_count(spark, land, small_tasks):
    result = vm_metrics_wide(spark, land(perf_series=make_duplicated_series("vm")))
    assert (
        rows(result, "max_sample_count", "cpu_usage_avg") == [(2, 2.0)] * ENTITY_COUNT
    )
    assert max_partition_fraction(result) < 0.25


def test_large_file_is_parsed_in_parallel(spark, monkeypatch):
    monkeypatch.setattr("rackledger.sources.measurements.TEXT_BYTES_PER_TASK", 30_000)
    text = "\n".join(
        str({"measurement": "m", "fields": {"n": i}}) for i in range(10_000)
    )
    lines_df = parse_measurement_lines(
        frame(spark, "file_id bigint, file_text string", [(1, text)])
    )
    assert (
        lines_df.where("readable AND fields['n'] = string(line_no)").count() == 10_000
    )
    assert max_partition_fraction(lines_df) < 0.25


def test_sample_rows_parallelism_scales_with_series_count(spark, land, small_tasks):
    result = perf_sample_rows(spark, land(perf_series=make_duplicated_series("vm")))
    assert (
        rows(result, "sample_no", "value")
        == [(0, 1)] * ENTITY_COUNT + [(2, 3)] * ENTITY_COUNT
    )
    assert max_partition_fraction(result) < 0.25


def test_host_metrics_parallelism_scales_with_series_count(spark, land, small_tasks):
    result = host_metrics_wide(spark, land(perf_series=make_duplicated_series("host")))
    assert rows(result, "cpu_usage_min", "cpu_usage_avg") == [(1, 2.0)] * ENTITY_COUNT
    assert max_partition_fraction(result) < 0.25


def test_percentiles_for_one_counter_and_day_are_computed_in_parallel(
    spark, land, small_tasks, monkeypatch
):
    landing = land(perf_series=make_duplicated_series("vm"))
    assert rows(
        trends.perf_daily_percentiles(spark, landing), "sample_count", "p99"
    ) == [(2 * ENTITY_COUNT, 0.03)]
    monkeypatch.setattr(trends, "daily_percentiles", lambda samples: samples)
    assert max_partition_fraction(trends.perf_daily_percentiles(spark, landing)) < 0.25


def test_delivery_is_written_in_parallel_with_few_date_partitions_per_task(
    spark, land, warehouse, small_tasks
):
    minutes = [-1440 * day for day in range(6)]
    counters = [
        series(f"vm-{i}", CPU, [1, 3], minute) for i in range(20) for minute in minutes
    ]
    landing = land(
        perf_series=counters, vm_polls=[vm("vm-1", minute) for minute in minutes]
    )
    result = warehouse_delivery_cycle(spark, landing, warehouse.root, cuts=[])
    assert rows(result, "cpu_usage_avg", "stored_polls", "stored_samples") == [
        (2.0, 6, 12)
    ]
    assert 12 <= len(list_data_files(warehouse.path("perf_series"))) < 12 + len(minutes)


def test_window_stats_parallelism_scales_with_series_count(spark, land, small_tasks):
    result = perf_window_stats(spark, land(perf_series=make_duplicated_series("vm")))
    assert (
        rows(result, "sample_count", "value_first", "value_last")
        == [(2, 1, 3)] * ENTITY_COUNT
    )
    assert max_partition_fraction(result) < 0.25


def test_streaming_window_parallelism_scales_with_sample_count(
    spark, land, small_tasks
):
    series_df = Landing(spark, land(perf_series=make_duplicated_series("vm"))).table(
        "perf_series"
    )
    result = window_stats(get_on_time_samples(series_df, DAY, DAY))
    assert result.agg(F.sum("sample_count")).first()[0] == 2 * ENTITY_COUNT
    assert max_partition_fraction(result) < 0.25


@pytest.fixture
def many_files(spark, land, small_tasks, monkeypatch):
    """Land 2,400 series in 20 files that fit in one scan task. Each series' sample is its scan partition ID."""
    original_read = Landing.table

    def read_with_partition_id(landing, name):
        df = original_read(landing, name)
        partition_id = F.spark_partition_id().cast("bigint")
        return (
            df.withColumn("sample_values", F.array(partition_id))
            if name == "perf_series"
            else df
        )

    def write_files(entity_type):
        landing = land()
        for poll_index in range(20):
            land(
                landing,
                perf_series=make_duplicated_series(entity_type, -15 * poll_index)[
                    :ENTITY_COUNT
                ],
            )
        return landing

    monkeypatch.setattr(Landing, "table", read_with_partition_id)
    with session_settings(spark, {MIN_PARTITIONS_KEY: "1"}):
        yield write_files


def test_host_metrics_input_is_scanned_in_parallel(spark, many_files):
    partition_ids = rows(host_metrics_wide(spark, many_files("host")), "cpu_usage_min")
    assert len(partition_ids) == 20 * ENTITY_COUNT
    assert max(map(partition_ids.count, set(partition_ids))) == ENTITY_COUNT


def test_window_stats_input_is_scanned_in_parallel(spark, many_files):
    partition_ids = rows(perf_window_stats(spark, many_files("vm")), "value_first")
    assert len(partition_ids) == 20 * ENTITY_COUNT
    assert max(map(partition_ids.count, set(partition_ids))) == ENTITY_COUNT


def test_min_scan_partitions_is_unchanged_for_small_input_or_if_already_higher(
    spark, small_tasks
):
    for row_count, min_partitions in ((2_000, "1"), (2_400, "500")):
        with session_settings(spark, {MIN_PARTITIONS_KEY: min_partitions}):
            spread(spark.range(row_count), ["id"])
            assert spark.conf.get(MIN_PARTITIONS_KEY) == min_partitions

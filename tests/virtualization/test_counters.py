"""Tests for performance counter statistics and the poll and counter tables."""

from datetime import date

import pytest

from rackledger.plans.virtualization import counters, metrics
from rackledger.plans.virtualization.counters import CPU_USAGE, MEMORY_USAGE
from tests.builders import at, datastore, host, series, vm
from tests.support import rows


def test_samples_keep_position_and_unknown_counters_get_fallback_name(spark, land):
    duplicated_series = series("vm-1", 999, [-1, None, 7], interval_seconds=20)
    result = counters.perf_sample_rows(
        spark,
        land(
            perf_series=[
                duplicated_series,
                duplicated_series,
                series("vm-1", CPU_USAGE, None),
            ]
        ),
    )
    assert rows(
        result,
        "sample_no",
        "sample_timestamp",
        "counter_name",
        "unit_key",
        "instance",
        "value",
    ) == [
        (0, at(-15), "counter_999", "unknown", "", -1),
        (2, at(-15, seconds=40), "counter_999", "unknown", "", 7),
    ]


def test_window_stats_merge_series_in_order_and_ignore_duplicates(spark, land):
    first_series = series("vm-1", CPU_USAGE, [None, 30, 10])
    second_series = series("vm-1", CPU_USAGE, [20, None], instance="")
    landing = land(
        perf_series=[
            second_series,
            *[first_series] * 500,
            series("vm-1", CPU_USAGE, [None], instance="0"),
        ]
    )
    assert rows(
        counters.perf_window_stats(spark, landing), *counters.STATISTIC_COLUMNS
    ) == [(3, 20.0, 10, 30, 30, 20)]


def test_vm_metrics_ignore_per_device_instances(spark, land):
    landing = land(
        perf_series=[
            series("vm-1", MEMORY_USAGE, [5000, 7000]),
            series("vm-1", MEMORY_USAGE, [9900] * 9, instance="dimm0"),
            series("vm-1", "disk.read.average", [1024]),
            series("vm-1", "datastore.read.average", [1, 2, 3], instance="*"),
            series("vm-2", MEMORY_USAGE, [1], instance="dimm0"),
        ]
    )
    columns = [
        "max_sample_count",
        "mem_usage_avg_percent",
        "disk_total_avg_mbps",
        "datastore_read_avg_kbps",
    ]
    assert rows(metrics.vm_metrics_wide(spark, landing), *columns) == [
        (3, 60.0, None, 2.0)
    ]
    assert metrics.vm_metrics_wide(
        spark, landing, metrics=["disk_read_avg_kbps"]
    ).first()[3:] == (1024.0,)


def test_host_metrics_take_max_of_each_statistic_across_instances(spark, land):
    instance_series = [
        series("host-1", CPU_USAGE, [1, 99], instance="0"),
        series("host-1", CPU_USAGE, [40, 44]),
    ]
    result = metrics.host_metrics_wide(spark, land(perf_series=instance_series))
    assert rows(result, "cpu_usage_avg", "cpu_usage_min", "cpu_usage_max") == [
        (50.0, 40, 99)
    ]

"""Tests for percentiles, forecasts, anomaly detection and rightsizing."""

from bisect import bisect_left, bisect_right
from math import ceil, floor

import pytest

from rackledger.plans.virtualization import rightsizing, trends
from rackledger.plans.virtualization.counters import CPU_USAGE
from tests.builders import GB, at, datastore, host, series, vm
from tests.support import get_column_values, rows, run_sql


def test_daily_percentiles_stay_within_error_bounds(spark, test_data):
    landing = str(test_data / "sf0.01")
    exact_results = run_sql(
        """
        SELECT vcenter_uuid, entity_type, concat_ws('.', counter_group, short_name, rollup_type) AS counter_name,
            collection_timestamp::DATE AS day, count(DISTINCT entity_moid) AS entities,
            list_sort(list(value / (coalesce(nullif(unit_scale, 0), 1) * if(unit_key = 'percent', 100, 1)))) AS samples
        FROM (SELECT *, unnest(sample_values) AS value FROM (SELECT DISTINCT * FROM perf_series))
        JOIN perf_counters USING (counter_id)
        WHERE value IS NOT NULL
        GROUP BY ALL
        """,
        landing,
    )
    for actual, expected in zip(
        rows(trends.perf_daily_percentiles(spark, landing)),
        rows(exact_results),
        strict=True,
    ):
        entity_count, samples = expected[4:]
        assert actual[:4] == expected[:4]
        assert actual[4:8] == pytest.approx(
            (len(samples), sum(samples) / len(samples), samples[0], samples[-1])
        )
        for quantile, value in zip(trends.QUANTILES.values(), actual[8:11]):
            assert value in samples
            assert bisect_right(samples, value) >= floor(
                (quantile - 0.01) * len(samples)
            )
            assert bisect_left(samples, value) + 1 <= ceil(
                (quantile + 0.01) * len(samples)
            )
        assert abs(actual[11] - entity_count) <= max(2, entity_count / 10)


def test_days_to_full_is_forecast_only_for_growing_datastores(spark, land):
    def make_poll(day, free_gb):
        datastores = [
            datastore("growing", 100 * GB, free_gb * GB),
            datastore("flat", 7 * GB + 1, GB // 3),
        ]
        return host(
            "host-1",
            day * 1440,
            datastores=[*datastores, datastore(f"seen once {day}", GB, 0)],
        )

    result = trends.datastore_fill_forecast(
        spark, land(host_polls=[make_poll(0, 60), make_poll(1, 58), make_poll(5, 50)])
    )
    flat, growing = rows(
        result, "growth_gb_per_day", "forecast_used_gb", "days_to_full"
    )
    assert (flat[0], flat[2]) == (0.0, None)
    assert growing == pytest.approx((2.0, 110.0, 25.0))


def test_later_polls_are_scored_against_stored_baselines(spark, land, warehouse):
    history = [
        series("vm-1", CPU_USAGE, [1000, 2000, -1, 3000]),
        series("vm-2", CPU_USAGE, [500, 500]),
    ]
    trends.vm_cpu_anomalies(spark, land(perf_series=history), warehouse.root)
    recent = [
        series("vm-1", CPU_USAGE, [5000], 60),
        series("vm-1", CPU_USAGE, [5001], 75),
        series("vm-2", CPU_USAGE, [9000], 60),
    ]
    for earlier, train in [
        ([], True),
        ([series("vm-1", CPU_USAGE, [1, 2], 30)], False),
    ]:
        result = trends.vm_cpu_anomalies(
            spark, land(perf_series=earlier + recent), warehouse.root, train=train
        )
        assert rows(result) == [("vc", "vm-1", 3, 20.0, 10.0, 2, 1, at(75), 50.01)]
    assert get_column_values(
        trends.CPU_BASELINES.read(warehouse), "vm_moid", order_by="vm_moid"
    ) == ["vm-1"]


def test_rightsizing_recommends_size_from_exact_demand_percentile(spark, land):
    def make_sized_vm(moid, minute, cpus, memory_mb):
        return vm(moid, minute, config={"num_cpu": cpus, "memory_size_mb": memory_mb})

    # The percentile is the 20th of 21 demand samples: 2.4 CPUs. In double precision, 0.8 * 3 / 0.8 would be just above 3.
    typical_series = series("vm-1", CPU_USAGE, [100] * 19 + [None, 8000], -30)
    landing = land(
        vm_polls=[
            make_sized_vm("vm-1", -30, 3, 0),
            make_sized_vm("vm-1", 0, 8, 1000),
            make_sized_vm("vm-new", 0, 2, None),
            vm("vm-gone", -30),
        ],
        perf_series=[
            *[typical_series] * 2,
            series("vm-1", CPU_USAGE, [9000], 0),
            series("vm-1", CPU_USAGE, [9999], 0, instance="0"),
            series("vm-1", CPU_USAGE, [9999], -15),
            series("vm-1", "mem.usage.average", [9999], -30),
            series("vm-1", "mem.usage.average", [-1, 9001], 0),
        ],
    )
    assert rows(
        rightsizing.vm_rightsizing(spark, landing).drop("vcenter_uuid", "vm_name")
    ) == [
        ("vm-1", 8, 1000, 21, 2, 2.4, 900.1, 3, 1126, 5, -126),
        ("vm-new", 2, None, 0, 0, *[None] * 6),
    ]

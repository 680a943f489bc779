"""Tests for capacity, health and power status classification, and for host rollups."""

from datetime import date

from rackledger.plans.virtualization import health, legacy_reports, power, rollups
from rackledger.plans.virtualization.counters import CPU_USAGE
from tests.builders import GB, datastore, host, series, vm
from tests.support import rows


def test_capacity_status_is_computed_before_rounding(spark, land):
    hosts = [
        host(f"host-{i}", cpu_used=cpu_used)
        for i, cpu_used in enumerate([79_999, 80_000, 90_000, None])
    ]
    hosts.append(host("host-9", hardware={"num_cpu_cores": 0, "cpu_mhz": 2000}))
    result = health.host_capacity_status(spark, land(host_polls=hosts))
    assert [
        row[1:]
        for row in rows(
            result, "host_moid", "cpu_percent", "cpu_status", "overall_status"
        )
    ] == [
        (80.0, "OK", "OK"),
        (80.0, "WARNING", "WARNING"),
        (90.0, "CRITICAL", "CRITICAL"),
        (None, "OK", "OK"),
        (None, "UNKNOWN", "OK"),
    ]


def test_health_combines_state_and_exact_counter_means(spark, land):
    running_state = {"connection_state": "connected", "power_state": "poweredOn"}
    landing = land(
        host_polls=[
            host(
                "host-1",
                runtime={**running_state, "health_info": "all sensors powered"},
            ),
            host("host-2", runtime={**running_state, "in_maintenance_mode": True}),
            host("host-3", runtime=None),
            host("host-4", runtime={**running_state, "health_info": "green"}),
        ],
        perf_series=[
            series("host-4", "disk.deviceLatency.average", [49, 50, 50]),
            series("host-4", "disk.kernelLatency.average", [0, 0, 1]),
        ],
    )
    result = health.host_health_status(spark, landing)
    assert [
        row[1:]
        for row in rows(
            result, "host_moid", "state_status", "latency_status", "summary_status"
        )
    ] == [
        ("CRITICAL", "NO_DATA", "OK"),
        ("MAINTENANCE", "NO_DATA", "WARNING"),
        ("UNKNOWN", "NO_DATA", "UNKNOWN"),
        ("OK", "CRITICAL", "CRITICAL"),
    ]


def test_datastore_health_at_threshold_boundaries(spark, land):
    datastores = [
        datastore("a", 100, 5),
        None,
        datastore("ssd", 100, 26, accessible=False),
        datastore("Ssd", 0, 0),
    ]
    result = health.datastore_health(
        spark, land(host_polls=[host("host-1", datastores=datastores)])
    )
    assert rows(
        result, "datastore_no", "used_percent", "health_status", "free_band", "is_ssd"
    ) == [
        (0, 95.0, "CRITICAL_FULL", "WARNING_10%_FREE", False),
        (2, 74.0, "CRITICAL_INACCESSIBLE", "OK", True),
        (3, None, "OK", "OK", False),
    ]


def test_power_status_and_energy_cost(spark, land):
    landing = land(
        host_polls=[host("host-1"), host("host-1", 15), host("host-2", 15)],
        perf_series=[
            series("host-1", "power.power.average", [633, 633, 634]),
            series("host-1", "power.powerCap.average", [666, 667, 667]),
            series("host-1", "power.energy.summation", [9, 7_200_000]),
            series("host-1", "power.power.average", [380, 420], 15),
            series("host-2", "power.power.average", [300], 15),
        ],
    )
    profile_df = power.host_power_profile(spark, landing, price_per_kwh=0.5)
    assert rows(profile_df, "power_status", "stability", "cost") == [
        ("CRITICAL_NEAR_CAP", "STABLE", 1.0),
        ("MEDIUM_CONSUMPTION", "MODERATE", None),
        ("NORMAL_CONSUMPTION", "STABLE", None),
    ]
    daily_df = power.datacenter_energy_cost(spark, landing)
    assert rows(
        daily_df, "usage_date", "host_count", "poll_count", "energy_kwh", "peak_watts"
    ) == [(date(2025, 7, 1), 2, 2, 2.0, 700.0)]


def test_cluster_and_legacy_rollups_differ_on_hosts_and_instances_without_samples(
    spark, land
):
    landing = land(
        host_polls=[
            host(
                "host-1",
                datastores=[
                    datastore("shared", 10 * GB, 4 * GB),
                    datastore(None, GB, 0),
                ],
            ),
            host("host-2", datastores=[datastore("shared", 10 * GB, 5 * GB)]),
            host("host-3", hardware=None),
        ],
        vm_polls=[
            vm("vm-1"),
            vm("vm-1"),
            vm("vm-2", config={"template": True}),
            vm("vm-3", host_moid="host-9"),
        ],
        perf_series=[
            series("host-1", CPU_USAGE, [1000, 3000]),
            series("host-2", CPU_USAGE, [2000, 6000]),
            series("host-1", "net.usage.average", [9], instance="nic0"),
            series("host-1", "net.usage.average", [3], instance="nic1"),
            series("host-1", "net.usage.average", [], instance="nic2"),
        ],
    )
    rollup_df = rollups.cluster_metrics_rollup(spark, landing)
    assert rows(rollup_df, "vm_count", "storage_bytes_used", "net_max_kbps") == [
        (1, 5 * GB, 1.5)
    ]
    assert rows(rollup_df, "cpu_min_percent", "cpu_avg_percent", "cpu_max_percent") == [
        (10.0, 30.0, 60.0)
    ]
    legacy_df = legacy_reports.legacy_interval_rollup(spark, landing)
    assert rows(
        legacy_df,
        "level",
        "storage_capacity_mb",
        "cpu_min",
        "cpu_avg",
        "cpu_max",
        "net_max",
    ) == [
        ("cluster", 10240, 10.0, 20.0, 30.0, 4.0),
        ("vcenter", 10240, 10.0, 20.0, 30.0, 4.5),
    ]

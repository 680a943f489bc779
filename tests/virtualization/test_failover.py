"""Tests for cluster failover capacity after a single host failure."""

from rackledger.functions.units import GB
from rackledger.plans.virtualization.failover import cluster_failover_daily
from tests.builders import at, host
from tests.support import rows


def test_cluster_lacks_failover_capacity_while_host_is_in_maintenance(spark, land):
    maintenance_runtime = {
        "connection_state": "connected",
        "power_state": "poweredOn",
        "in_maintenance_mode": True,
    }
    polls = [
        host(moid, minute, cpu_used=60_000) for moid in "aab" for minute in (0, 15, 30)
    ]
    polls += [
        host("c", 0, cpu_used=80_000),
        host("c", 15, runtime=maintenance_runtime),
        host("c", 30, cpu_used=None),
    ]
    polls += [
        host("alone", cluster_moid="small", quick_stats=None),
        host("outside", cluster_moid=None),
    ]
    assert rows(
        cluster_failover_daily(spark, land(host_polls=polls)).drop(
            "vcenter_uuid", "collection_date"
        )
    ) == [
        ("cl", 3, 1, at(15), at(15), 2, -20_000, 70 * GB),
        ("small", 1, 1, at(0), at(0), 1, 0, 0),
    ]

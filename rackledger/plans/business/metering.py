"""Per-customer metering of VM resource usage over time, in billable hosting units."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.times import (
    DAY,
    QUARTER_HOUR,
    to_microseconds,
    shift_time,
    utc_date,
)
from rackledger.functions.units import GB, KB
from rackledger.jobs import job
from rackledger.operators.deltas import with_previous_poll_time
from rackledger.operators.lookup import broadcast_if_small
from rackledger.plans.business.customers import get_labelled_vms
from rackledger.plans.virtualization.polls import VCENTER_KEY, flatten_vm_polls
from rackledger.sources.landing import Landing

_TIME_COLUMN = "collection_timestamp"
_HOUR = timedelta(hours=1)
_USAGE_COLUMNS = ["running_hours", "vcpu_hours", "memory_gb_hours", "storage_gb_hours"]


def compute_metered_intervals(polls: DataFrame, max_gap: timedelta) -> DataFrame:
    """Compute the ``hours`` covered by each vCenter poll on each ``usage_date``. Intervals never overlap.

    Each poll covers the time since the previous poll. If there is no previous poll or the gap exceeds ``max_gap``,
    usage during the gap is unknown, so the poll covers the standard 15 minutes (capped at ``max_gap``). Intervals are
    split at midnight UTC.
    """
    is_within_gap = shift_time("previous_time", max_gap) >= F.col(_TIME_COLUMN)
    start = F.when(is_within_gap, F.col("previous_time")).otherwise(
        shift_time(_TIME_COLUMN, -min(QUARTER_HOUR, max_gap))
    )
    midnight_us = F.unix_date("usage_date") * to_microseconds(DAY)
    start_us = F.greatest(F.unix_micros(start), midnight_us)
    end_us = F.least(F.unix_micros(_TIME_COLUMN), midnight_us + to_microseconds(DAY))
    return (
        with_previous_poll_time(polls, VCENTER_KEY, _TIME_COLUMN)
        .withColumn(
            "usage_date", F.explode(F.sequence(utc_date(start), utc_date(_TIME_COLUMN)))
        )
        .select(
            *VCENTER_KEY,
            _TIME_COLUMN,
            "usage_date",
            ((end_us - start_us) / to_microseconds(_HOUR)).alias("hours")
        )
        .where("hours > 0")
    )


def aggregate_usage_by_instance(vms: DataFrame, intervals: DataFrame) -> DataFrame:
    """Aggregate the count of polled VMs and their usage metrics by ``instance_uuid`` and day."""
    running_hours = F.when(F.col("power_state") == "poweredOn", F.col("hours"))
    metrics = (
        running_hours,
        running_hours * F.col("num_cpu"),
        running_hours * F.col("memory_size_mb") / KB,
        F.expr("hours * committed") / GB,
    )
    return (
        vms.join(broadcast_if_small(intervals), [*VCENTER_KEY, _TIME_COLUMN])
        .groupBy(*VCENTER_KEY, "vm_moid", "instance_uuid", "usage_date")
        .agg(
            *(
                F.sum(metric).alias(name)
                for metric, name in zip(metrics, _USAGE_COLUMNS)
            )
        )
        .groupBy("instance_uuid", "usage_date")
        .agg(
            F.count("*").alias("vm_count"),
            *(F.sum(name).alias(name) for name in _USAGE_COLUMNS)
        )
    )


def resolve_instance_owners(registered_vms: DataFrame) -> DataFrame:
    """Resolve ``attribution`` and ``customer`` per registered ``instance_uuid``; the latter is null if labels conflict."""
    has_single_owner = F.min("label_key") == F.max("label_key")
    return (
        registered_vms.where("label_key != ''")
        .groupBy("instance_uuid")
        .agg(
            F.when(has_single_owner, "registered")
            .otherwise("disputed")
            .alias("attribution"),
            F.when(has_single_owner, F.min("label_key")).alias("customer"),
        )
    )


@job
def customer_usage_daily(
    spark: SparkSession, landing_dir: str, *, max_gap: timedelta = _HOUR
) -> DataFrame:
    """Meter the running time and the vCPU, memory and storage hours of each customer's VMs per UTC day.

    vCPU and memory hours accrue only while a VM is powered on; committed storage always accrues. Null sizes count as
    0. See ``compute_metered_intervals`` for the interval each poll covers. The customer is the lowercased label in the
    current asset register. Every hour is reported exactly once: VMs without a label are ``unassigned``, and VMs with
    conflicting labels are ``disputed``.
    """
    landing = Landing(spark, landing_dir)
    intervals = compute_metered_intervals(
        landing.polls("vm_polls", VCENTER_KEY), max_gap
    )
    return (
        aggregate_usage_by_instance(
            flatten_vm_polls(landing.table("vm_polls")), intervals
        )
        .join(
            resolve_instance_owners(get_labelled_vms(landing.table("api_pages"))),
            "instance_uuid",
            "left",
        )
        .fillna("unassigned", "attribution")
        .groupBy("usage_date", "attribution", "customer")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("vm_count", *_USAGE_COLUMNS)
            )
        )
    )

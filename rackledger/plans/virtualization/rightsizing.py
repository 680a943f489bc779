"""VM rightsizing recommendations based on each VM's full usage history."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.jobs import job
from rackledger.operators.ordering import get_quantile_rows
from rackledger.plans.virtualization.changes import VM
from rackledger.plans.virtualization.counters import (
    CPU_USAGE,
    MEMORY_USAGE,
    AGGREGATE_INSTANCE,
    CounterSeries,
)
from rackledger.plans.virtualization.polls import VM_POLL_KEY, flatten_vm_polls
from rackledger.sources.landing import Landing

# Usage counter -> (resource name, sizing unit, column holding the VM's provisioned size).
RESOURCES = {
    CPU_USAGE: ("cpu", "vcpus", "num_cpu"),
    MEMORY_USAGE: ("memory", "memory_mb", "memory_size_mb"),
}

_DEMAND_COLUMNS = ["demand", "value", "size", "full_scale"]


def compute_demand_samples(vm_polls: DataFrame, series: CounterSeries) -> DataFrame:
    """Convert each VM-level usage sample to an absolute ``demand``: ``value / full_scale * size``.

    ``size`` is the provisioned size as of the sample's poll. Samples without a positive size are dropped.
    """
    samples = (
        series.of("vm", *RESOURCES)
        .where(F.col("instance") == AGGREGATE_INSTANCE)
        .samples()
    )
    size_cols = {counter: size_col for counter, (_, _, size_col) in RESOURCES.items()}
    size = F.coalesce(
        *(
            F.when(F.col("counter_name") == counter, F.col(size_cols[counter]))
            for counter in size_cols
        )
    )
    return (
        samples.withColumnRenamed("entity_moid", "vm_moid")
        .join(
            vm_polls.select(
                *VM_POLL_KEY, *(f"config.{name}" for name in size_cols.values())
            ).distinct(),
            VM_POLL_KEY,
        )
        .select(
            *VM,
            "counter_name",
            "value",
            size.alias("size"),
            F.expr("bigint(divisor) * 100 AS full_scale"),
        )
        .where("size > 0")
        .withColumn("demand", F.expr("double(value) * size / full_scale"))
    )


def compute_required_size(target_percent: int) -> Column:
    """Return the smallest integer size (at least 1) that keeps utilization at or below ``target_percent``.

    Uses decimal arithmetic and ceiling division to avoid floating-point error.
    """
    numerator = (
        "value::decimal(19, 0) * size * IF(full_scale < 0, -100, 100)::decimal(3, 0)"
    )
    denominator = f"(abs(full_scale) * {target_percent})"
    return F.expr(f"greatest(({numerator} + {denominator} - 1) DIV {denominator}, 1)")


@job
def vm_rightsizing(
    spark: SparkSession,
    landing_dir: str,
    *,
    percentile: int = 95,
    target_percent: int = 80,
) -> DataFrame:
    """Rightsize each current VM from its full usage history to identify CPU and memory to reclaim or add.

    The required size puts the VM's exact ``percentile`` of demand at ``target_percent`` utilization. Spare capacity is
    provisioned minus required size, and is negative for undersized VMs. Resources without samples get null estimates.
    """
    if not (0 < percentile <= 100 and target_percent > 0):
        raise ValueError("the percentile must be from 1 to 100, and the target above 0")
    landing = Landing(spark, landing_dir)
    demand_samples = compute_demand_samples(
        landing.table("vm_polls"), CounterSeries.landed(landing)
    )
    percentile_df = get_quantile_rows(
        demand_samples,
        [*VM, "counter_name"],
        _DEMAND_COLUMNS,
        Fraction(percentile, 100),
    )

    def pivot_by_resource(name_template: str, value: Column) -> list[Column]:
        return [
            F.max(F.when(F.col("counter_name") == counter, value)).alias(
                name_template.format(resource=resource, unit=unit)
            )
            for counter, (resource, unit, _) in RESOURCES.items()
        ]

    sizing_df = percentile_df.groupBy(VM).agg(
        *pivot_by_resource("{resource}_samples", F.col("count")),
        *pivot_by_resource(f"p{percentile}_{{unit}}", F.col("demand")),
        *pivot_by_resource("needed_{unit}", compute_required_size(target_percent)),
    )
    current_vms = flatten_vm_polls(landing.newest("vm_polls")).select(
        *VM, "vm_name", "num_cpu", "memory_size_mb"
    )
    spare_cols = {
        f"spare_{unit}": F.col(size_col) - F.col(f"needed_{unit}")
        for _, unit, size_col in RESOURCES.values()
    }
    return (
        current_vms.join(sizing_df, VM, "left")
        .fillna(0, ["cpu_samples", "memory_samples"])
        .withColumns(spare_cols)
    )

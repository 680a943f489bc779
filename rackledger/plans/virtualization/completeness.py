"""Check vCenter polls for completeness: a complete poll has host, VM and counter data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.times import minutes_between
from rackledger.jobs import job
from rackledger.operators.ordering import with_preceding_max
from rackledger.operators.reshape import union_with_tag
from rackledger.plans.virtualization.polls import VCENTER_KEY
from rackledger.session import checkpointed
from rackledger.sources.landing import Landing

_TIME_COLUMN = "collection_timestamp"
_INPUTS_BY_FLAG = {
    "has_hosts": "host_polls",
    "has_vms": "vm_polls",
    "has_counters": "perf_series",
}


@job
def poll_completeness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report which inputs contain each vCenter poll, the time since the previous poll, and the last complete poll.

    The latest-state views use each input's own latest poll, so they mix polls while the latest one is incomplete. When
    run against a warehouse, this reads only the poll indexes and does not scan the history.
    """
    landing = Landing(spark, landing_dir)
    polls = checkpointed(
        union_with_tag(
            {
                flag: landing.polls(name, VCENTER_KEY)
                for flag, name in _INPUTS_BY_FLAG.items()
            },
            "flag",
        )
        .groupBy(*VCENTER_KEY, _TIME_COLUMN)
        .agg(
            *(F.bool_or(F.col("flag") == flag).alias(flag) for flag in _INPUTS_BY_FLAG)
        )
        .withColumn(
            "complete_at",
            F.when(F.expr(" AND ".join(_INPUTS_BY_FLAG)), F.col(_TIME_COLUMN)),
        )
    )
    for value_col, output_col in {
        _TIME_COLUMN: "previous_poll",
        "complete_at": "complete_before",
    }.items():
        polls = with_preceding_max(
            polls, VCENTER_KEY, [_TIME_COLUMN], value_col, output_col
        )
    return polls.select(
        *VCENTER_KEY,
        _TIME_COLUMN,
        *_INPUTS_BY_FLAG,
        minutes_between("previous_poll", _TIME_COLUMN).alias("minutes_since_previous"),
        F.coalesce("complete_at", "complete_before").alias("last_complete_poll"),
    )

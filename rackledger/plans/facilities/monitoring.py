"""Shared helpers for monitoring polls. Each poll holds an array of items whose free-text names identify the metric."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.functions import ColumnOrName

MONITOR_POLL_KEY = ["hostid", "collection_timestamp"]


def explode_monitor_items(polls: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Deduplicate polls and return one row per item, with the poll key, ``extra_columns``, ``item_no`` and item fields.

    A poll without items yields one row with null item fields. The output stays partitioned by poll key, so
    aggregating within a poll needs no additional shuffle.
    """
    deduplicated_polls = polls.select(
        *MONITOR_POLL_KEY, *extra_columns, "host_items"
    ).dropDuplicates(MONITOR_POLL_KEY)
    items = deduplicated_polls.select(
        "*", F.posexplode_outer("host_items").alias("item_no", "item")
    )
    return items.select("*", "item.*").drop("host_items", "item")

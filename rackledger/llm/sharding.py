"""Split a corpus into contiguous shards of nearly equal size using global prefix sums.

Documents are ordered by id, except that duplicate texts form a group positioned at its smallest id. The rows are
range-partitioned in that order, and only the partition totals are collected to the driver. Each partition then computes
its running sums in parallel, offset by the totals of the preceding partitions.
"""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackledger.llm.corpus import document_id, text_hash, text_or_empty
from rackledger.llm.joins import lookup_join
from rackledger.llm.staging import staged

# A duplicate group stays in one shard unless its size exceeds both this fraction of a shard and the largest document.
MAX_GROUP_SHARE = 0.01

_CONTENT_KEY = ["text_hash", "size"]


def assign_shards(documents: DataFrame, num_shards: int) -> DataFrame:
    """Return each input row's ``doc_id``, ``text_hash``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    A document's size is its UTF-8 byte length plus one, so null and empty texts have size 1. Slots are zero-based
    within a shard. Null ids sort first, and each duplicate row gets its own slot. A text is never split, regardless of
    length. Other columns are ignored, and empty input produces no rows.

    A group of duplicate texts is assigned to the shard containing its midpoint; an oversized group is split like any
    other sequence of documents. Each shard therefore deviates from its target size by at most the largest document or
    ``MAX_GROUP_SHARE`` of a shard, whichever is greater. With very few documents, some shards are empty.
    """
    rows = _with_size_metadata(documents, F.crc32(text_or_empty()).alias("text_crc32"))
    return _assign_shard_slots(rows, num_shards, ["doc_id", "row_no"]).drop("row_no")


def write_shards(documents: DataFrame, folder: str, num_shards: int) -> None:
    """Write ``slot`` and the full ``document`` as Parquet to a new ``folder``, partitioned as ``shard=<number>``.

    A shard may span several files, whose names sort in slot order, so no task has to write a whole shard. The other
    columns break ties between rows with the same id and text.
    """
    document = F.struct("*")
    rows = _with_size_metadata(
        documents,
        document.alias("document"),
        F.xxhash64(F.to_json(document)).alias("variant"),
    )
    assignments = _assign_shard_slots(
        rows.drop("document"), num_shards, ["doc_id", "variant", "row_no"]
    ).select("row_no", "shard", "slot")
    sharded = rows.join(assignments, "row_no").select("shard", "slot", "document")
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def _with_size_metadata(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Stage each row's id, hash, size and ``row_no``, which is stable once written and lets identical rows spread."""
    size = (F.octet_length(text_or_empty()).cast("long") + 1).alias("size")
    row_no = F.monotonically_increasing_id().alias("row_no")
    return staged(
        documents.select(document_id(), text_hash(), size, row_no, *extra_columns)
    )


def _assign_shard_slots(
    rows: DataFrame, num_shards: int, tiebreakers: list[str]
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. ``tiebreakers`` must uniquely order rows with the same text."""
    if num_shards < 1:
        raise ValueError("at least one shard is needed")
    total_size, max_size = (
        value or 1 for value in rows.agg(F.sum("size"), F.max("size")).first()
    )
    ordered = _assign_ranges(
        rows, max(max_size, MAX_GROUP_SHARE * total_size / num_shards), tiebreakers
    )

    window = Window.partitionBy("range").orderBy(
        "group_id", *_CONTENT_KEY, *tiebreakers
    )
    prefix_sums = ordered.join(
        F.broadcast(_range_starts(ordered)), "range"
    ).withColumns(
        {
            "position": F.col("rows_before") + F.row_number().over(window),
            "end": F.col("bytes_before")
            + F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    # A group's rows are contiguous, so the running maximum of the start offsets is the start of the current group.
    is_unit_start = ~F.col("is_whole") | ~F.lag(F.struct(*_CONTENT_KEY)).over(
        window
    ).eqNullSafe(F.struct(*_CONTENT_KEY))
    prefix_sums = prefix_sums.withColumn(
        "start", F.when(is_unit_start, F.col("end") - F.col("size"))
    )
    unit_start = F.max("start").over(window.rowsBetween(Window.unboundedPreceding, 0))
    unit_size = F.when(F.col("is_whole"), F.col("count")).otherwise(1) * F.col("size")
    doubled_midpoint = (2 * unit_start + unit_size).cast("decimal(20, 0)")
    shard = F.call_function(
        "div", doubled_midpoint * num_shards, F.lit(2 * total_size)
    ).cast("int")
    sharded = staged(
        prefix_sums.select(*rows.columns, "position", shard.alias("shard"))
    )

    shard_starts = sharded.groupBy("shard").agg(F.min("position").alias("first"))
    with_slots = sharded.join(F.broadcast(shard_starts), "shard").withColumn(
        "slot", F.col("position") - F.col("first")
    )
    return with_slots.select(*rows.columns, "shard", "slot")


def _assign_ranges(
    rows: DataFrame, max_group_bytes: float, tiebreakers: list[str]
) -> DataFrame:
    """Add each row's duplicate group and ``range`` partition id. Only oversized groups can span partitions."""
    groups = rows.groupBy(*_CONTENT_KEY).agg(
        F.min("doc_id").alias("group_id"), F.count("*").alias("count")
    )
    groups = staged(groups.where(F.col("count") > 1))
    grouped = (
        lookup_join(rows, groups, _CONTENT_KEY, "left", spread="doc_id", counts=groups)
        .withColumns(
            {
                "group_id": F.coalesce("group_id", "doc_id"),
                "count": F.coalesce("count", F.lit(1)),
            }
        )
        .withColumn("is_whole", F.col("count") * F.col("size") <= max_group_bytes)
    )
    partitioned = grouped.repartitionByRange(
        "group_id", *_CONTENT_KEY, F.when(~F.col("is_whole"), F.struct(*tiebreakers))
    )
    # Range boundaries are sampled, so materialize the rows to keep them stable before computing any sums.
    return staged(partitioned.withColumn("range", F.spark_partition_id()))


def _range_starts(ordered: DataFrame) -> DataFrame:
    """Return the starting byte and row offsets of each range, one row per partition."""
    totals = sorted(ordered.groupBy("range").agg(F.sum("size"), F.count("*")).collect())
    range_ids, sizes, counts = zip(*totals) if totals else ((), (), ())
    offsets = {
        "range": pa.array(range_ids, pa.int32()),
        "bytes_before": pa.array([0, *accumulate(sizes)][:-1], pa.int64()),
        "rows_before": pa.array([0, *accumulate(counts)][:-1], pa.int64()),
    }
    return ordered.sparkSession.createDataFrame(pa.table(offsets))

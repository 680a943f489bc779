"""Run streaming queries that write to warehouse tables."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from rackledger.folders import list_children
from rackledger.session import session_settings
from rackledger.sinks.warehouse import Warehouse

BatchLoader = Callable[[Warehouse, DataFrame], object]


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    loader: BatchLoader,
    poll_interval: timedelta | None = None,
) -> None:
    """Pass each micro-batch of ``stream_df`` to ``loader``, resuming from the checkpoint ``checkpoint_name``.

    An interrupted batch is replayed, so ``loader`` must be idempotent. If no batch has ever been committed, it is
    called with an empty DataFrame so that its tables still get created.
    """
    checkpoint_path = warehouse.path(f"_progress/{checkpoint_name}")

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Adaptive query execution is disabled in streaming sessions, but each load is a regular batch job that needs it.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            loader(Warehouse(batch_df.sparkSession, warehouse.root), batch_df)

    writer = stream_df.writeStream.foreachBatch(load_batch)
    if poll_interval:
        writer = writer.trigger(
            processingTime=f"{poll_interval.total_seconds()} seconds"
        )
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.option("checkpointLocation", checkpoint_path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not list_children(warehouse.spark, f"{checkpoint_path}/commits", "[0-9]*"):
        loader(warehouse, warehouse.spark.createDataFrame([], stream_df.schema))

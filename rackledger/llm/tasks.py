"""Run Python functions inside Spark tasks on size-limited Arrow batches."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import rackledger
from rackledger.llm.staging import stage_file

BATCH_BYTES = 2**20

# Spark's 64 MB default is too large: the executor and its Python worker hold several off-heap copies of each batch.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_SIZE = "8m"

# One list or array per output column.
Columns = Sequence[Sequence]

_prepared_contexts = weakref.WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as an iterator of batches of about ``batch_bytes`` bytes."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in split_batch(batch, batch_bytes)
        ):
            if len(columns):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        # The Python worker is reused by later tasks, which may need this memory outside the Arrow pool.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of about ``batch_bytes`` bytes."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with the column values of each input row and return all the rows it yields."""

    def process_batch(batch: pa.RecordBatch) -> Columns:
        input_rows = zip(*(column.to_pylist() for column in batch.columns))
        return list(zip(*(row for values in input_rows for row in func(*values))))

    return map_batches(df, process_batch, schema)


def split_batch(batch: pa.RecordBatch, batch_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into chunks that exceed ``batch_bytes`` by at most their last row."""
    row_sizes = np.full(batch.num_rows, 8 * batch.num_columns, np.int64)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            element_bytes = column.nbytes // max(1, len(column.flatten()))
            row_sizes += (
                pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
                * element_bytes
            )
        elif not pa.types.is_primitive(column.type):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // batch_bytes, prepend=-1)
    )
    for start, length in zip(starts, np.diff(starts, append=batch.num_rows)):
        yield batch.slice(start, length)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_SIZE)
    context = spark.sparkContext
    if context in _prepared_contexts:
        return
    package_dir = Path(rackledger.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    context.addPyFile(
        stage_file(spark, f"rackledger-{uuid.uuid4().hex}.zip", zip_buffer.getvalue())
    )
    _prepared_contexts.add(context)

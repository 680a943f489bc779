"""Helpers for reading document tables and identifying their rows by key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.llm.joins import is_broadcastable, split_by_bloom_filter
from rackledger.llm.staging import staged

# Rows are keyed by ID and text hash, so different texts with a null or duplicate ID still get distinct keys.
ROW_KEY = ("doc_id", "text_hash")

_SMALL_INPUT_BYTES = 24 * 2**20


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory on any file system that Spark supports."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_hash() -> Column:
    """Return the hash of the text, which is the second component of ``ROW_KEY``."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def is_held_out(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id`` modulo ``folds`` is ``fold``. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def prepare_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text`` as UTF-8 bytes for CPU-bound text processing.

    Small inputs are repartitioned across all cores, since they are often a single row group that one task would read.
    """
    texts_df = documents.select(
        document_id(), text_hash(), text_or_empty().cast("binary").alias("text")
    )
    if (
        documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        > _SMALL_INPUT_BYTES
    ):
        return texts_df
    return texts_df.repartition(documents.sparkSession.sparkContext.defaultParallelism)


def exclude_by_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``ROW_KEY`` is not in ``keys`` (left anti join)."""
    return _join_on_row_key(documents, keys, "left_anti")


def filter_by_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``ROW_KEY`` is in ``keys`` (left semi join)."""
    return _join_on_row_key(documents, keys, "left_semi")


def _join_on_row_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = staged(keys.select(*ROW_KEY))
    join_condition = F.col("documents.doc_id").eqNullSafe(F.col("keys.doc_id")) & (
        text_hash() == F.col("keys.text_hash")
    )
    if is_broadcastable(keys):
        return documents.alias("documents").join(
            F.broadcast(keys.alias("keys")), join_condition, how
        )
    candidates_df, unmatched_df = split_by_bloom_filter(
        documents, text_hash(), keys.select("text_hash")
    )
    joined_df = candidates_df.alias("documents").join(
        keys.alias("keys"), join_condition, how
    )
    return joined_df.union(unmatched_df) if how == "left_anti" else joined_df

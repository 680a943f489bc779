"""Skew-resistant exact deduplication using only native Spark expressions.

To handle a single text dominating the corpus, duplicates are aggregated in three stages: per partition, per salted
digest group, and across salts. Every stage groups by the full text as well as its digest, so hash collisions cannot
merge different texts. A text whose digest occurs only once is known to be unique and is never shuffled for comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.llm.corpus import document_id, text_or_empty
from rackledger.llm.joins import salted_join, split_by_keys
from rackledger.llm.staging import staged


def mark_exact_duplicates(
    documents: DataFrame, content: Column | None = None, salts: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Rows are duplicates if their ``content`` is identical. It defaults to the raw text, and null is treated as an empty
    string. Exactly one row per group, one with the largest ID, is marked ``kept``, even if entire rows are identical.
    Null IDs sort lowest, so ``keep_id`` is null only if every ID in the group is null. Long texts are compared in full.
    Other columns are ignored, and empty input produces empty output.
    """
    return _mark_duplicates(_with_content_digest(documents, content), salts).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame, content: Column | None = None, salts: int = 64
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, breaking ties on ID with a hash of the full row."""
    rows = _with_content_digest(documents, content, F.struct("*").alias("row"))
    return (
        _mark_duplicates(rows, salts, F.xxhash64(F.to_json("row")))
        .where("kept")
        .select("row.*")
    )


def _digest(content: Column) -> Column:
    return F.sha2(content, 256)


def _with_content_digest(
    documents: DataFrame, content: Column | None, *passthrough_columns: Column
) -> DataFrame:
    content = text_or_empty() if content is None else F.coalesce(content, F.lit(""))
    return documents.select(
        document_id(),
        content.alias("content"),
        _digest(content).alias("text_sha256"),
        *passthrough_columns,
    )


def _mark_duplicates(rows: DataFrame, salts: int, *tie_breakers: Column) -> DataFrame:
    join_keys = ["text_sha256"]
    duplicate_digests_df = staged(
        rows.groupBy(*join_keys).count().where(F.col("count") > 1)
    )
    candidates_df, unique_df = split_by_keys(
        rows,
        duplicate_digests_df,
        join_keys,
        spread="doc_id",
        counts=duplicate_digests_df,
    )
    # Generated row IDs break ties between identical rows. They are stable once materialized.
    ranked_df = staged(
        candidates_df.withColumn(
            "rank", F.struct("doc_id", *tie_breakers, F.monotonically_increasing_id())
        )
    )

    groups_df = _aggregate_duplicates(ranked_df, salts).withColumnRenamed(
        "content", "group_content"
    )
    members_df = salted_join(
        ranked_df,
        staged(groups_df),
        join_keys,
        spread="rank",
        counts=duplicate_digests_df,
    )
    members_df = members_df.where(F.col("content") == F.col("group_content")).select(
        *rows.columns,
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank") == F.col("winner")).alias("kept"),
    )
    unique_row_defaults = {
        "keep_id": F.col("doc_id"),
        "group_size": F.lit(1).cast("long"),
        "kept": F.lit(True),
    }
    return members_df.unionByName(unique_df.withColumns(unique_row_defaults))


def _aggregate_duplicates(ranked_df: DataFrame, salts: int) -> DataFrame:
    """Compute the ``winner`` (maximum rank) and ``group_size`` for each distinct content value.

    All rows in a partition share one salt, so partial aggregation leaves one row per content value before the shuffle.
    For each content value, a salt's task then receives one row per partition with that salt, and the final aggregation
    receives at most ``salts`` rows.
    """
    salted_agg_df = (
        ranked_df.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("text_sha256", "salt", "content")
        .agg(F.max("rank").alias("winner"), F.count("*").alias("group_size"))
    )
    return salted_agg_df.groupBy("text_sha256", "content").agg(
        F.max("winner").alias("winner"), F.sum("group_size").alias("group_size")
    )

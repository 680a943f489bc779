"""Archive raw API responses so that any load can be replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.documents import extract_document_path, parse_document
from rackledger.jobs import job
from rackledger.operators.lookup import broadcast_if_small
from rackledger.sinks.days import DATE_COLUMN
from rackledger.sinks.tables import SeriesTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing

# Keeps every column of the landed pages, so archived rows can be used in their place.
PAGE_ARCHIVE = SeriesTable("api_page_archive", ["fetched_at", "page_id"], "fetched_at")


def with_body_metadata(pages: DataFrame) -> DataFrame:
    """Add each body's size, its SHA-256 hash, and whether it is a single valid JSON object or array."""
    is_object = extract_document_path("document", "", {}).isNotNull()
    is_array = extract_document_path("document", "", [{}]).isNotNull()
    metadata_columns = {
        "body_bytes": F.octet_length("body").cast("bigint"),
        "body_sha256": F.sha2("body", 256),
        "is_json": is_object | is_array,
    }
    return (
        pages.withColumn("document", parse_document("body"))
        .withColumns(metadata_columns)
        .drop("document")
    )


def with_duplicate_flag(archived_pages: DataFrame) -> DataFrame:
    """Add ``is_repeat``: whether an earlier page from the same run and endpoint has the same body."""
    dedup_keys = ["endpoint", "source_host", "fetched_at", "body_sha256"]
    first_occurrences = archived_pages.groupBy(dedup_keys).agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    joined = archived_pages.join(
        broadcast_if_small(first_occurrences.where("copies > 1")), dedup_keys, "left"
    )
    return joined.select(
        *archived_pages.columns,
        F.expr("(page_id > original) IS TRUE").alias("is_repeat")
    )


@job
def payload_archive_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Archive every raw API response unchanged by date, including malformed ones, and return the archive index."""
    pages = with_body_metadata(Landing(spark, landing_dir).table("api_pages"))
    return with_duplicate_flag(
        Warehouse(spark, warehouse_dir).write(PAGE_ARCHIVE, pages)
    ).select(
        "page_id",
        "endpoint",
        F.col("fetched_at").alias("collected_at"),
        DATE_COLUMN,
        "body_bytes",
        "body_sha256",
        "is_json",
        "is_repeat",
    )

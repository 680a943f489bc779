"""Parse landed API responses into typed records.

A *run* is identified by source host and fetch time. A page's *records* are the objects in its record array. A page
yields records only if its HTTP status is 200 and its entire body is valid JSON.
"""

from collections import defaultdict
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.functions.documents import extract_document_path, parse_document
from rackledger.functions.payload import (
    Fields,
    NamingStrategy,
    Shape,
    with_pushdown_barrier,
    select_shape_paths,
    cast_fields,
)
from rackledger.functions.text import snake_case
from rackledger.operators.latest import last_per_key
from rackledger.operators.lookup import broadcast_if_small
from rackledger.operators.reshape import explode_with_position

RUN_KEY = ["source_host", "fetched_at"]
RECORD_ORDER = ["fetched_at", "page_id", "record_no"]
PAGE_COLUMNS = ["source_host", "fetched_at", "landed_at", "page_id"]


@dataclass(frozen=True)
class Envelope:
    """The location of the records within a response body.

    Attributes:
        path: Dotted path of the record array; empty if the body itself is the array.
        lone_object: Whether the API returns a single record as a bare object instead of an array.
        marker: If set, the body itself is a single record, provided that it contains this section.
        header_path: Dotted path of a header object that applies to all records in the page.
    """

    path: str = ""
    lone_object: bool = False
    marker: str | None = None
    header_path: str | None = None

    def record_list(self, document_col: str, record_shape: Shape) -> Column:
        """Extract the page's record array, or null if it is missing. Non-object elements become null."""
        if self.marker:
            has_marker = extract_document_path(
                document_col, self.marker, {}
            ).isNotNull()
            return F.when(
                has_marker,
                F.array(extract_document_path(document_col, self.path, record_shape)),
            )
        record_array = extract_document_path(document_col, self.path, [record_shape])
        if self.lone_object:
            is_single_object = extract_document_path(
                document_col, self.path, {}
            ).isNotNull()
            return F.when(
                is_single_object,
                F.array(extract_document_path(document_col, self.path, record_shape)),
            ).otherwise(record_array)
        return record_array


@dataclass(frozen=True, eq=False)
class Endpoint:
    """An API resource and the schema of its records. Undeclared payload keys are ignored.

    Attributes:
        key: The payload key that identifies a record, if any.
        header: The schema of the envelope's header, whose fields are added to every record.
        naming: Maps payload keys to column names at every nesting level.
    """

    name: str
    envelope: Envelope
    key: str | None
    fields: Fields
    header: Fields = field(default_factory=dict)
    naming: NamingStrategy = snake_case

    @property
    def resource(self) -> str:
        """The endpoint name without its product prefix."""
        return self.name.partition("/")[2]

    @property
    def id_column(self) -> str:
        """The name of the record ID column."""
        return self.fields[self.key].name or self.naming(self.key)

    def only(self, *paths: str) -> "Endpoint":
        """Return a copy with the schema pruned to the ID and the dotted ``paths``, for jobs that need few fields."""
        return replace(
            self,
            fields=select_shape_paths(
                self.fields, [self.key, *paths] if self.key else paths
            ),
        )


def parse_records(
    pages_df: DataFrame, endpoint: Endpoint, record_shape: Shape
) -> DataFrame:
    """Return the endpoint's untyped records: page columns, ``record_no``, ``member`` and, if declared, ``header``."""
    successful_df = pages_df.where(
        (F.col("endpoint") == endpoint.name) & (F.col("http_status") == 200)
    )
    documents_df = successful_df.select(
        *PAGE_COLUMNS, with_pushdown_barrier(parse_document("body")).alias("document")
    )
    extracted_columns = {
        "record_list": endpoint.envelope.record_list("document", record_shape)
    }
    if endpoint.header:
        extracted_columns["header"] = extract_document_path(
            "document", endpoint.envelope.header_path, endpoint.header
        )
    passthrough_columns = [*PAGE_COLUMNS, "header"] if endpoint.header else PAGE_COLUMNS
    return explode_with_position(
        documents_df.withColumns(extracted_columns),
        passthrough_columns,
        "record_list",
        "record_no",
    )


def records(pages_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return all of the endpoint's records with their page columns, position (``record_no``) and typed fields."""
    return parse_records(pages_df, endpoint, endpoint.fields).select(
        *PAGE_COLUMNS,
        "record_no",
        *cast_fields("header", endpoint.header, endpoint.naming),
        *cast_fields("member", endpoint.fields, endpoint.naming),
    )


def get_records_with_id(pages_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the records with a non-null ID."""
    return records(pages_df, endpoint).where(F.col(endpoint.id_column).isNotNull())


def deduplicate_per_run(pages_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the latest record per run and ID, dropping duplicates from repeated records and retried pages."""
    latest_df = last_per_key(
        get_records_with_id(pages_df, endpoint),
        [*RUN_KEY, endpoint.id_column],
        RECORD_ORDER,
    )
    return latest_df.drop("landed_at", "page_id", "record_no")


def get_current_records(
    pages_df: DataFrame, endpoint: Endpoint, condition: Column | None = None
) -> DataFrame:
    """Return the latest record per ID across all runs, considering only records that match ``condition``, if given."""
    candidates_df = get_records_with_id(pages_df, endpoint).drop(
        "source_host", "landed_at"
    )
    if condition is not None:
        candidates_df = candidates_df.where(condition)
    return last_per_key(candidates_df, [endpoint.id_column], RECORD_ORDER).drop(
        *RECORD_ORDER
    )


def classify_pages(pages_df: DataFrame, *endpoints: Endpoint) -> DataFrame:
    """Add ``record_count`` and ``problem`` columns, exactly one of which is null.

    ``problem`` is ``failed`` if the HTTP status is not 200, and ``unreadable`` if the body is invalid JSON, the record
    array is missing or the page matches none of the ``endpoints``.
    """
    names_by_envelope = defaultdict(list)
    for endpoint in endpoints:
        names_by_envelope[endpoint.envelope].append(endpoint.name)
    record_list = F.coalesce(
        *(
            F.when(F.col("endpoint").isin(names), envelope.record_list("document", {}))
            for envelope, names in names_by_envelope.items()
        )
    )
    is_successful = F.col("http_status").eqNullSafe(200)
    return (
        pages_df.withColumn("document", F.when(is_successful, parse_document("body")))
        .select(
            *pages_df.columns,
            with_pushdown_barrier(F.array_size(F.array_compact(record_list))).alias(
                "record_count"
            ),
        )
        .withColumn(
            "problem",
            F.when(~is_successful, "failed").when(
                F.col("record_count").isNull(), "unreadable"
            ),
        )
    )


def unreadable_pages(pages_df: DataFrame, *endpoints: Endpoint) -> DataFrame:
    """Return the failed or unreadable pages of ``endpoints``, with all original columns plus ``problem``."""
    endpoint_pages_df = pages_df.where(
        F.col("endpoint").isin([endpoint.name for endpoint in endpoints])
    )
    return (
        classify_pages(endpoint_pages_df, *endpoints)
        .where("problem IS NOT NULL")
        .drop("record_count")
    )


def get_latest_successful_run(pages_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the endpoint's pages from each source's latest run that returned a record array, even an empty one."""
    endpoint_pages_df = pages_df.where(F.col("endpoint") == endpoint.name)
    valid_df = classify_pages(endpoint_pages_df, endpoint).where("problem IS NULL")
    latest_runs_df = valid_df.groupBy("source_host").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    return endpoint_pages_df.join(
        broadcast_if_small(latest_runs_df), RUN_KEY, "left_semi"
    )

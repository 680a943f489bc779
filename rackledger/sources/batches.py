"""Parse collector batch files, each a JSON array of flat records of mixed types identified by ``data_type``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.functions.documents import (
    extract_document_path,
    split_json_array,
    parse_document,
)
from rackledger.functions.payload import (
    LONG,
    TEXT,
    TIME_OR_EPOCH_MILLIS,
    Fields,
    with_pushdown_barrier,
    cast_fields,
)

WHOLE_FILE_RECORD_NO = -1
ARRIVAL_ORDER = ["landed_at", "file_id", "record_no"]
ORIGIN_COLUMNS = ["source_host", "file_name", *ARRIVAL_ORDER]
_FILE_COLUMNS = ORIGIN_COLUMNS[:-1]

# Fields required to route a record.
_HEADER_FIELDS: Fields = {
    "data_type": TEXT,
    "collection_timestamp": TIME_OR_EPOCH_MILLIS,
    "id": TEXT,
    "component_moid": TEXT,
}
# Union of the remaining fields of all record types. Fields that do not apply to a type are null.
RECORD_FIELDS: Fields = {
    "name": TEXT,
    "status": TEXT,
    "actualrpo": LONG,
    "used_storage_mb": LONG,
    "memory_mb": LONG,
    "guest_os": TEXT,
}


def parse_batch_records(
    files_df: DataFrame, fields: Fields = RECORD_FIELDS
) -> DataFrame:
    """Return one typed row per record, with its origin columns, ``record_id`` and original ``raw_text``.

    A file that is not a valid JSON array yields a single row with ``record_no`` set to ``WHOLE_FILE_RECORD_NO``, null
    fields and the full file content in ``raw_text``.
    """
    shape = {**_HEADER_FIELDS, **fields}
    is_malformed = F.col("records").isNull()
    raw_texts = F.when(is_malformed, F.array("file_text")).otherwise(
        split_json_array("file_text", F.size("records"))
    )
    return _cast_records(
        files_df.withColumn(
            "document", with_pushdown_barrier(parse_document("file_text"))
        )
        .withColumn(
            "records",
            with_pushdown_barrier(extract_document_path("document", "", [shape])),
        )
        .withColumns(
            {
                "is_bad": is_malformed,
                "record": F.coalesce("records", F.array()),
                "raw_text": raw_texts,
            }
        )
        # Zip the arrays before exploding to avoid copying a full array into every output row.
        .select(
            *_FILE_COLUMNS,
            "is_bad",
            F.posexplode_outer(F.arrays_zip("record", "raw_text")).alias(
                "position", "element"
            ),
        ).select(
            *_FILE_COLUMNS,
            F.expr(f"IF(is_bad, {WHOLE_FILE_RECORD_NO}, position) AS record_no"),
            "element.*",
        ),
        shape,
    )


def reparse_records(
    quarantined_df: DataFrame, fields: Fields = RECORD_FIELDS
) -> DataFrame:
    """Rebuild ``parse_batch_records`` rows using only their origin columns and ``raw_text``."""
    shape = {**_HEADER_FIELDS, **fields}
    record = F.when(
        F.col("record_no") != WHOLE_FILE_RECORD_NO,
        extract_document_path("document", "", shape),
    )
    parsed_df = quarantined_df.withColumn("document", parse_document("raw_text"))
    return _cast_records(
        parsed_df.withColumn("record", with_pushdown_barrier(record)), shape
    )


def _cast_records(records_df: DataFrame, shape: Fields) -> DataFrame:
    return (
        records_df.where(
            F.col("record").isNotNull() | (F.col("record_no") == WHOLE_FILE_RECORD_NO)
        )
        .select(*ORIGIN_COLUMNS, *cast_fields("record", shape), "raw_text")
        .withColumn("record_id", F.coalesce("id", "component_moid"))
        .drop("id", "component_moid")
    )

"""Parse I/O statistics dumps: XML files of cumulative counters written by storage array nodes every few minutes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.functions.payload import with_pushdown_barrier
from rackledger.functions.text import null_if_empty
from rackledger.operators.latest import last_per_key

# NODE_KEY identifies a time series of dumps; DUMP_KEY identifies a single dump.
NODE_KEY = ["source_host", "dump_kind", "node"]
DUMP_KEY = [*NODE_KEY, "dump_time"]

# Counter attributes common to all objects, and latency attributes specific to volumes.
COMMON_COUNTERS = (
    "ro wo rb wb re we rq wq ure uwe urq uwq pre pwe pro pwo rxl wxl".split()
)
VOLUME_COUNTERS = "rl wl rlw wlw".split()
COUNTERS = COMMON_COUNTERS + VOLUME_COUNTERS

# The prefix is the dump kind: volumes (Nv), managed disks (Nm), drives (Nd) or nodes (Nn).
_FILE_NAME_PATTERN = r"^(Nv|Nm|Nd|Nn)_stats_(.+)_(\d{6}_\d{6})\z"

# Comments, CDATA sections and processing instructions. A "<" starts a tag or declaration only outside of these.
_NON_ELEMENT_PATTERN = r"<!--.*?-->|<!\[CDATA\[.*?]]>|<\?.*?\?>"
_ATTRIBUTES_PATTERN = r"""(?:[^"'/>]++|"[^"]*+"|'[^']*+')*+"""
# Captures a start tag's attributes. Non-element markup matches with an empty capture, so tags inside it are skipped.
_START_TAG_PATTERN = (
    rf"(?s){_NON_ELEMENT_PATTERN}|<(?:[\w.-]++:)?%s\s({_ATTRIBUTES_PATTERN})"
)
_EMPTY_ROOT_PATTERN = rf"(?s)\A((?:[^<]++|{_NON_ELEMENT_PATTERN}|<!)*+<([^\s/>]++){_ATTRIBUTES_PATTERN})/>"
# Content allowed after the root element: whitespace, comments and processing instructions.
_EPILOGUE_PATTERN = r"(?:[ \t\r\n]++|<!--(?:[^-]++|-(?!-))*+-->|<\?(?!(?i:xml)[\s?])[\p{L}_][^\s?]*+(?:\s.*?)?\?>)*+\z"
_UP_TO_LAST_TAG_PATTERN = rf"(?s)\A\uFEFF?((?:[^<]++|{_NON_ELEMENT_PATTERN}|<(?!/[^<>]++>{_EPILOGUE_PATTERN}))*+)"

_COPY, _END = "copied_object", "end_of_dump"
_XML_OPTIONS = {
    "columnNameOfCorruptRecord": "damaged",
    "ignoreSurroundingSpaces": "false",
}


def with_file_name_parts(files_df: DataFrame) -> DataFrame:
    """Add ``dump_kind``, ``node`` and ``dump_time`` from the file name. ``dump_time`` is null for invalid names."""
    dump_kind, node, timestamp_str = (
        null_if_empty(F.regexp_extract("file_name", _FILE_NAME_PATTERN, group))
        for group in (1, 2, 3)
    )
    dump_time = F.try_to_timestamp(
        F.concat(timestamp_str, F.lit("Z")), F.lit("yyMMdd_HHmmssX")
    )
    return files_df.withColumns(
        {"dump_kind": dump_kind, "node": node, "dump_time": dump_time}
    )


def validate_dumps(files_df: DataFrame) -> DataFrame:
    """Add the file name parts and a ``problem`` column: ``misnamed``, ``malformed`` or null.

    ``file_text`` is retained only for invalid files.
    """
    return _parse_xml(files_df, F.lit("")).drop("xml")


def parse_dumps(files_df: DataFrame, counters: list[str] = COUNTERS) -> DataFrame:
    """Like ``validate_dumps``, but also add ``objects``: the dump kind's elements at any depth, in document order."""
    tag = (
        F.when(F.col("dump_kind") == "Nv", "vdsk")
        .when(F.col("dump_kind") == "Nn", "node")
        .otherwise("mdsk")
    )
    tag_attributes = F.regexp_extract_all(
        "file_text", F.format_string(_START_TAG_PATTERN, tag), 1
    )
    # A schema can only address elements at fixed depths, so append a childless copy of each element to the root.
    copied_elements = F.concat(
        F.lit(f"<{_COPY} "), F.array_join(tag_attributes, f"/><{_COPY} "), F.lit("/>")
    )
    attributes_ddl = ", ".join(
        f"_{name}: string" for name in ("id", "idx", "cluster_id", *counters)
    )
    parsed_df = _parse_xml(
        files_df, copied_elements, f"{_COPY} array<struct<{attributes_ddl}>>"
    )
    return parsed_df.withColumn("objects", F.col("xml")[_COPY]).drop("xml")


def _parse_xml(
    files_df: DataFrame, extra_elements: Column, *field_ddls: str
) -> DataFrame:
    """Parse each file into an ``xml`` column, inserting ``extra_elements`` and a sentinel before its last tag.

    Spark's parser stops at the end of the root element and ignores trailing content. The sentinel is parsed as a child
    of the root only if the last tag closes the root, so the parser itself verifies where the document ends.
    """
    replacement = F.concat(
        F.lit("$1"),
        F.regexp_replace(extra_elements, r"[\\$]", r"\\$0"),
        F.lit(f"<{_END}>true</{_END}>"),
    )
    xml_text = F.regexp_replace(
        F.regexp_replace("file_text", _EMPTY_ROOT_PATTERN, "$1></$2>"),
        _UP_TO_LAST_TAG_PATTERN,
        replacement,
    )
    xml_schema = ", ".join([*field_ddls, f"{_END} boolean", "damaged string"])
    is_well_formed = F.expr(f"xml.{_END} IS TRUE AND xml.damaged IS NULL")
    return (
        with_file_name_parts(files_df)
        .select(
            "*",
            with_pushdown_barrier(F.from_xml(xml_text, xml_schema, _XML_OPTIONS)).alias(
                "xml"
            ),
        )
        .withColumn(
            "problem",
            F.when(F.col("dump_time").isNull(), "misnamed").when(
                ~is_well_formed, "malformed"
            ),
        )
        .withColumn(
            "file_text", F.when(F.col("problem").isNotNull(), F.col("file_text"))
        )
    )


def get_valid_dumps(parsed_df: DataFrame) -> DataFrame:
    """Return one row per dump with the ``objects`` from its latest valid file."""
    return get_latest_valid_files(parsed_df, "objects").drop("file_id")


def get_latest_valid_files(validated_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per dump with its ``file_id``, deduplicating redeliveries by keeping the latest valid file."""
    return last_per_key(
        validated_df.where("problem IS NULL").select(*DUMP_KEY, "file_id", *columns),
        DUMP_KEY,
        ["file_id"],
    )


def explode_dump_objects(
    dumps_df: DataFrame, counters: list[str] = COUNTERS
) -> DataFrame:
    """Return one row per dump and object, with ``object_id`` and one column per counter (null if unparseable).

    Drives are keyed by index. Nodes are keyed by cluster ID and node ID, because node IDs repeat across the clusters in
    a dump. Elements without an ID are dropped, and duplicate IDs keep the last occurrence.
    """
    dump_columns = [name for name in dumps_df.columns if name != "objects"]
    dump_kind = F.col("dump_kind")
    element_id = null_if_empty("element._id")
    object_id = (
        F.when(dump_kind == "Nd", null_if_empty("element._idx"))
        .when(
            dump_kind == "Nn",
            F.concat(F.concat_ws("", "element._cluster_id", F.lit("/")), element_id),
        )
        .otherwise(element_id)
    )
    objects_df = (
        dumps_df.select(
            *dump_columns, F.posexplode("objects").alias("position", "element")
        )
        .select(
            *dump_columns,
            "position",
            object_id.alias("object_id"),
            *(_parse_counter(name) for name in counters),
        )
        .where("object_id IS NOT NULL")
    )
    return last_per_key(objects_df, [*dump_columns, "object_id"], ["position"]).drop(
        "position"
    )


def _parse_counter(name: str) -> Column:
    kind_condition = "dump_kind = 'Nv' AND " if name in VOLUME_COUNTERS else ""
    raw_col = f"element._{name}"
    return F.expr(
        rf"IF({kind_condition}{raw_col} RLIKE r'^\s*[+-]?\d+\s*$', try_cast({raw_col} AS BIGINT), NULL) AS {name}"
    )

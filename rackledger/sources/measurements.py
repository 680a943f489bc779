"""Parse measurement files: one ``{measurement, time, tags, fields}`` record per line, as a Python literal or JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.functions.payload import TEXT, TIME, with_pushdown_barrier
from rackledger.operators.partitioning import choose_partition_count

TEXT_BYTES_PER_TASK = 8 * 2**20
# Adjacent lines describe the same entity, so repartition in blocks to keep them co-located.
LINES_PER_BLOCK = 256

_LINE_SCHEMA = "struct<measurement: string, time: string, tags: map<string, string>, fields: map<string, string>>"
# The parser ignores trailing content, so each line is wrapped: "complete" is set only if the entire line was parsed.
_WRAPPER_SCHEMA = f"line {_LINE_SCHEMA}, complete boolean, damaged string"
_PARSER_OPTIONS = {"allowSingleQuotes": "true", "columnNameOfCorruptRecord": "damaged"}

# Matches everything up to and including the next unquoted True, False or None.
_PYTHON_CONSTANT_PATTERN = r"""\G((?:[^'"TFN]++|'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")*+)(?:(True|False)|None)"""
_HEX_ESCAPE_PATTERN = r"\\(?<!\\\\)((?:\\\\)*+)x"


def _python_literal_to_json(line: Column) -> Column:
    """Convert Python hex escapes to JSON Unicode escapes, and ``True``, ``False`` and ``None`` to strings."""
    normalized = F.when(
        line.contains("\\x"), F.regexp_replace(line, _HEX_ESCAPE_PATTERN, r"\\$1u00")
    ).otherwise(line)
    has_constant = (
        line.contains("True") | line.contains("False") | line.contains("None")
    )
    return F.when(
        has_constant, F.regexp_replace(normalized, _PYTHON_CONSTANT_PATTERN, '$1"$2"')
    ).otherwise(normalized)


def parse_measurement_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per non-blank line: file columns, ``line_no``, ``line_text``, ``readable`` and the parsed fields.

    ``tags`` and ``fields`` are string maps, in which ``None`` becomes an empty string.

    A few megabytes of a landing table can decompress to gigabytes of text, so this function eagerly computes the text
    size and repartitions the lines accordingly before parsing.
    """
    text_bytes = files_df.agg(F.sum(F.octet_length("file_text"))).first()[0] or 0
    num_partitions = choose_partition_count(
        files_df.sparkSession, text_bytes / TEXT_BYTES_PER_TASK
    )
    file_columns = [name for name in files_df.columns if name != "file_text"]
    wrapped_json = F.concat(
        F.lit('{"line": '),
        _python_literal_to_json(F.col("line_text")),
        F.lit(', "complete": true}'),
    )
    return (
        files_df.select(
            *file_columns,
            F.posexplode(F.split("file_text", "\n")).alias("line_no", "line_text"),
        )
        .where(F.col("line_text").rlike(r"\S"))
        .repartition(
            num_partitions, "file_id", F.floor(F.col("line_no") / LINES_PER_BLOCK)
        )
        .select(
            "*",
            with_pushdown_barrier(
                F.from_json(wrapped_json, _WRAPPER_SCHEMA, _PARSER_OPTIONS)
            ).alias("parsed"),
        )
        .select(
            *file_columns,
            "line_no",
            "line_text",
            F.expr(
                "(parsed.complete AND parsed.damaged IS NULL AND parsed.line.measurement != '') IS TRUE"
            ).alias("readable"),
            TEXT.of("parsed.line.measurement").alias("measurement"),
            TIME.of("parsed.line.time").alias("time"),
            "parsed.line.tags",
            "parsed.line.fields",
        )
    )

"""Parse text reports made of ``Label: value`` blocks separated by blank lines, with LF or CRLF line endings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.functions.payload import Leaf, with_pushdown_barrier, cast_fields
from rackledger.functions.text import strip_whitespace


def parse_text_blocks(files_df: DataFrame, labels: Mapping[str, Leaf]) -> DataFrame:
    """Return one row per non-empty block: file metadata, ``block_no``, ``block_text`` and a typed column per label.

    A label ends at the first colon on its line, so values may contain colons. Undeclared labels are ignored.
    """
    metadata_columns = [name for name in files_df.columns if name != "file_text"]
    blocks = F.filter(
        F.split("file_text", r"\n\s*\n"), lambda block: block.rlike(r"\S")
    )
    values = F.struct(
        *(
            strip_whitespace(
                F.regexp_extract("block_text", rf"(?md)^\Q{label}\E:(.*)", 1)
            ).alias(label)
            for label in labels
        )
    )
    return (
        files_df.select(
            *metadata_columns, F.posexplode(blocks).alias("block_no", "block_text")
        )
        .select("*", with_pushdown_barrier(values).alias("values"))
        .select(
            *metadata_columns,
            "block_no",
            "block_text",
            *cast_fields("`values`", dict(labels)),
        )
    )

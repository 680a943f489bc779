"""Read payloads that were landed as raw files rather than as table rows.

File metadata is parsed from the path, and the modification time is used as the arrival time::

    files/<file kind>/<source host>/<file name>
    pages/<product>/<resource>/<source host>/<run time as yyyyMMddTHHmmssZ>/<page number>.json
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.functions.text import fill_null

RAW_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

_PAGE_NUMBER_BITS = 16


def _get_path_segment(position_from_end: int) -> Column:
    return F.split_part("path", F.lit("/"), F.lit(-position_from_end))


def site_files(files: DataFrame) -> DataFrame:
    """Convert raw site files to the ``landed_files`` schema."""
    return files.select(
        F.xxhash64(F.substring_index("path", "/", -3), "modificationTime").alias(
            "file_id"
        ),
        _get_path_segment(3).alias("file_kind"),
        _get_path_segment(2).alias("source_host"),
        _get_path_segment(1).alias("file_name"),
        F.col("modificationTime").alias("produced_at"),
        F.col("modificationTime").alias("landed_at"),
        F.col("content").cast("string").alias("file_text"),
    )


def saved_pages(files: DataFrame) -> DataFrame:
    """Convert saved API responses to the ``api_pages`` schema. Within a run, ids are ordered by page number."""
    run_hash = F.xxhash64(*(_get_path_segment(position) for position in (5, 4, 3, 2)))
    page_number = fill_null(
        F.regexp_substr(_get_path_segment(1), F.lit(r"\d+")).try_cast("int"), 0
    )
    return files.select(
        F.shiftleft(run_hash, _PAGE_NUMBER_BITS)
        .bitwiseXOR(page_number)
        .alias("page_id"),
        F.concat_ws("/", _get_path_segment(5), _get_path_segment(4)).alias("endpoint"),
        _get_path_segment(3).alias("source_host"),
        F.coalesce(
            F.try_to_timestamp(_get_path_segment(2), F.lit("yyyyMMdd'T'HHmmssX")),
            "modificationTime",
        ).alias("fetched_at"),
        F.col("modificationTime").alias("landed_at"),
        F.lit(200).alias("http_status"),
        F.col("content").cast("string").alias("body"),
    )


class RawLayout(NamedTuple):
    """Raw-file source for a landing table: its directory, nesting depth and file-to-row conversion."""

    folder: str
    depth: int
    to_rows: Callable[[DataFrame], DataFrame]

    def pattern(self, root: str) -> str:
        """Return a glob pattern matching the directories that contain the files."""
        return f"{root}/{self.folder}" + "/*" * self.depth


RAW_LAYOUTS = {
    "landed_files": RawLayout("files", 2, site_files),
    "api_pages": RawLayout("pages", 4, saved_pages),
}

"""String helpers for names, labels and identifiers."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rackledger.functions import ColumnOrName


def snake_case(key: str) -> str:
    """A payload key as a column name: ``freeGB`` is ``free_gb`` and ``default-index`` is ``default_index``."""
    words = re.findall(r"[A-Z]+\d*(?![a-z])|[A-Z]?[a-z\d]+", key)
    return "_".join(words).lower()


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(" \t\r\n\f\v"))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def fill_null(value: ColumnOrName, default: str | float | bool) -> Column:
    """Replace null with a literal default."""
    return F.coalesce(value, F.lit(default))


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a manually entered name for comparison: collapse whitespace, trim and lowercase."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def normalize_metric_name(label: ColumnOrName) -> Column:
    """A free-text label as a column name: ``Power (Watts)`` is ``power_watts``."""
    underscored = F.translate(F.lower(strip_whitespace(label)), " ", "_")
    return F.regexp_replace(F.regexp_replace(underscored, "[^a-z0-9_]", ""), "__+", "_")


def changed_column_names(previous_col: str, columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the ``columns`` that differ from their fields in the struct ``previous_col``.

    The result is null if the struct is null.
    """
    changed_names = (
        F.when(~F.col(name).eqNullSafe(F.col(previous_col)[name]), name)
        for name in columns
    )
    return F.when(F.col(previous_col).isNotNull(), F.concat_ws(",", *changed_names))


def extract_site_prefix(name: ColumnOrName) -> Column:
    """Extract the site prefix: the text before the first ``-``, or the whole name if it has none."""
    return F.substring_index(name, "-", 1)

"""Unit conversions, and exact rounding and threshold checks for ratios.

Byte counts are too large for doubles to resolve ties correctly, so ratios are computed with integer arithmetic.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rackledger.functions import ColumnOrName, as_column

KB = 2**10
MB = 2**20
GB = 2**30
MHZ_PER_GHZ = 1000
JOULES_PER_KWH = 3_600_000

# Maps a source unit suffix to the suffix and divisor of its human-readable unit.
_UNIT_CONVERSIONS = {
    "_bytes": ("_gb", GB),
    "_mb": ("_gb", KB),
    "_mhz": ("_ghz", MHZ_PER_GHZ),
}


def to_readable_units(columns: Iterable[str]) -> dict[str, Column]:
    """Derive a GB or GHz column, rounded to two decimal places, for each ``_bytes``, ``_mb`` or ``_mhz`` column."""
    return {
        name.removesuffix(source_suffix)
        + target_suffix: F.round(F.col(name) / divisor, 2)
        for name in columns
        for source_suffix, (target_suffix, divisor) in _UNIT_CONVERSIONS.items()
        if name.endswith(source_suffix)
    }


def parse_bytes(size: ColumnOrName) -> Column:
    """Parse a size in binary units, such as ``12.50TB``, into whole bytes. Return null for any other format."""
    number, prefix = (
        F.regexp_extract(size, r"^(\d+(?:\.\d+)?) ?([KMGTP]?)B$", group)
        for group in (1, 2)
    )
    factor = F.pow(KB, F.find_in_set(prefix, F.lit("K,M,G,T,P"))).cast("decimal(16, 0)")
    return F.floor(number.try_cast("decimal(21, 6)") * factor).try_cast("bigint")


def to_exact_numeric(number: ColumnOrName | int) -> Column:
    """Cast an integer to a decimal wide enough to multiply without overflow or loss of precision."""
    return as_column(number).cast("decimal(28, 0)")


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName | int, places: int = 2
) -> Column:
    """Divide two integers and round half up. Return null unless the denominator is positive."""
    scale = 10 ** (places + 1)
    truncated = F.call_function(
        "div", to_exact_numeric(numerator) * scale, to_exact_numeric(denominator)
    )
    return F.when(as_column(denominator) > 0, F.round(truncated, -1) / scale)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimal places; null unless ``total`` is positive."""
    return rounded_ratio(to_exact_numeric(part) * 100, total)


def positive_or_null(number: ColumnOrName) -> Column:
    """Return the number if it is positive, otherwise null."""
    return F.when(as_column(number) > 0, as_column(number))


def meets_percent_threshold(
    part: ColumnOrName, total: ColumnOrName, threshold: int
) -> Column:
    """Check whether ``part`` is at least ``threshold`` percent of ``total``; null unless ``total`` is positive."""
    return (
        to_exact_numeric(part) * 100
        >= to_exact_numeric(positive_or_null(total)) * threshold
    )


def percent_band(
    part: ColumnOrName, total: ColumnOrName, bands: Mapping[int, str]
) -> Column:
    """Return the label of the highest threshold in ``bands`` that the unrounded percentage meets, or null if none."""
    return F.coalesce(
        *(
            F.when(meets_percent_threshold(part, total, threshold), bands[threshold])
            for threshold in sorted(bands, reverse=True)
        )
    )

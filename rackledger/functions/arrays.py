"""Row-level array operations that avoid the shuffle of an explode followed by a group-by.

Null elements keep their position in an array but are ignored by aggregations.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rackledger.functions import ColumnOrName


def size_or_zero(values: ColumnOrName) -> Column:
    """Count the non-null elements, returning 0 for a null array."""
    return F.zeroifnull(F.array_size(F.array_compact(values)))


def first_element(values: ColumnOrName) -> Column:
    """Return the first non-null element, or null if there is none."""
    return F.get(F.array_compact(values), 0)


def last_element(values: ColumnOrName) -> Column:
    """Return the last non-null element, or null if there is none."""
    return F.try_element_at(F.array_compact(values), F.lit(-1))


def total(values: ColumnOrName, spark_type: str = "bigint") -> Column:
    """Sum the non-null elements. Like SQL's ``sum``, return null if there are none."""
    return F.aggregate(
        values, F.lit(None).cast(spark_type), lambda acc, x: F.coalesce(acc + x, acc, x)
    )


def concat_arrays(*arrays: Column) -> Column:
    """Concatenate arrays in order. Unlike ``concat``, treat a null array as empty."""
    return F.flatten(F.array_compact(F.array(*arrays)))


def join_strings(strings: ColumnOrName, separator: str) -> Column:
    """Join the non-null elements in order, returning null if there are none."""
    return F.when(F.array_max(strings).isNotNull(), F.array_join(strings, separator))


def array_to_columns(
    values: ColumnOrName, name_format: str, count: int = 5
) -> list[Column]:
    """Expand the first ``count`` elements into columns numbered from 1, padding with null."""
    return [
        F.get(values, index).alias(name_format.format(index + 1))
        for index in range(count)
    ]


def let_bind(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if ``func`` reads it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def array_range(values: Column, start: Column, end: Column) -> Column:
    """Return the elements from index ``start`` to ``end``, inclusive.

    Avoids ``slice``, which would copy the whole array when used inside a lambda.
    """
    return F.transform(F.sequence(start, end), lambda index: values[index])


def running(
    values: ColumnOrName, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan, such as a cumulative sum. ``combine`` must be associative.

    A fold that appends would copy its accumulator at every element. This scan instead doubles the offset in each of
    log2(n) passes (Hillis and Steele, 1986).
    """

    def scan_step(acc: Column, offset: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    offsets = F.expr(f"array({', '.join(str(2**power) for power in range(31))})")
    return let_bind(
        values,
        lambda initial: F.aggregate(
            F.filter(offsets, lambda n: n < F.size(initial)), initial, scan_step
        ),
    )

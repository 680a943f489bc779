"""Reshape DataFrames without changing their values: union, explode and flatten."""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rackledger.functions import ColumnOrName


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.range(0).drop("id").to(schema.toNullable()).where("false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(
    dfs: Mapping[str, DataFrame], tag_col: str = "data_type"
) -> DataFrame:
    """Union DataFrames by column name, recording each one's mapping key in a leading ``tag_col`` column."""
    return union_all(
        df.select(F.lit(tag).alias(tag_col), "*") for tag, df in dfs.items()
    )


def explode_with_position(
    df: DataFrame,
    keep_cols: Iterable[ColumnOrName],
    array_col: ColumnOrName,
    position_col: str = "member_no",
) -> DataFrame:
    """Return one row per non-null array element: ``keep_cols``, the index as ``position_col``, and the element as ``member``."""
    # posexplode_outer stops the optimizer from inferring a non-empty filter that would evaluate the array again.
    return df.select(
        *keep_cols, F.posexplode_outer(array_col).alias(position_col, "member")
    ).where("member IS NOT NULL")


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten structs into one column per leaf field, named by its path. Arrays are left intact."""
    return df.selectExpr(
        *(
            ".".join(f"`{part}`" for part in path) + f" AS `{separator.join(path)}`"
            for path in _iter_leaf_paths(df.schema)
        )
    )


def _iter_leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema.fields:
        if isinstance(field.dataType, StructType):
            yield from (
                (field.name, *path) for path in _iter_leaf_paths(field.dataType)
            )
        else:
            yield (field.name,)

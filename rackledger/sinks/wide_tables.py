"""Wide metric tables with schema evolution: each new metric that a source sends is added as a column.

A *cell* is one ``metric`` of one row, consisting of its raw ``value`` and a ``version`` that orders it by recency.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rackledger.functions.payload import BOOLEAN, DOUBLE, LONG, TEXT, Leaf
from rackledger.operators.reshape import union_with_tag
from rackledger.sinks.days import DATE_COLUMN
from rackledger.sinks.merged import MergedSeries
from rackledger.sinks.tables import REVISION_COLUMN
from rackledger.sinks.warehouse import Warehouse

CELLS_COLUMN = "metric_cells"
OVERFLOW_COLUMN = "other_metrics"
# Helper columns added during reads, compaction and retention.
_INTERNAL_COLUMNS = (
    "_key",
    "_origin",
    "_rewrite",
    "_row_digest",
    "_stored_arrival",
    "_stored_key",
)

# Integers of magnitude 2^53 or more can lose precision as doubles.
_IS_UNSAFE_INTEGER = rf"($raw RLIKE r'^\s*[+-]?\d+(\.0*)?\s*$' AND abs(try_cast($raw AS DOUBLE)) >= {2**53})"
_EXACT_DOUBLE = Leaf(
    f"IF(length($raw) > 15 AND {_IS_UNSAFE_INTEGER}, NULL, {DOUBLE.template})"
)
_LEAF_BY_TYPE = {
    "double": _EXACT_DOUBLE,
    "bigint": LONG,
    "boolean": BOOLEAN,
    "string": TEXT,
}


def collect_metrics(
    cells_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return one row per key, with each metric's latest ``value`` by ``order`` (even if null) in ``CELLS_COLUMN``.

    Cells are deduplicated first, so the array size is bounded by the number of distinct metrics.
    """
    cell = F.struct("metric", F.struct(*order).alias("version"), "value")
    latest_df = cells_df.groupBy(*keys, "metric").agg(F.max(cell).alias("cell"))
    return latest_df.groupBy(*keys).agg(F.collect_list("cell").alias(CELLS_COLUMN))


def build_metric_map() -> Column:
    """Convert ``CELLS_COLUMN`` to a map from metric name to value."""
    return F.map_from_arrays(f"{CELLS_COLUMN}.metric", f"{CELLS_COLUMN}.value")


@dataclass(frozen=True, eq=False)
class WideTables:
    """A set of series tables, one per kind, each with one column per metric.

    Rows are merged cell by cell and retain ``CELLS_COLUMN`` alongside the typed columns. Several loads can therefore
    update the same row in any order and produce the same cells as a single load.

    The number of columns is unbounded. A new column is inferred as numeric or boolean if most of its initial values
    are, and as string otherwise; its type never changes afterwards. Numeric columns are doubles, unless all values are
    integers and some are too large for a double to represent exactly. No value is dropped: if it does not match the
    column type, or its metric name is an invalid or conflicting column name, the raw value is stored in the
    ``other_metrics`` map.

    Attributes:
        name: The table name prefix.
        details: Fixed non-key columns.
        text_kinds: Kinds whose metric columns are always strings, such as those with versions and serial numbers.
    """

    name: str
    kinds: Sequence[str]
    keys: Sequence[str]
    time: str
    details: Sequence[str] = ()
    text_kinds: Collection[str] = ()

    def table(
        self, kind: str, columns: Mapping[str, str] | None = None
    ) -> MergedSeries:
        """Return the table for a kind. Writing to it requires ``columns``, the types of all its metric columns."""
        pivot = partial(_pivot_metrics, columns=columns)
        return MergedSeries(
            f"{self.name}_{kind.lower()}",
            self.keys,
            self.time,
            pieces=CELLS_COLUMN,
            finish=pivot,
        )

    def metric_columns(self, warehouse: Warehouse, kind: str) -> dict[str, str]:
        """Return the name and type of each existing metric column in a kind's table."""
        schema = self.table(kind).schema(warehouse) or []
        return {
            field.name: field.dataType.simpleString()
            for field in schema
            if field.name not in self._reserved
        }

    def batches(
        self, warehouse: Warehouse, rows: DataFrame
    ) -> dict[MergedSeries, DataFrame]:
        """Map each kind's table, configured with its existing and new columns, to the batch to merge into it.

        ``rows`` must contain ``kind``, the key and detail columns, and ``CELLS_COLUMN``. It is scanned once per kind,
        so it should be cached or checkpointed.
        """
        columns_by_kind = self._with_new_columns(
            rows, {kind: self.metric_columns(warehouse, kind) for kind in self.kinds}
        )
        base_columns = [*self.keys, *self.details, CELLS_COLUMN]
        return {
            self.table(kind, columns_by_kind[kind]): rows.where(
                F.col("kind") == kind
            ).select(base_columns)
            for kind in columns_by_kind
        }

    def retyped(self, warehouse: Warehouse, kind: str) -> DataFrame:
        """Read a kind's table with its schema re-inferred from all cells, as if they had been loaded in one batch.

        Use this when a metric's initial values were unrepresentative, such as error messages from an offline sensor.
        It costs one extra scan of the cells and leaves the stored schema unchanged for existing readers.
        """
        df = (
            self.table(kind)
            .read(warehouse)
            .select(*self.keys, *self.details, CELLS_COLUMN, DATE_COLUMN)
        )
        return _pivot_metrics(
            df,
            self._with_new_columns(df.withColumn("kind", F.lit(kind)), {kind: {}})[
                kind
            ],
        )

    def column_report(self, warehouse: Warehouse) -> DataFrame:
        """Profile each table's metric columns: type, first and last non-null timestamps, and non-null and null counts."""
        cell_array_type = (
            "array<struct<column_name: string, column_type: string, filled: boolean>>"
        )
        cells_by_table = {}
        for kind in self.kinds:
            table, columns = self.table(kind), self.metric_columns(warehouse, kind)
            structs_sql = ", ".join(
                f"struct('{name}', '{columns[name]}', `{name}` IS NOT NULL)"
                for name in columns
            )
            cells_by_table[table.name] = table.read(warehouse).selectExpr(
                self.time, f"inline(array({structs_sql})::{cell_array_type})"
            )
        time_if_not_null = F.when(F.col("filled"), F.col(self.time))
        return (
            union_with_tag(cells_by_table, "table_name")
            .groupBy("table_name", "column_name", "column_type")
            .agg(
                F.min(time_if_not_null).alias("first_value_at"),
                F.max(time_if_not_null).alias("last_value_at"),
                F.count_if("filled").alias("filled_rows"),
                F.count_if(~F.col("filled")).alias("null_rows"),
            )
        )

    @property
    def _reserved(self) -> list[str]:
        return [
            *self.keys,
            *self.details,
            CELLS_COLUMN,
            OVERFLOW_COLUMN,
            REVISION_COLUMN,
            DATE_COLUMN,
            *_INTERNAL_COLUMNS,
        ]

    def _with_new_columns(
        self, rows: DataFrame, existing_columns: dict[str, dict[str, str]]
    ) -> dict[str, dict[str, str]]:
        columns_by_kind = {
            kind: dict(types) for kind, types in existing_columns.items()
        }
        for metric in self._new_metrics(rows, existing_columns):
            columns_by_kind[metric.kind][metric.name] = (
                "string" if metric.kind in self.text_kinds else metric.type
            )
        return columns_by_kind

    def _new_metrics(
        self, rows: DataFrame, columns: dict[str, dict[str, str]]
    ) -> list[Row]:
        """Find metrics that have values but no column yet, and return the kind, name and inferred type of each."""
        # Column names are case-insensitive, so only one of several names that differ by case gets a column.
        column_key_sql = "lower(kind || '/' || name)"
        used_names_sql = ", ".join(
            f"'{kind}/{name}'"
            for kind in columns
            for name in (*columns[kind], *self._reserved)
        ).lower()
        needs_long = (F.sum("doubles") < F.sum("numbers")) & (
            F.sum("longs") == F.sum("numbers")
        )
        metric_type = (
            F.when(
                F.sum("numbers") * 2 >= F.sum("filled"),
                F.when(needs_long, "bigint").otherwise("double"),
            )
            .when(F.sum("booleans") * 2 >= F.sum("filled"), "boolean")
            .otherwise("string")
        )
        return sorted(
            rows.where(F.col("kind").isin(list(self.kinds)))
            .select("kind", F.explode(build_metric_map()).alias("name", "value"))
            .where("value != ''")
            .groupBy("kind", "name")
            .agg(
                F.count("*").alias("filled"),
                F.count(DOUBLE.of("value")).alias("numbers"),
                F.count(_EXACT_DOUBLE.of("value")).alias("doubles"),
                F.count(LONG.of("value")).alias("longs"),
                F.count(BOOLEAN.of("value")).alias("booleans"),
            )
            .where(
                F.col("name").rlike(r"^\w+\z")
                & F.expr(f"{column_key_sql} NOT IN ({used_names_sql})")
            )
            .groupBy("kind", F.expr(column_key_sql))
            .agg(F.min("name").alias("name"), metric_type.alias("type"))
            .collect()
        )


def _pivot_metrics(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    typed_exprs = (
        _LEAF_BY_TYPE[columns[name]].sql(f"metrics['{name}']") + f" AS `{name}`"
        for name in columns
    )
    exclude_conditions = ["nvl(text, '') = ''"]
    for type_name, leaf in _LEAF_BY_TYPE.items():
        if names_sql := ", ".join(
            f"'{name}'" for name in columns if columns[name] == type_name
        ):
            exclude_conditions.append(
                f"key IN ({names_sql}) AND {leaf.sql('text')} IS NOT NULL"
            )
    overflow_expr = f"map_filter(metrics, (key, text) -> NOT ({' OR '.join(exclude_conditions)})) AS {OVERFLOW_COLUMN}"
    return rows.withColumn("metrics", build_metric_map()).selectExpr(
        *rows.columns, *typed_exprs, overflow_expr
    )

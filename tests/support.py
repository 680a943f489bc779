"""Test helpers for comparing results, injecting faults into loads, and running the jobs' reference SQL."""

import gzip
import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from rackledger.sinks.warehouse import Target, Warehouse
from rackledger.sources.landing import SCHEMAS

# JSON string columns, compared without regard to whitespace or key order.
_JSON_COLUMNS = {"attachments", "custom_fields", "remote_max_snapshots"}


def run_sql(query: str, landing_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in a landing directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(landing_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(query).to_arrow_table()


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all or selected columns as sorted tuples, with nulls first and timestamps in UTC."""
    if isinstance(table, DataFrame):
        table = (table.select(*columns) if columns else table).toArrow()
    values = [
        _normalize_column(name, table[name].to_pylist()) for name in table.column_names
    ]
    return sorted(
        zip(*values),
        key=lambda row: [(value is not None, _round_float(value)) for value in row],
    )


def get_column_values(df: DataFrame, column_name: str, order_by: str) -> list:
    """Return the values of a column, sorted by the ``order_by`` column."""
    return df.orderBy(order_by).select(column_name).toArrow()[0].to_pylist()


def read_export_text(warehouse: Warehouse, name: str, pattern: str = "part-*") -> str:
    """Read the current version of an export as text, concatenating its files in path order."""
    files = sorted(Path(warehouse.versions(name).current()).glob(pattern))
    return "".join(
        (
            gzip.decompress(f.read_bytes()) if f.suffix == ".gz" else f.read_bytes()
        ).decode()
        for f in files
    )


def read_export_json(warehouse: Warehouse, name: str, pattern: str = "part-*") -> list:
    """Parse the current version of a JSON Lines export into a list of records."""
    return [
        json.loads(line)
        for line in read_export_text(warehouse, name, pattern).splitlines()
    ]


def list_data_files(directory: str | Path) -> set[Path]:
    """Recursively list the data files in a directory."""
    return set(Path(directory).rglob("part-*"))


def corrupt_data_files(directory: str | Path, day: str = "") -> None:
    """Corrupt all data files in a directory, or only one day's partition, to verify they are never read."""
    files = [
        file for file in list_data_files(directory) if file.parent.name.endswith(day)
    ]
    assert files
    for file in files:
        file.write_text("deliberately corrupted for the test")


@contextmanager
def stopping(
    before: Target | None = None, after: Target | None = None
) -> Iterator[None]:
    """Inject a failure just before or just after a target is written, and assert that the block raises it."""
    original_store = Warehouse.store

    def store_or_fail(warehouse, target, batch):
        result = (
            None
            if before and before.name == target.name
            else original_store(warehouse, target, batch)
        )
        if (before or after).name == target.name:
            raise RuntimeError("stopped for the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped for the test"
    ):
        patch.setattr(Warehouse, "store", store_or_fail)
        yield


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and small floating-point differences."""
    assert list(actual.schema.names) == list(expected.schema.names)
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert got == wanted or all(
            map(_values_equal, got, wanted)
        ), f"\ngot    {got}\nwanted {wanted}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _normalize_column(name: str, values: list) -> list:
    if name not in _JSON_COLUMNS:
        return values
    return [text and json.dumps(json.loads(text), sort_keys=True) for text in values]


def _round_float(value: object) -> object:
    return float(f"{value:.9g}") if isinstance(value, float) else value


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted

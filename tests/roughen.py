"""Fuzz a copy of a landing directory by injecting null, empty and duplicate values at every nesting level."""

import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from rackledger.sources.landing import SCHEMAS
from tests.builders import write_landing

# Key columns and columns that collectors always populate.
_REQUIRED_COLUMNS = set("""
    vcenter_uuid entity_moid entity_type series_no counter_id window_start vm_moid moid object_type object_name
    switch_host port_name hostid group_name host_status page_id endpoint source_host file_id file_kind file_name
    crm_accountid crm_account_name alias_source productid layer collection_timestamp scanned_at fetched_at produced_at
    landed_at created_at updated_at
    """.split())
_EXTRA_REQUIRED_COLUMN_BY_TABLE = {
    "host_polls": "host_moid",
    "monitor_polls": "host_name",
}
_CATALOG_TABLES = ("perf_counters", "service_pages")


def write_fuzzed_landing(
    source_dir: Path, output_dir: Path, fuzz_rate: float = 0.05, seed: int = 0
) -> str:
    """Copy ``source_dir``, corrupting about ``fuzz_rate`` of its values. Duplicate rows remain identical."""
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    for name in tables.keys() - _CATALOG_TABLES:
        fuzzed_rows = [
            _fuzz_row(
                row,
                _EXTRA_REQUIRED_COLUMN_BY_TABLE.get(name),
                Random(f"{seed}{row}"),
                fuzz_rate,
            )
            for row in tables[name]
        ]
        allows_duplicates = (
            "collection_timestamp" in fuzzed_rows[0] or "scanned_at" in fuzzed_rows[0]
        )
        tables[name] = (
            fuzzed_rows + fuzzed_rows[::7] if allows_duplicates else fuzzed_rows
        )
    return write_landing(output_dir, tables)


def _fuzz_row(
    row: dict, extra_required_column: str | None, rng: Random, fuzz_rate: float
) -> dict:
    def fuzz_value(value: object) -> object:
        if rng.random() < fuzz_rate:
            return "" if isinstance(value, str) and rng.random() < 0.5 else None
        if isinstance(value, dict):
            return {key: fuzz_value(item) for key, item in value.items()}
        if isinstance(value, list):
            duplicates = [item for item in value if rng.random() < fuzz_rate]
            return (
                []
                if rng.random() < fuzz_rate
                else [fuzz_value(item) for item in value + duplicates]
            )
        return value

    def fuzz_column(name: str, value: object) -> object:
        if name in _REQUIRED_COLUMNS or name == extra_required_column:
            return value
        if name in ("body", "file_text") and value:
            try:
                return json.dumps(
                    fuzz_value(json.loads(value)),
                    ensure_ascii=False,
                    separators=(",", ":"),
                )
            except ValueError:
                return (
                    value[: rng.randrange(len(value))]
                    if rng.random() < 2 * fuzz_rate
                    else value
                )
        return fuzz_value(value)

    return {name: fuzz_column(name, value) for name, value in row.items()}

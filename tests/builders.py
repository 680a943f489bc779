"""Row builders for the landing tables, with defaults for fields a test does not set. All values are synthetic."""

import functools
import itertools
import json
import os
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rackledger.sources.endpoints import ALL_ENDPOINTS
from rackledger.sources.landing import SCHEMAS

START = datetime(2025, 7, 1, tzinfo=UTC)
GB = 2**30

# Counter name -> (id, unit, scale).
COUNTERS = {
    "cpu.usage.average": (2, "percent", 1),
    "cpu.utilization.average": (17, "number", 1),
    "mem.usage.average": (24, "percent", 1),
    "mem.consumed.average": (98, "kiloBytes", 1024),
    "disk.read.average": (130, "kiloBytesPerSecond", 0),
    "disk.write.average": (131, "kiloBytesPerSecond", None),
    "disk.deviceLatency.average": (136, "millisecond", 1),
    "disk.kernelLatency.average": (137, "millisecond", 1),
    "net.usage.average": (143, "kiloBytesPerSecond", 2),
    "power.power.average": (157, "watt", 1),
    "power.powerCap.average": (158, "watt", 1),
    "power.energy.summation": (159, "joule", 1),
    "datastore.read.average": (180, "kiloBytesPerSecond", 1),
}
CATALOG = [
    {
        "counter_id": counter_id,
        **dict(zip(["counter_group", "short_name", "rollup_type"], name.split("."))),
        "unit_key": unit,
        "unit_scale": scale,
    }
    for name, (counter_id, unit, scale) in COUNTERS.items()
]

_id_sequence = itertools.count(1)
_BASE_FILE_MTIME = time.time() - 86400


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


@functools.cache
def _to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def frame(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame through Arrow, which avoids starting Python workers."""
    schema = _to_arrow_schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        ddl,
    )


def write_landing(landing_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Append one file to each given table. Other missing tables are created empty, except for the counter catalog."""
    for name, ddl in SCHEMAS.items():
        table_dir = landing_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(exist_ok=True)
            file_number = next(_id_sequence)
            temp_path = table_dir / f".draft-{file_number}"
            table_rows = tables.get(name, CATALOG if name == "perf_counters" else [])
            pq.write_table(
                pa.Table.from_pylist(table_rows, _to_arrow_schema(ddl)), temp_path
            )
            # File streams need files to appear atomically, and process them in modification time order.
            os.utime(temp_path, (_BASE_FILE_MTIME + file_number,) * 2)
            temp_path.rename(table_dir / f"part-{file_number}.parquet")
    return str(landing_dir)


def _make_poll_fields(minute: float, vcenter: str) -> dict:
    return {
        "vcenter_uuid": vcenter,
        "collection_timestamp": at(minute),
        "landed_at": at(minute + 1),
    }


def series(
    moid: str,
    counter: str | int,
    values: list | None,
    minute: float = 0,
    vcenter: str = "vc",
    **overrides,
) -> dict:
    """Build a counter series. The entity type is the moid's prefix, and ``series_no`` increases with each call."""
    return {
        **_make_poll_fields(minute, vcenter),
        "entity_moid": moid,
        "entity_type": moid.split("-")[0],
        "series_no": next(_id_sequence),
        "counter_id": COUNTERS[counter][0] if isinstance(counter, str) else counter,
        "window_start": at(minute - 15),
        "sample_values": values,
        **overrides,
    }


def host(
    moid: str,
    minute: float = 0,
    vcenter: str = "vc",
    cpu_used: int | None = 0,
    **overrides,
) -> dict:
    """Build a healthy host with 100,000 MHz of CPU and 100 GB of memory."""
    return {
        **_make_poll_fields(minute, vcenter),
        "host_moid": moid,
        "datacenter_moid": "dc",
        "cluster_moid": "cl",
        "hardware": {"num_cpu_cores": 50, "cpu_mhz": 2000, "memory_size": 100 * GB},
        "runtime": {"connection_state": "connected", "power_state": "poweredOn"},
        "quick_stats": {"cpu_usage_mhz": cpu_used, "memory_usage_mb": 10 * 1024},
        **overrides,
    }


def vm(moid: str, minute: float = 0, vcenter: str = "vc", **overrides) -> dict:
    """Build a running VM named after its moid."""
    return {
        **_make_poll_fields(minute, vcenter),
        "vm_moid": moid,
        "datacenter_moid": "dc",
        "cluster_moid": "cl",
        "host_moid": "host-1",
        "config": {"name": moid, "instance_uuid": f"uuid-{moid}"},
        "runtime": {"power_state": "poweredOn"},
        **overrides,
    }


def datastore(
    moid: str | None, capacity: int | None, free_space: int | None, **overrides
) -> dict:
    return {
        "moid": moid,
        "name": moid,
        "capacity": capacity,
        "free_space": free_space,
        **overrides,
    }


def make_scanned_object(
    moid: str,
    kind: str,
    parent: str | None = None,
    minute: float = 0,
    vcenter: str = "vc",
    **overrides,
) -> dict:
    """Build a scanned object named after its moid."""
    return {
        "vcenter_uuid": vcenter,
        "moid": moid,
        "scanned_at": at(minute),
        "object_type": kind,
        "object_name": moid,
        "parent_moid": parent,
        "landed_at": at(minute + 1),
        **overrides,
    }


def make_port_reading(
    port: str, minute: float, in_octets: int | None, switch: str = "sw", **overrides
) -> dict:
    return {
        "switch_host": switch,
        "port_name": port,
        "collection_timestamp": at(minute),
        "in_octets": in_octets,
        "landed_at": at(minute + 1),
        **overrides,
    }


def make_monitor_poll(
    group: str,
    items: list[tuple] | None,
    hostid: int = 1,
    minute: float = 0,
    **overrides,
) -> dict:
    """Build a poll of a monitored host with enabled items, each given as (name, value) or (name, value, units)."""
    enabled_items = items and [
        dict(zip(["name", "lastvalue", "units"], item), status=0, state=0)
        for item in items
    ]
    return {
        "hostid": hostid,
        "collection_timestamp": at(minute),
        "host_name": f"monitored{hostid}",
        "group_name": group,
        "host_status": 0,
        "host_items": enabled_items,
        "landed_at": at(minute + 1),
        **overrides,
    }


def make_api_page(
    endpoint: str,
    content: object,
    minute: float = 0,
    header: dict | None = None,
    **overrides,
) -> dict:
    """Build an API page with ``content`` wrapped in the endpoint's envelope. ``page_id`` increases with each call."""
    envelope = next(
        candidate.envelope for candidate in ALL_ENDPOINTS if candidate.name == endpoint
    )
    for depth, key in enumerate(
        reversed(envelope.path.split(".") if envelope.path else [])
    ):
        content = {
            key: content,
            **({"utilInfo": header} if header and depth == 0 else {}),
        }
    return {
        "page_id": next(_id_sequence),
        "endpoint": endpoint,
        "source_host": "source",
        "fetched_at": at(minute),
        "landed_at": at(minute + 1),
        "http_status": 200,
        "body": json.dumps(content, ensure_ascii=False),
        **overrides,
    }


def make_site_file(
    kind: str, text: str | list | None, minute: float = 0, **overrides
) -> dict:
    """Build a site file, serializing a list as JSON. ``file_id`` increases with each call."""
    return {
        "file_id": next(_id_sequence),
        "file_kind": kind,
        "source_host": "source",
        "file_name": kind,
        "produced_at": at(minute),
        "landed_at": at(minute + 1),
        "file_text": json.dumps(text) if isinstance(text, list) else text,
        **overrides,
    }


def record(
    data_type: str | None, record_id: str | None, minute: float = 0, **overrides
) -> dict:
    """Build a collector batch record."""
    return {
        "data_type": data_type,
        "id": record_id,
        "collection_timestamp": at(minute).isoformat(),
        **overrides,
    }


def make_iostat_dump(
    elements: str, minute: float, kind: str = "Nv", node: str = "n1", **overrides
) -> dict:
    """Build an I/O statistics dump containing the given XML elements."""
    text = f'<?xml version="1.0" encoding="utf-8" ?>\n<diskStatsColl xmlns="urn:test">\n{elements}\n</diskStatsColl>\n'
    return (
        make_site_file(
            "iostat",
            text,
            minute,
            file_name=f"{kind}_stats_{node}_{at(minute):%y%m%d_%H%M%S}",
        )
        | overrides
    )

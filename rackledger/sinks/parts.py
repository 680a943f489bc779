"""Versioned, partitioned tables where each new version rewrites only some of the partitions.

A version contains the files it wrote and a manifest that maps every partition to the versions holding its files.
Readers use a single manifest, so they see a consistent snapshot of the whole table.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rackledger.folders import VersionedFolder, list_children, size_in_bytes
from rackledger.operators.reshape import create_empty_df
from rackledger.sinks.warehouse import Warehouse

PART_COLUMN = "_part"


class TableNotFoundError(LookupError):
    """Raised when the warehouse has no committed version of a table."""


def merge_schemas(
    table_name: str, existing_schema: StructType | None, batch_schema: StructType
) -> StructType:
    """Append the batch's new columns to the table schema. Raise ``TypeError`` if an existing column's type differs."""
    fields = {column.name: column for column in existing_schema or []}
    for column in batch_schema.toNullable():
        existing_column = fields.setdefault(column.name, column)
        if existing_column.dataType.simpleString() != column.dataType.simpleString():
            raise TypeError(
                f"{table_name}.{column.name} is {existing_column.dataType}, but the batch has {column.dataType}"
            )
    return StructType(list(fields.values()))


@dataclass(frozen=True)
class Parts:
    """A snapshot of a partitioned table at one version. ``schema`` is None until the first version is published.

    Attributes:
        holders: Maps each partition to the versions whose directories contain its files.
        facts: Small JSON-serializable metadata values committed together with the data.
    """

    versions: VersionedFolder
    schema: StructType | None = None
    holders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    facts: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def of(cls, versions: VersionedFolder, version: str | None) -> "Parts":
        """Load a version's snapshot. It is empty if there is no version or the version has no partition manifest."""
        manifest = json.loads(version and versions.note(version) or "{}")
        if "holders" not in manifest:
            return cls(versions)
        return cls(
            versions,
            StructType.fromJson(manifest["schema"]),
            manifest["holders"],
            manifest["facts"],
        )

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the directory paths of the given partitions, or of all partitions by default."""
        selected = (
            partition
            for partition in self.holders
            if partitions is None or partition in partitions
        )
        return [
            f"{self.versions.path}/{version}/{PART_COLUMN}={partition}"
            for partition in selected
            for version in self.holders[partition]
        ]

    def size(self, partitions: Collection[str]) -> int:
        """Return the total size of the given partitions in bytes."""
        return sum(
            size_in_bytes(self.versions.spark, path)
            for path in self.folders(partitions)
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        if self.schema is None:
            raise TableNotFoundError(self.versions.path)
        spark = self.versions.spark
        paths = self.folders(partitions)
        if not paths:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*paths, recursiveFileLookup=True)

    def publish(
        self,
        rows: DataFrame,
        partition_expr: Column,
        dropped: Collection[str],
        apart_by: Sequence[str] = (),
        **facts: Any,
    ) -> None:
        """Publish a new version that removes the ``dropped`` partitions and appends ``rows`` by ``partition_expr``.

        Partition values must be valid directory names. Each partition is subpartitioned by the ``apart_by`` columns.
        """
        schema = merge_schemas(self.versions.path, self.schema, rows.schema)
        partition_columns = {
            PART_COLUMN: partition_expr,
            **{f"by_{name}": F.col(name) for name in apart_by},
        }
        version_path = self.versions.upcoming()
        # Rebalance so that a small partition becomes a single file and a large one is split across many tasks.
        rows.withColumns(partition_columns).hint(
            "rebalance", *partition_columns
        ).write.partitionBy(*partition_columns).parquet(version_path)
        partition_versions = {
            name: list(versions)
            for name, versions in self.holders.items()
            if name not in dropped
        }
        for partition_dir in list_children(
            self.versions.spark, version_path, f"{PART_COLUMN}=*"
        ):
            partition_versions.setdefault(partition_dir.partition("=")[2], []).append(
                version_path.rpartition("/")[2]
            )
        self.versions.commit(
            version_path,
            json.dumps(
                {
                    "schema": schema.jsonValue(),
                    "holders": partition_versions,
                    "facts": facts,
                }
            ),
        )


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A warehouse table stored as versioned partitions; see ``Parts``."""

    name: str

    def current(self, warehouse: Warehouse) -> Parts:
        """Return the snapshot of the latest committed version."""
        versions = warehouse.versions(self.name)
        return Parts.of(versions, versions.current())

    def exists(self, warehouse: Warehouse) -> bool:
        """Return whether a version has been published."""
        return self.current(warehouse).schema is not None

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the latest committed version."""
        return self.current(warehouse).read()

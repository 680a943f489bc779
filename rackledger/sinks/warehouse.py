"""The warehouse: a root directory with one subdirectory per table or export."""

import logging
from collections import UserDict
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from rackledger.folders import VersionedFolder
from rackledger.session import run_concurrently, new_scratch_path

log = logging.getLogger(__name__)


class Table(Protocol):
    """A persisted dataset that can be written and read back."""

    name: str

    def write(self, warehouse: "Warehouse", rows: DataFrame) -> None:
        """Write ``rows`` using the table's write strategy."""

    def read(self, warehouse: "Warehouse") -> DataFrame:
        """Return the table's current contents."""


class Export(Protocol):
    """A file output for downstream systems."""

    name: str

    def write(self, warehouse: "Warehouse", rows: DataFrame) -> DataFrame:
        """Publish ``rows`` and return them as exported."""


Target = Table | Export


class Warehouse:
    """The tables and exports under ``root``, which defaults to a new directory in the shared scratch area."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def path(self, name: str) -> str:
        """Return the directory path of a table or export."""
        return f"{self.root}/{name}"

    def versions(self, name: str) -> VersionedFolder:
        """Return the versioned directory of a table or export."""
        return VersionedFolder(self.spark, self.path(name))

    def store(self, target: Target, rows: DataFrame) -> DataFrame | None:
        """Write ``rows`` to the target. Return the exported rows for an export, or None for a table."""
        log.info("writing %s", self.path(target.name))
        return target.write(self, rows)

    def write(self, target: Target, rows: DataFrame) -> DataFrame:
        """Write ``rows`` with ``store`` and return the target's resulting contents."""
        return _LazyLoadResult(self, {target: self.store(target, rows)})[target]

    def load(self, batches: Mapping[Target, DataFrame]) -> Mapping[Target, DataFrame]:
        """Write to several independent targets concurrently and return the resulting contents of each."""
        results = run_concurrently(
            self.spark, lambda target: self.store(target, batches[target]), batches
        )
        return _LazyLoadResult(self, dict(zip(batches, results)))


class _LazyLoadResult(UserDict):
    """Maps each target of a load to its contents. Tables are read lazily, since opening one lists all its files."""

    def __init__(self, warehouse: Warehouse, results: dict[Target, DataFrame | None]):
        super().__init__(results)
        self._warehouse = warehouse

    def __getitem__(self, target: Target) -> DataFrame:
        if self.data[target] is None:
            self.data[target] = target.read(self._warehouse)
        return self.data[target]

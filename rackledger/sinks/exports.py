"""File exports for downstream systems and users: JSON records, JSON batches, CSV reports and labelled text blocks.

Each write is published as a new version of the export's directory.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.functions.times import EPOCH
from rackledger.operators.latest import last_per_key
from rackledger.operators.reshape import create_empty_df, union_all
from rackledger.operators.skew import with_shard
from rackledger.session import checkpointed
from rackledger.sinks.days import Span
from rackledger.sinks.formats import CSV_OPTIONS, JSON_COMPRESSION, JSON_OPTIONS
from rackledger.sinks.tables import SeriesTable
from rackledger.sinks.warehouse import Warehouse

_MAX_FOLDER_NAME_LENGTH = 60
_ROWS_PER_CSV_FILE = 100_000


def with_fixed_decimals(df: DataFrame, decimals: Mapping[str, int]) -> DataFrame:
    """Format the given numeric columns as strings, each with a fixed number of decimal places."""
    patterns = {
        name: "0." + "0" * places if places else "0"
        for name, places in decimals.items()
    }
    return df.withColumns(
        {
            name: F.call_function("format_number", F.col(name), F.lit(pattern))
            for name, pattern in patterns.items()
        }
    )


@dataclass(frozen=True, eq=False)
class JsonExport:
    """A JSON Lines export that omits null fields."""

    name: str

    def write(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Publish the records and return them as read back from the export."""
        with warehouse.versions(self.name).publish() as version_path:
            df.write.options(**JSON_OPTIONS).json(version_path)
        return (
            warehouse.spark.read.schema(df.schema)
            .options(**JSON_OPTIONS)
            .json(version_path)
        )


@dataclass(frozen=True, eq=False)
class JsonBatchExport:
    """An incremental export with one JSON array of records per line, omitting null fields.

    Each version contains the units that are new or have gained records. A unit is always exported in full, so its latest
    version supersedes earlier ones. The series table ``<name>_units`` maps units to versions. Files are gzip-compressed.

    Attributes:
        unit: Key columns that group the records exported together. An array never mixes units.
        time: The timestamp column in ``unit``, if any. Limits a write's ledger lookup to the dates being written.
        batch_size: Target records per array. Larger units are sharded evenly across multiple arrays.
    """

    name: str
    unit: Sequence[str]
    time: str | None = None
    batch_size: int = 1000

    def write(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Export new or grown units, and return the records of all units in ``df`` from their latest versions."""
        versions = warehouse.versions(self.name)
        unit_keys = list(self.unit)
        unit_time = F.col(self.time) if self.time else F.lit(EPOCH)
        counts_df = checkpointed(
            df.groupBy(unit_keys).count().withColumn("unit_time", unit_time)
        )
        if self._ledger.schema(warehouse) is None:
            return self._read(df, self._publish(warehouse, df, counts_df))

        exported_df = self._newest_exports(warehouse, counts_df).select(
            *unit_keys, F.col("count").alias("exported")
        )
        pending_df = checkpointed(
            counts_df.join(exported_df, unit_keys, "left")
            .where("count > nvl(exported, 0)")
            .drop("exported")
        )
        if not pending_df.isEmpty():
            self._publish(
                warehouse,
                df.join(pending_df, unit_keys, "left_semi").select(df.columns),
                pending_df,
            )
        unit_versions_df = checkpointed(self._newest_exports(warehouse, counts_df))
        version_dfs = (
            self._read(df, f"{versions.path}/{version}").join(
                unit_versions_df.where(F.col("version") == version),
                unit_keys,
                "left_semi",
            )
            for (version,) in unit_versions_df.select("version").distinct().collect()
        )
        return union_all([create_empty_df(warehouse.spark, df.schema), *version_dfs])

    @property
    def _ledger(self) -> SeriesTable:
        return SeriesTable(
            f"{self.name}_units", [*self.unit, "unit_time", "version"], "unit_time"
        )

    def _newest_exports(self, warehouse: Warehouse, units_df: DataFrame) -> DataFrame:
        """Return the latest ledger entry for each unit in ``units_df``, ignoring uncommitted versions."""
        versions = warehouse.versions(self.name)
        entries_df = self._ledger.read(
            warehouse, days=Span.of(units_df, "unit_time").days
        )
        entries_df = entries_df.join(units_df, list(self.unit), "left_semi")
        ledger_versions = [
            row.version for row in entries_df.select("version").distinct().collect()
        ]
        committed_versions = [
            version
            for version in ledger_versions
            if versions.is_committed(f"{versions.path}/{version}")
        ]
        return last_per_key(
            entries_df.where(F.col("version").isin(committed_versions)),
            self.unit,
            ["version"],
        )

    def _publish(
        self, warehouse: Warehouse, df: DataFrame, counts_df: DataFrame
    ) -> str:
        with warehouse.versions(self.name).publish() as version_path:
            self._arrays(df, counts_df).write.text(
                f"{version_path}/batches", compression=JSON_COMPRESSION
            )
            warehouse.store(
                self._ledger,
                counts_df.withColumn("version", F.lit(version_path.rpartition("/")[2])),
            )
        return version_path

    def _read(self, template_df: DataFrame, version_path: str) -> DataFrame:
        return (
            template_df.sparkSession.read.schema(template_df.schema)
            .options(**JSON_OPTIONS)
            .json(f"{version_path}/batches")
        )

    def _arrays(self, df: DataFrame, counts_df: DataFrame) -> DataFrame:
        records_df = df.select(
            *self.unit, F.to_json(F.struct("*"), JSON_OPTIONS).alias("record")
        )
        return (
            with_shard(records_df, self.unit, self.batch_size, counts_df)
            .groupBy(*self.unit, "shard")
            .agg(
                F.format_string(
                    "[%s]", F.concat_ws(",", F.collect_list("record"))
                ).alias("line")
            )
            .select("line")
        )


@dataclass(frozen=True, eq=False)
class CsvExport:
    """A UTF-8 CSV export with a header row.

    Attributes:
        apart_by: Columns to partition the output by. Their original, unsanitized values are also kept in the files.
        decimals: Fixed number of decimal places per column.
    """

    name: str
    separator: str = ","
    compression: str = "none"
    apart_by: Sequence[str] = ()
    decimals: Mapping[str, int] = field(default_factory=dict)

    def write(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Publish the rows and return them with number formatting applied."""
        formatted_df = with_fixed_decimals(df, self.decimals)
        partition_columns = {
            f"by_{name}": _sanitize_folder_name(name) for name in self.apart_by
        }
        output_df = (
            _repartition_by_shard(
                formatted_df.withColumns(partition_columns), list(partition_columns)
            )
            if partition_columns
            else formatted_df
        )
        with warehouse.versions(self.name).publish() as version_path:
            writer = output_df.write.options(
                **CSV_OPTIONS, sep=self.separator, compression=self.compression
            )
            writer.partitionBy(*partition_columns).csv(version_path)
        return formatted_df


def _repartition_by_shard(df: DataFrame, partition_columns: list[str]) -> DataFrame:
    # Use a fixed partition count because the cost is dominated by file creation rather than data volume.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        with_shard(df, partition_columns, _ROWS_PER_CSV_FILE)
        .repartition(num_partitions, *partition_columns, "shard")
        .drop("shard")
    )


def _sanitize_folder_name(column: str) -> Column:
    """Return the value if it is filesystem-safe; otherwise a sanitized prefix plus a checksum for uniqueness."""
    sanitized = F.regexp_replace(column, r"[^\w.-]", "_").substr(
        1, _MAX_FOLDER_NAME_LENGTH
    )
    return F.when(sanitized == F.col(column), sanitized).otherwise(
        F.concat(sanitized, F.lit("-"), F.hex(F.crc32(column)))
    )


@dataclass(frozen=True, eq=False)
class BlockExport:
    """A text export with one block of ``Label: value`` lines per row, followed by a blank line.

    Nulls are written as empty strings.

    Attributes:
        labels: Mapping of label to source column, in output order.
        decimals: Fixed number of decimal places per column.
    """

    name: str
    labels: Mapping[str, str]
    decimals: Mapping[str, int] = field(default_factory=dict)

    def write(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Publish the blocks and return their text."""
        # Replace line breaks in values, which would otherwise start a new line or block.
        lines = [
            F.concat_ws(
                "",
                F.lit(f"{label}: "),
                F.translate(F.col(column).cast("string"), "\r\n", "  "),
            )
            for label, column in self.labels.items()
        ]
        blocks_df = with_fixed_decimals(df, self.decimals).select(
            F.concat_ws("\n", *lines).alias("block")
        )
        with warehouse.versions(self.name).publish() as version_path:
            blocks_df.write.text(version_path, lineSep="\n\n")
        return blocks_df

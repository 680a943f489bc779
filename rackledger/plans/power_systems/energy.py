"""Load server power and temperature readings into a fixed schema with one column per sensor."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.times import QUARTER_HOUR, is_within_lookback
from rackledger.jobs import job
from rackledger.operators.latest import first_per_key
from rackledger.plans.power_systems.reports import SAMPLE_KEY, samples
from rackledger.plans.quarantine import build_quarantine_entry
from rackledger.sinks.days import DATE_COLUMN
from rackledger.sinks.tables import SeriesTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.endpoints import hmc
from rackledger.sources.landing import Landing

SERVER_POWER = SeriesTable(
    "hmc_server_power", ["server_name", "sample_time"], "sample_time"
)

BOARD_SENSOR_COUNT = 4
CPU_SENSOR_COUNT = 8
# Sentinel for a sensor type that the server does not report at all. An individual missing sensor defaults to 0.
NOT_REPORTED = -1.0


def _get_temperature(sensors_column: str, index: int) -> Column:
    reading = F.zeroifnull(F.get(sensors_column, index).temperatureReading)
    return F.when(F.col(sensors_column).isNull(), NOT_REPORTED).otherwise(reading)


def extract_energy_readings(pages: DataFrame, lookback: timedelta) -> DataFrame:
    """Return the first valid sample per server and timestamp, taken within ``lookback`` of its page's fetch time."""
    order_columns = ["fetched_at", *SAMPLE_KEY]
    model_and_serial = F.split("mtms", r"\*", 2)
    inlet = F.when(F.col("cpuTemperatures").isNull(), NOT_REPORTED).otherwise(
        _get_temperature("inletTemperatures", 0)
    )
    readings = (
        samples(pages, hmc.ENERGY)
        .where(
            F.expr("status = 0 AND server_name IS NOT NULL")
            & is_within_lookback("sample_time", "fetched_at", lookback)
        )
        .select("*", "energyUtil.thermalUtil.*")
        .select(
            *SERVER_POWER.keys,
            F.get(model_and_serial, 0).alias("machine_type"),
            F.get(model_and_serial, 1).alias("serial"),
            F.zeroifnull("energyUtil.powerUtil.powerReading").alias("watts"),
            *(
                _get_temperature("baseboardTemperatures", index).alias(f"mb{index}")
                for index in range(BOARD_SENSOR_COUNT)
            ),
            *(
                _get_temperature("cpuTemperatures", index).alias(f"cpu{index}")
                for index in range(CPU_SENSOR_COUNT)
            ),
            inlet.alias("inlet"),
            *order_columns,
        )
    )
    return first_per_key(readings, SERVER_POWER.keys, order_columns).drop(
        *order_columns
    )


@job
def hmc_energy_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    lookback: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Load recent power and temperature readings for each server."""
    pages = Landing(spark, landing_dir).table("api_pages")
    batches = {
        SERVER_POWER: extract_energy_readings(pages, lookback),
        **build_quarantine_entry(SERVER_POWER.name, pages, hmc.ENERGY),
    }
    return Warehouse(spark, warehouse_dir).load(batches)[SERVER_POWER].drop(DATE_COLUMN)

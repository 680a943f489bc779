import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rackledger.session import build_session
from rackledger.sinks.warehouse import Warehouse
from tests.builders import write_landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    scratch_dir = tmp_path_factory.mktemp("scratch")
    # The tests run thousands of tiny queries, for which the optimizing JIT compiler costs more time than it saves.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={scratch_dir}",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a half-hour offset with daylight saving to verify that results are independent of the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def land(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a function that writes rows by table name to a landing directory (``into`` or new) and returns its path."""

    def write_tables(into: str | None = None, **tables: list[dict]) -> str:
        return write_landing(Path(into or tmp_path_factory.mktemp("landing")), tables)

    return write_tables


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))

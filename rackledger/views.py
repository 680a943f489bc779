"""Ad-hoc SQL over warehouse tables and reports."""

import re

from pyspark.sql import DataFrame, SparkSession

from rackledger.folders import list_children
from rackledger.jobs import get_all_jobs, writes_to_warehouse
from rackledger.sinks.tables import open_table
from rackledger.sinks.warehouse import Warehouse


def query(
    spark: SparkSession,
    sql: str,
    landing_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run a Spark SQL query with warehouse tables and read-only jobs available as temporary views.

    Only names that appear in the query text are registered. Jobs run on ``landing_dir`` with their default options.
    """
    sql_tokens = set(re.findall(r"\w+", sql.lower()))
    views = {}
    if landing_dir:
        reports = {
            name: job_func
            for name, job_func in get_all_jobs().items()
            if not writes_to_warehouse(job_func)
        }
        views |= {
            name: reports[name](spark, landing_dir)
            for name in sql_tokens & reports.keys()
        }
    if warehouse_dir:
        warehouse = Warehouse(spark, warehouse_dir)
        referenced_tables = [
            name
            for name in list_children(spark, warehouse.root)
            if name.lower() in sql_tokens
        ]
        views |= {
            name: df
            for name in referenced_tables
            if (df := open_table(warehouse, name)) is not None
        }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)

"""Per-sample reports for servers, LPARs and shared storage pools, and a summary of sampling errors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackledger.functions.arrays import concat_arrays, first_element, total
from rackledger.functions.payload import Fields
from rackledger.functions.text import fill_null
from rackledger.functions.units import KB
from rackledger.jobs import job
from rackledger.session import checkpointed
from rackledger.sinks.exports import CsvExport
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.api_pages import Endpoint, records
from rackledger.sources.endpoints import hmc
from rackledger.sources.landing import Landing

SAMPLE_KEY = ["page_id", "sample_no"]

# Maps each traffic column to the adapter type and metric that it sums.
_TRAFFIC_METRICS = {
    "net_rbytes": ("network", "receivedBytes"),
    "net_wbytes": ("network", "sentBytes"),
    "disk_rbytes": ("storage", "readBytes"),
    "disk_wbytes": ("storage", "writeBytes"),
}
_VIOS_TRAFFIC_METRICS = {
    f"vios_{name.replace('disk', 'fc')}": source
    for name, source in _TRAFFIC_METRICS.items()
}
# Optional processor unit fields that not every HMC reports.
_EXTRA_PROC_UNIT_FIELDS = {
    "cpu_avail": "availableProcUnits",
    "cpu_conf": "configurableProcUnits",
}

SERVER_REPORT = CsvExport(
    "hmc_server_report",
    compression="gzip",
    apart_by=["server_name"],
    decimals={
        **dict.fromkeys(
            [
                "cpu_total",
                "cpu_used",
                *_EXTRA_PROC_UNIT_FIELDS,
                "firmware_cpu",
                "vios_cpu_used",
            ],
            2,
        ),
        **dict.fromkeys(["vios_mem_used", *_VIOS_TRAFFIC_METRICS], 1),
        "mem_avail": 0,
    },
)
LPAR_REPORT = CsvExport(
    "hmc_lpar_report",
    compression="gzip",
    apart_by=["server_name", "lpar_name"],
    decimals={
        "cpu_entitled": 2,
        "cpu_used": 2,
        **dict.fromkeys(["mem_conf", *_TRAFFIC_METRICS], 1),
    },
)


def samples(pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return all samples, including those from retried pages, with ``sample_no``, ``sample_time`` and ``status``."""
    info_columns = {
        "sample_time": F.col("sampleInfo.timeStamp"),
        "status": F.col("sampleInfo.status"),
    }
    return (
        records(pages, endpoint)
        .withColumnRenamed("record_no", "sample_no")
        .withColumns(info_columns)
    )


def filter_within_error_budget(df: DataFrame, error_budget: int) -> DataFrame:
    """Keep each page's valid samples until its error count exceeds ``error_budget``; later samples are unreliable."""
    is_error = ~F.col("status").eqNullSafe(0)
    # Each window partition holds the samples of one page, so its size is bounded by a single input row.
    running_error_count = F.count_if(is_error).over(
        Window.partitionBy("page_id").orderBy("sample_no")
    )
    with_error_count = df.withColumn("errors", running_error_count)
    return with_error_count.where(~is_error & (F.col("errors") <= error_budget)).drop(
        "errors", "status"
    )


def _sum_adapter_metric(
    unit: Column, schema: Fields, adapter_type: str, metric: str
) -> Column:
    """Sum a metric over all network or all storage adapters of a VIOS or LPAR."""
    return total(
        concat_arrays(
            *(unit[adapter_type][field][metric] for field in schema[adapter_type])
        ),
        "double",
    )


def compute_server_totals(pages: DataFrame, error_budget: int) -> DataFrame:
    """Return server-level metrics and totals across all VIOS for each valid sample.

    A page is dropped as incomplete if any of its valid samples is missing VIOS data.
    """

    def sum_over_vios(values: Column | str) -> Column:
        return F.zeroifnull(total(values, "double"))

    def sum_traffic(adapter_type: str, metric: str) -> Column:
        return sum_over_vios(
            F.transform(
                "viosUtil",
                lambda vios: _sum_adapter_metric(
                    vios, hmc.VIOS_FIELDS, adapter_type, metric
                ),
            )
        )

    totals = samples(pages, hmc.SERVERS).select(
        *SAMPLE_KEY,
        "server_name",
        "sample_time",
        F.col("serverUtil.processor.totalProcUnits").alias("cpu_total"),
        F.col("serverUtil.processor.utilizedProcUnits").alias("cpu_used"),
        *(
            F.col(f"serverUtil.processor.{key}").alias(name)
            for name, key in _EXTRA_PROC_UNIT_FIELDS.items()
        ),
        F.col("serverUtil.memory.availableMem").alias("mem_avail"),
        F.col("systemFirmwareUtil.utilizedProcUnits").alias("firmware_cpu"),
        sum_over_vios("viosUtil.memory.utilizedMem").alias("vios_mem_used"),
        sum_over_vios("viosUtil.processor.utilizedProcUnits").alias("vios_cpu_used"),
        *(
            sum_traffic(*source).alias(name)
            for name, source in _VIOS_TRAFFIC_METRICS.items()
        ),
        "status",
        F.col("viosUtil").isNotNull().alias("has_vios"),
    )
    return (
        filter_within_error_budget(totals, error_budget)
        .withColumn("has_vios", F.every("has_vios").over(Window.partitionBy("page_id")))
        .where("has_vios")
        .drop("has_vios")
    )


def compute_lpar_totals(pages: DataFrame, error_budget: int) -> DataFrame:
    """Return totals for the first LPAR in each valid sample, since a page describes a single LPAR."""
    lpar = F.col("lpar")
    cpu = lpar.processor
    totals = (
        samples(pages, hmc.LPARS)
        .withColumn("lpar", first_element("lparsUtil"))
        .select(
            *SAMPLE_KEY,
            "server_name",
            lpar["name"].alias("lpar_name"),
            "sample_time",
            cpu.entitledProcUnits.alias("cpu_entitled"),
            (
                cpu.utilizedProcUnits
                + cpu.utilizedCappedProcUnits
                + cpu.utilizedUncappedProcUnits
            ).alias("cpu_used"),
            lpar.memory.logicalMem.alias("mem_conf"),
            *(
                F.zeroifnull(_sum_adapter_metric(lpar, hmc.LPAR_FIELDS, *source)).alias(
                    name
                )
                for name, source in _TRAFFIC_METRICS.items()
            ),
            "status",
            lpar.isNotNull().alias("has_lpar"),
        )
    )
    return (
        filter_within_error_budget(totals, error_budget)
        .where("has_lpar")
        .drop("has_lpar")
    )


@job
def hmc_server_report(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    error_budget: int = 2,
) -> DataFrame:
    """Export per-sample server CPU, memory and VIOS totals as one compressed CSV per server.

    The files also include available and configurable processor units, which the returned DataFrame omits.
    """
    totals = checkpointed(
        compute_server_totals(
            Landing(spark, landing_dir).table("api_pages"), error_budget
        )
    )
    Warehouse(spark, warehouse_dir).store(SERVER_REPORT, totals)
    return totals.drop(*_EXTRA_PROC_UNIT_FIELDS)


@job
def hmc_lpar_report(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    error_budget: int = 5,
) -> DataFrame:
    """Export per-sample CPU, memory, network and disk totals as one compressed CSV per LPAR."""
    totals = checkpointed(
        compute_lpar_totals(
            Landing(spark, landing_dir).table("api_pages"), error_budget
        )
    )
    Warehouse(spark, warehouse_dir).store(LPAR_REPORT, totals)
    return totals


@job
def hmc_sample_errors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the distinct sampling errors per LPAR document, each with its occurrence count and first sample number."""
    error = first_element("sampleInfo.errorInfo")
    error_fields = {
        "error_id": "errId",
        "reported_by": "reportedBy",
        "message": "errMsg",
    }
    lpar_samples = samples(
        Landing(spark, landing_dir).table("api_pages"),
        hmc.LPARS.only("sampleInfo", "lparsUtil.name"),
    )
    return (
        lpar_samples.select(
            *SAMPLE_KEY,
            "status",
            *(
                fill_null(error[key], "None").alias(name)
                for name, key in error_fields.items()
            ),
            "server_name",
            F.min_by(first_element("lparsUtil")["name"], "sample_no")
            .over(Window.partitionBy("page_id"))
            .alias("lpar_name"),
        )
        .where("status != 0")
        .groupBy("page_id", "status", *error_fields, "server_name", "lpar_name")
        .agg(
            F.count("*").alias("occurrences"),
            F.min("sample_no").alias("first_sample_no"),
        )
    )


@job
def hmc_storage_pool_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report shared storage pool size and I/O per sample, with each node's read and write volume.

    A sample with no nodes produces one row with ``node_no`` set to -1.
    """
    nodes = F.when(first_element("nodeUtil").isNotNull(), F.col("nodeUtil"))
    return (
        samples(Landing(spark, landing_dir).table("api_pages"), hmc.STORAGE_POOLS)
        .select(*SAMPLE_KEY, "pool_name", "sample_time", "poolUtil.*")
        .select("*", F.posexplode_outer(nodes).alias("node_no", "node"))
        .where("node IS NOT NULL OR node_no IS NULL")
        .select(
            *SAMPLE_KEY,
            fill_null("node_no", -1).alias("node_no"),
            "pool_name",
            "sample_time",
            F.col("size").alias("pool_size"),
            F.col("free").alias("pool_free"),
            F.col("readBytes").alias("pool_read_bytes"),
            F.col("writeBytes").alias("pool_write_bytes"),
            F.col("readServiceTime").alias("read_service_time"),
            F.substring_index("node.name", ".", 1).alias("node_name"),
            (F.col("node.readBytes") / KB).alias("read_kb"),
            (F.col("node.writeBytes") / KB).alias("write_kb"),
        )
    )

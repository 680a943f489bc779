"""Backup success rates across NetBackup and Veeam."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.times import utc_date
from rackledger.jobs import job
from rackledger.operators.latest import last_per_key
from rackledger.operators.reshape import union_with_tag
from rackledger.sources.api_pages import RECORD_ORDER, get_records_with_id
from rackledger.sources.endpoints import backup
from rackledger.sources.landing import Landing


def get_finished_backups(pages: DataFrame) -> DataFrame:
    """Deduplicate backups across collection runs and return those whose latest record is finished."""
    common_cols = ["source_host", "object_id", *RECORD_ORDER]
    attribute_keys = ("policyName", "startTime", "state", "status")
    jobs = get_records_with_id(
        pages, backup.JOBS.only(*(f"attributes.{key}" for key in attribute_keys))
    ).selectExpr(
        *common_cols,
        "attributes.name AS policy",
        "attributes.start_time AS started",
        "attributes.state = 'DONE' AS finished",
        "attributes.status = 0 AS succeeded",
        "attributes.status = 1 AS warned",
    )
    sessions = get_records_with_id(pages, backup.SESSIONS).selectExpr(
        *common_cols,
        "name AS policy",
        "creation_time AS started",
        "end_time IS NOT NULL AS finished",
        "result.result = 'Success' AS succeeded",
        "result.result = 'Warning' AS warned",
    )
    backups = union_with_tag({"netbackup": jobs, "veeam": sessions}, "product")
    return last_per_key(
        backups, ["product", "source_host", "object_id"], RECORD_ORDER
    ).where("finished")


@job
def backup_success_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report finished backup counts and success rate by UTC start date, server and policy."""
    finished = F.count("*")
    succeeded = F.count_if("succeeded")
    warned = F.count_if("warned")
    return (
        get_finished_backups(Landing(spark, landing_dir).table("api_pages"))
        .where("started IS NOT NULL")
        .fillna("", "policy")
        .groupBy(
            "product", "source_host", "policy", utc_date("started").alias("backup_date")
        )
        .agg(
            finished.alias("finished"),
            succeeded.alias("succeeded"),
            warned.alias("warned"),
            (finished - succeeded - warned).alias("failed"),
            (100 * succeeded / finished).alias("success_percent"),
        )
    )

"""Materialize intermediate tables in the shared scratch folder."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from rackledger.session import new_scratch_path, session_settings

# Shuffle files are not needed once a step's output is on shared storage, so delete them without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def staged(df: DataFrame, *partition_by: str) -> DataFrame:
    """Eagerly write ``df`` to a Parquet table that survives executor loss, and read it back.

    Unlike a checkpoint, the table supports column pruning and can be counted without a full scan.
    """
    return _write_and_reload(df, _create_scratch_folder(df.sparkSession), *partition_by)


def run_staged_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, staging each result and deleting it once the next step has consumed it."""
    spark, previous_folder = df.sparkSession, None
    for step in steps:
        folder = _create_scratch_folder(spark)
        df = _write_and_reload(step(df), folder)
        if previous_folder:
            file_system, path = _resolve_hadoop_path(spark, previous_folder)
            file_system.delete(path, True)
        previous_folder = folder
    return df


def stage_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a small file that every executor can fetch, and return its path."""
    location = f"{_create_scratch_folder(spark)}/{name}"
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return file_system.makeQualified(path).toString()


def _write_and_reload(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder that is deleted on application exit, and return a data path inside it."""
    folder = new_scratch_path(spark, "corpus")
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return f"{folder}/data"


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

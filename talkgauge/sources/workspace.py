"""Shared storage for intermediate data that must survive executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


@cache
def _get_process_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="talkgauge-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a temporary folder that lasts
    as long as this Python process.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach."
        )
    return _get_process_temp_folder().name


def new_work_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for one job run."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    Unlike a checkpoint, this also resets Spark's size estimate. With iterative self-joins, the number
    of digits in the estimate grows exponentially, until query planning takes longer than execution.
    """
    folder = new_work_folder_path(rows.sparkSession, prefix)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)

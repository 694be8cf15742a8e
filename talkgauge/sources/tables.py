"""Readers for input tables at ``<data folder>/<name>.parquet``, each a Parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession

from talkgauge import schemas
from talkgauge.sources import files

# Streams process a backlog in micro-batches of about this size, to limit reprocessing after a failure.
MAX_BATCH_BYTES = 256 * 2**30


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def repartition_if_needed(df: DataFrame, path: str, key: str | None) -> DataFrame:
    """Repartition by a high-cardinality ``key`` if the table has too few row groups to use all cores.

    The shuffle pays off before expensive per-row work. Large tables already have enough row groups
    and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if key is None or files.has_min_row_groups(df.sparkSession, path, parallelism):
        return df
    return df.repartition(parallelism, key)


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read a table with its declared schema. See :func:`repartition_if_needed` for ``spread_by``."""
    path = get_table_path(data_dir, name)
    return repartition_if_needed(
        spark.read.schema(schemas.TABLES[name]).parquet(path), path, spread_by
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream a Parquet file, or a folder that receives new files, starting with the existing data."""
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, **options
    )
    if files.is_file(spark, path):
        # The file stream source requires a folder or a glob, so express a single file as a glob.
        folder, _, name = files.qualify_path(spark, path).rpartition("/")
        path = f"{folder}/{{{name}}}"
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Stream a table with its declared schema. See :func:`repartition_if_needed` for ``spread_by``."""
    path = get_table_path(data_dir, name)
    return repartition_if_needed(
        stream_parquet(spark, path, schemas.TABLES[name]), path, spread_by
    )

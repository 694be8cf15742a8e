"""File and directory utilities for any Hadoop file system available to the Spark session."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

STAGING_PREFIX = "_staging-"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark would resolve it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to the format that Arrow file systems accept, for use in Python tasks."""
    return qualify_path(spark, path).removeprefix("file:").replace("s3a://", "s3://", 1)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only for directories written by the current run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Join the paths in the JVM to avoid one Py4J round trip per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in joined_paths.splitlines())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def has_min_row_groups(spark: SparkSession, path: str, at_least: int) -> bool:
    """Return whether a Parquet table has enough row groups for ``at_least`` parallel read tasks.

    Inspects at most ``at_least`` data files.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_iterator = file_system.listFiles(hadoop_path, True)
    data_files = []
    while len(data_files) < at_least and file_iterator.hasNext():
        status = file_iterator.next()
        if status.getPath().getName().endswith(".parquet") and status.getLen() > 0:
            data_files.append(status)
    if len(data_files) == at_least:
        return True
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    conf = file_system.getConf()
    footers = (reader.readFooter(conf, status.getPath()) for status in data_files)
    return sum(footer.getBlocks().size() for footer in footers) >= at_least


def publish(spark: SparkSession, folder: str, write: Callable[[str], None]) -> bool:
    """Atomically create a directory unless it already exists. Return whether it was written.

    ``write`` populates a hidden staging directory next to the target, which is then renamed. Readers
    never see partial output, and an interrupted run is safe to retry. Like Spark's streaming
    checkpoints, this requires a file system with atomic renames.
    """
    file_system, target_path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(target_path):
        return False
    parent_dir = file_system.makeQualified(target_path).getParent().toString()
    staging_dir = f"{parent_dir}/{STAGING_PREFIX}{uuid.uuid4().hex}"
    write(staging_dir)
    if not file_system.rename(_resolve_hadoop_path(spark, staging_dir)[1], target_path):
        raise OSError(f"Could not move {staging_dir} to {folder}.")
    return True

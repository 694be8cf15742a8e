"""Read and write folders of audio files."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkgauge.functions.media import file_name
from talkgauge.sources import files


def scan_audio(spark: SparkSession, folder: str, pattern: str = "*.mp3") -> DataFrame:
    """Return ``doc_id``, ``file_name``, ``n_bytes`` and ``audio`` for each non-empty matching file.

    ``doc_id`` is parsed from the file name, and is null if the name is not numeric. File contents
    are read only if the ``audio`` column is used.
    """
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    name = file_name(F.col("path"))
    return files_df.filter(F.col("length") > 0).select(
        F.substring_index(name, ".", 1).try_cast("long").alias("doc_id"),
        name.alias("file_name"),
        F.col("length").alias("n_bytes"),
        F.col("content").alias("audio"),
    )


def compute_audio_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and SHA-256 checksum of each MP3 file that is ready for transcription."""
    return (
        scan_audio(spark, folder)
        .withColumn("sha256", F.sha2("audio", 256))
        .drop("audio")
    )


def write_audio(df: DataFrame, folder: str) -> None:
    """Create a media folder with one file per row, from the ``file_name`` and ``audio`` columns."""

    def write_to_staging(staging_path: str) -> None:
        staging_uri = files.to_arrow_uri(df.sparkSession, staging_path)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = FileSystem.from_uri(staging_uri)
            for batch in batches:
                for name, audio in zip(
                    batch["file_name"].to_pylist(), batch["audio"], strict=True
                ):
                    # Write to a temporary file and rename it when complete, so task retries are safe.
                    temp_path = f"{root}/.{uuid.uuid4().hex}"
                    with file_system.open_output_stream(
                        temp_path, compression=None
                    ) as stream:
                        stream.write(audio.as_buffer())
                    file_system.move(temp_path, f"{root}/{name}")
                yield pa.record_batch({"n_files": [len(batch)]})

        files.make_folder(df.sparkSession, staging_path)
        audio_df = df.select(
            file_name(F.col("file_name")).alias("file_name"), "audio"
        ).dropna()
        audio_df.mapInArrow(write_files, "n_files BIGINT").write.format("noop").mode(
            "append"
        ).save()

    files.publish(df.sparkSession, folder, write_to_staging)

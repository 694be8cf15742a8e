"""The message log between the intake and the services, backed by folders or a Kafka cluster.

Both backends read and write rows of :data:`~talkgauge.schemas.TOPIC_RECORDS`, keyed by ``doc_id``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from talkgauge.schemas import TOPIC_RECORDS
from talkgauge.sources import files
from talkgauge.sources.tables import stream_parquet

_MAX_KAFKA_PARTITIONS = 2**16


@dataclass(frozen=True)
class FolderTopics:
    """One Parquet folder per topic, written exactly once by Spark's file sink."""

    path: str

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of records."""
        return (
            records.writeStream.format("parquet")
            .partitionBy("topic")
            .option("path", self.path)
        )

    def stream(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Stream the given topics from the earliest record."""
        if not files.exists(spark, self.path):
            files.make_folder(spark, self.path)
        return stream_parquet(spark, self.path, TOPIC_RECORDS).filter(
            F.col("topic").isin(*topics)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records published so far."""
        return spark.read.schema(TOPIC_RECORDS).parquet(self.path)


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert topic records to the Kafka sink schema.

    ``doc_id`` is sent as a header. Using it as the message key would send an entire live broadcast
    to a single partition.
    """
    doc_id = F.col("doc_id").cast("string").cast("binary")
    header = F.struct(F.lit("doc_id").alias("key"), doc_id.alias("value"))
    return records.select(
        "topic", F.col("payload").alias("value"), F.array(header).alias("headers")
    )


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka messages to topic records. ``doc_id`` comes from the header, falling back to the key."""
    doc_id_header = F.get(
        F.filter("headers", lambda header: header["key"] == "doc_id"), 0
    )["value"]
    return messages.select(
        (F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "log_offset"
        ),
        F.coalesce(doc_id_header, "key")
        .cast("string")
        .try_cast("long")
        .alias("doc_id"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").alias("payload"),
        "topic",
    )


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka topics with at-least-once publishing. Requires Spark's Kafka connector."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of records."""
        return to_kafka(records).writeStream.format("kafka").options(**self._options())

    def stream(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Stream the given topics from the earliest offset. Offset gaps do not fail the query."""
        reader = spark.readStream.format("kafka").options(
            subscribe=",".join(topics),
            startingOffsets="earliest",
            failOnDataLoss="false",
            includeHeaders="true",
        )
        return from_kafka(reader.options(**self._options()).load())

    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Topics = FolderTopics | KafkaTopics


def open_topics(location: str) -> Topics:
    """Return the topics backend for a ``kafka://host:port[,host:port]`` URL or a folder path."""
    servers = location.removeprefix("kafka://")
    return FolderTopics(location) if servers == location else KafkaTopics(servers)

"""Validation, duplicate detection and progress tracking for video requests."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkgauge.functions.media import is_model_size, video_key
from talkgauge.functions.times import utc_day
from talkgauge.operators.frames import CHUNK_KEYS, with_pushdown_barrier, drop_nulls
from talkgauge.operators.groups import lookup_join

# Request stages in order, each mapped to the services that must succeed to complete it.
STAGE_SERVICES = {
    "downloaded": ("download",),
    "transcribed": ("transcribe",),
    "ingested": ("intake",),
    "published": ("publish",),
    "analysed": ("sentiment", "entities", "summary"),
}


def _with_video_key(requests: DataFrame) -> DataFrame:
    return with_pushdown_barrier(requests, "video_key", video_key(F.col("user_input")))


def validate_video_requests(requests: DataFrame) -> DataFrame:
    """Return each request's ``video_key``, validation ``status`` and ``first_doc_id``.

    For a valid request, ``first_doc_id`` is the earliest valid request for the same video and model
    size, possibly itself, so that each combination is transcribed only once.
    """
    status = (
        F.when(F.col("video_key").isNull(), "bad_link")
        .when(~is_model_size(F.col("model_size")), "bad_size")
        .otherwise("ok")
    )
    validated_df = _with_video_key(requests).withColumn("status", status)
    dedup_keys = ["video_key", "model_size"]
    first_requests_df = (
        validated_df.filter(F.col("status") == "ok")
        .groupBy(*dedup_keys)
        .agg(F.min(F.struct("requested_at", "doc_id"))["doc_id"].alias("first_doc_id"))
    )
    joined_df = lookup_join(validated_df, first_requests_df, dedup_keys, "left")
    return joined_df.select("doc_id", "video_key", "status", "first_doc_id")


def build_request_history(requests: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Return each video's request count, first and last request times, and latest stored analysis."""
    chunk_counts_df = sentiment.groupBy("doc_id").agg(
        F.count_distinct("chunk_no").alias("n_chunks")
    )
    analysis = F.when(
        F.col("n_chunks").isNotNull(), F.struct("requested_at", "doc_id", "n_chunks")
    )
    return (
        _with_video_key(requests)
        .filter(F.col("video_key").isNotNull())
        .join(chunk_counts_df, "doc_id", "left")
        .groupBy("video_key")
        .agg(
            F.count("*").alias("n_requests"),
            F.min("requested_at").alias("first_requested"),
            F.max("requested_at").alias("last_requested"),
            F.count("n_chunks").alias("n_analysed"),
            F.max(analysis)["doc_id"].alias("latest_doc_id"),
            F.max(analysis)["n_chunks"].alias("n_chunks"),
        )
    )


def build_request_funnel(requests: DataFrame, service_log: DataFrame) -> DataFrame:
    """Count requests by request day and last completed ``stage``, based on the service log.

    A stage is complete when all of its services have logged a success (matched case-insensitively),
    even if log entries for earlier stages are missing. ``n_failing`` counts the requests for which a
    service in a later stage has logged only failures.
    """
    service = F.lower("service")
    outcome = F.lower("outcome")
    stage_log_df = service_log.filter(
        service.isin(*(name for names in STAGE_SERVICES.values() for name in names))
    )
    attempts_df = stage_log_df.groupBy("doc_id").agg(
        F.collect_set(F.when(outcome == "ok", service)).alias("done"),
        F.collect_set(F.when(outcome.isin("error", "timeout"), service)).alias(
            "failed"
        ),
    )
    stages = [F.lit(list(names)) for names in STAGE_SERVICES.values()]
    failing_services = F.array_except("failed", "done")
    last_completed_stage = F.greatest(
        *(
            F.when(F.size(F.array_except(services, "done")) == 0, i)
            for i, services in enumerate(stages, 1)
        )
    )
    last_failing_stage = F.greatest(
        *(
            F.when(F.arrays_overlap(services, failing_services), i)
            for i, services in enumerate(stages, 1)
        )
    )
    stage_name = F.lit(["requested", *STAGE_SERVICES])[F.col("reached")]
    return (
        requests.join(attempts_df, "doc_id", "left")
        .withColumn("reached", F.coalesce(last_completed_stage, F.lit(0)))
        .groupBy(
            utc_day(F.col("requested_at")).alias("request_day"),
            stage_name.alias("stage"),
        )
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(last_failing_stage > F.col("reached")).alias("n_failing"),
        )
    )


def compute_turnaround(
    requests: DataFrame, sentiment: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Compute the seconds from each analysed request to the ingestion of its first and last chunk.

    Each chunk uses its earliest valid timestamp, so replays and reprocessing do not inflate latency.
    Timestamps before the request or after ``now`` are invalid; ``n_mistimed`` counts the chunks that
    have only invalid timestamps.
    """
    valid_ts = F.when(
        F.col("ts").between(F.col("requested_at"), now or F.current_timestamp()),
        F.col("ts"),
    )
    latency_seconds = (F.unix_micros(valid_ts) - F.unix_micros("requested_at")) / 1e6
    return (
        drop_nulls(sentiment, *CHUNK_KEYS, "ts")
        .join(requests.select("doc_id", "model_size", "requested_at"), "doc_id")
        .groupBy(*CHUNK_KEYS, "model_size")
        .agg(F.min(latency_seconds).alias("wait"))
        .groupBy("doc_id", "model_size")
        .agg(
            F.count("*").alias("n_chunks"),
            F.count_if(F.col("wait").isNull()).alias("n_mistimed"),
            F.min("wait").alias("seconds_to_first"),
            F.max("wait").alias("seconds_to_last"),
        )
    )

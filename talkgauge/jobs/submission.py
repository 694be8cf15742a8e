"""Ingestion entry point: transcribe the requested audio and write events to the landing folder."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkgauge.functions.media import is_model_size, report_title
from talkgauge.functions.text import chunk_count
from talkgauge.models.speech import RecogniserFactory, transcribe
from talkgauge.operators.events import transcript_events
from talkgauge.operators.frames import union_by_name
from talkgauge.sources.landing import land_events
from talkgauge.sources.stores import AppendTable

SUBMISSIONS_SCHEMA = "doc_id BIGINT, status STRING, text STRING, error_text STRING"

# Each broadcast row holds an id and a model size of at most six characters, about 100 MB in total.
MAX_BROADCAST_REQUESTS = 2_000_000


def join_audio(
    requests: DataFrame, audio: DataFrame, batch_size: int = MAX_BROADCAST_REQUESTS
) -> DataFrame:
    """Return each request's ``doc_id``, validated ``model_size`` and ``audio`` (null if unavailable).

    Requests are broadcast so that the audio is never shuffled. Large request sets are split into
    batches of about ``batch_size`` rows to bound the size of each broadcast.
    """
    model_size = F.col("model_size")
    is_downloaded = F.col("audio_path").isNotNull().alias("is_downloaded")
    validated = requests.select(
        "doc_id",
        F.when(is_model_size(model_size), model_size).alias("model_size"),
        is_downloaded,
    )
    n_batches = max(1, ceil(validated.count() / batch_size))
    batches = (
        validated.filter(F.pmod(F.xxhash64("doc_id"), F.lit(n_batches)) == i)
        for i in range(n_batches)
    )
    matched = union_by_name(
        *(
            audio.select("doc_id", "audio").join(F.broadcast(batch), "doc_id")
            for batch in batches
        )
    )
    with_audio = matched.withColumn(
        "audio", F.when(F.col("is_downloaded"), F.col("audio"))
    )
    return union_by_name(
        with_audio, validated.join(audio.select("doc_id"), "doc_id", "left_anti")
    ).drop("is_downloaded")


def submit(
    requests: DataFrame,
    audio: DataFrame,
    load_recogniser: RecogniserFactory,
    output_folder: str,
    submission_id: str,
) -> DataFrame:
    """Transcribe each request's ``audio``, emit its events and return its status and report title.

    Transcripts and failures are written to ``transcripts`` under the output folder, and events to
    ``landing``. The job is idempotent per ``submission_id``: a rerun neither transcribes nor emits
    anything again. If the recogniser fails to load, nothing is stored and the submission can be
    retried. The result contains each request's ``status`` and, when that is 'done', its ``title``,
    transcript length (``n_chars``) and event count (``n_events``).
    """
    table = AppendTable(
        requests.sparkSession, f"{output_folder}/transcripts", SUBMISSIONS_SCHEMA
    )
    table.append(
        transcribe(join_audio(requests, audio), load_recogniser), submission_id
    )
    transcripts = table.read_load(submission_id)
    land_events(
        transcript_events(transcripts), f"{output_folder}/landing", submission_id
    )
    return transcripts.join(
        requests.select("doc_id", "audio_path"), "doc_id", "left"
    ).select(
        "doc_id",
        "status",
        F.when(F.col("status") == "done", report_title(F.col("audio_path"))).alias(
            "title"
        ),
        F.length("text").cast("long").alias("n_chars"),
        (chunk_count(F.col("text")) + 1).alias("n_events"),
    )

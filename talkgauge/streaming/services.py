"""The ingestion job and the three enrichment services.

Each service reads a stream of topic records, filters it to its own topic and appends result rows.
Malformed, redelivered and late records get no special handling.
"""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from talkgauge import schemas
from talkgauge.models.annotators import load_or_build_annotator
from talkgauge.models.sentiment import fit_sentiment_annotator
from talkgauge.models.summarizers import Summarizer
from talkgauge.operators import enrichment, events
from talkgauge.operators.evaluation import filter_single_label_rows
from talkgauge.sources.topics import Topics
from talkgauge.streaming.runs import Run, Sink

SENTIMENT_OUTPUT_SCHEMA = f"log_offset BIGINT, {schemas.SENTIMENT_RESULTS}"
ENTITY_OUTPUT_SCHEMA = f"log_offset BIGINT, mention_no INT, {schemas.ENTITY_RESULTS}"
SUMMARY_OUTPUT_SCHEMA = (
    f"log_offset BIGINT, {schemas.SUMMARY_RESULTS}, transcript_chars INT"
)


def start_intake(raw_events: DataFrame, topics: Topics, run: Run) -> StreamingQuery:
    """Timestamp incoming events, drop those without a message and publish the rest to their topics."""
    return run.start(topics.writer(events.topic_records(raw_events)))


def start_sentiment_service(
    records: DataFrame, annotator: PipelineModel, sink: Sink, run: Run
) -> StreamingQuery:
    """Append one labelled row per record of the sentiment topic."""
    chunks = events.decode_topic(records, events.SENTIMENT_TOPIC)
    classify_sentiment = partial(enrichment.sentiment_rows, annotator=annotator)
    return sink.append(chunks, classify_sentiment, run)


def start_learned_sentiment_service(
    records: DataFrame, labelled_df: DataFrame, model_dir: str, sink: Sink, run: Run
) -> StreamingQuery:
    """Start the sentiment service with a classifier trained on first start and loaded on restart."""
    annotator = load_or_build_annotator(
        records.sparkSession,
        model_dir,
        lambda: fit_sentiment_annotator(filter_single_label_rows(labelled_df)),
    )
    return start_sentiment_service(records, annotator, sink, run)


def start_entity_service(
    records: DataFrame, annotator: PipelineModel, sink: Sink, run: Run
) -> StreamingQuery:
    """Append one row per mention in the records of the entities topic."""
    chunks = events.decode_topic(records, events.ENTITIES_TOPIC)
    extract_mentions = partial(enrichment.entity_rows, annotator=annotator)
    return sink.append(chunks, extract_mentions, run)


def start_summary_service(
    records: DataFrame, summarizer: Summarizer | None, sink: Sink, run: Run
) -> StreamingQuery:
    """Append one summary per record of the summary topic, storing the transcript's length but not its text."""
    if summarizer is None:
        raise ValueError(
            "The summary service needs a summarizer: hosted, recorded or extractive."
        )
    transcripts = events.decode_topic(records, events.SUMMARY_TOPIC).drop("chunk_no")
    transcripts_with_length = transcripts.withColumn(
        "transcript_chars", F.length("text")
    )
    return sink.append(transcripts_with_length, summarizer.summarize, run)

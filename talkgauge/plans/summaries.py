"""Queries that extract summaries, build summary requests and audit stored summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkgauge.functions import chat
from talkgauge.models.summarizers import ExtractiveSummarizer
from talkgauge.operators import summaries
from talkgauge.operators.highlights import sentence_centrality
from talkgauge.plans.inputs import read_texts, read_transcripts
from talkgauge.sources.tables import read_table


def _read_summary_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "summary_replies", spread_by="reply_id")


def summarize_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each transcript in at most 1,700 characters, selecting sentences by term frequency."""
    return summaries.extract_summaries(read_texts(spark, data_dir))


def summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table rows for the transcripts."""
    transcripts = read_transcripts(spark, data_dir)
    return ExtractiveSummarizer().summarize(
        transcripts.withColumnRenamed("transcribed_at", "ts")
    )


def central_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sentence by its centrality within its transcript."""
    return sentence_centrality(read_texts(spark, data_dir))


def build_summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one LLM request per transcript, with a fixed prompt followed by the full text."""
    return summaries.summary_requests(
        read_table(spark, data_dir, "transcripts").drop("transcribed_at")
    )


def summary_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first choice's message from each hosted model response, regardless of HTTP status."""
    content = chat.response_content(chat.parse_response(F.col("body"))).alias("content")
    return _read_summary_replies(spark, data_dir).select("reply_id", content)


def parse_summary_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each hosted model response into a summary or a failure reason."""
    parsed = summaries.parse_replies(_read_summary_replies(spark, data_dir))
    n_chars = F.length("summary").alias("n_chars")
    return parsed.select("reply_id", "doc_id", "outcome", "summary", n_chars)


def summaries_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos without a complete summary, with the record to resend and the attempt count."""
    return summaries.retry_backlog(
        read_table(spark, data_dir, "topic_records"),
        _read_summary_replies(spark, data_dir),
    )


def summary_service_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily calls, failures and billed tokens for the hosted summary service."""
    return summaries.service_usage(_read_summary_replies(spark, data_dir))


def summary_length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored summaries per day and length bucket, such as within target or too long to display."""
    return summaries.summary_length_histogram(
        read_table(spark, data_dir, "summary_index")
    )


def summary_tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each video's top ten tags appear in its summary."""
    mentions = read_table(spark, data_dir, "entity_index")
    return summaries.tag_coverage(
        read_table(spark, data_dir, "summary_index"), mentions
    )


def evaluate_summarizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-video ROUGE scores for the extractive summary against the hosted one it could replace."""
    records = read_table(spark, data_dir, "topic_records", spread_by="log_offset")
    return summaries.compute_rouge_scores(
        records, _read_summary_replies(spark, data_dir)
    )

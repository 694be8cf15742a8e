"""Operators for stored summaries and for the hosted summarisation service's requests and responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkgauge.functions import chat
from talkgauge.functions.arrays import bind_once, indices_where, map_groups
from talkgauge.functions.extracts import (
    MAX_SUMMARY_CHARS,
    MIN_SUMMARY_CHARS,
    extractive_summary,
    summary_sentences,
)
from talkgauge.functions.numbers import percent
from talkgauge.functions.results import MAX_SUMMARY_LENGTH
from talkgauge.functions.text import has_words, terms
from talkgauge.functions.times import utc_day
from talkgauge.operators.events import SUMMARY_TOPIC, decode_topic
from talkgauge.operators.frames import VIDEO_KEYS, with_pushdown_barrier
from talkgauge.operators.groups import greatest_row
from talkgauge.operators.panels import top_tags


def extract_summaries(
    texts: DataFrame, max_chars: int = MAX_SUMMARY_CHARS
) -> DataFrame:
    """Replace ``text`` with its extractive ``summary`` and that summary's ``n_sentences``."""
    selected_sentences = F.col("chosen")
    return (
        texts.withColumn("chosen", summary_sentences(F.col("text"), max_chars))
        .withColumn("summary", F.array_join(selected_sentences, " "))
        .withColumn(
            "n_sentences", F.coalesce(F.array_size(selected_sentences), F.lit(0))
        )
        .drop("text", "chosen")
    )


def summary_requests(
    texts: DataFrame, instruction: str = chat.SUMMARY_INSTRUCTION
) -> DataFrame:
    """Build the ``instruction``, ``user_content`` and ``request_json`` columns for each non-null text."""
    text = F.col("text")
    request_cols = {
        "instruction": F.lit(instruction),
        "user_content": text,
        "request_json": chat.build_summary_request(text, instruction),
    }
    return texts.filter(text.isNotNull()).withColumns(request_cols).drop("text")


def _with_reply(replies: DataFrame) -> DataFrame:
    return with_pushdown_barrier(replies, "reply", chat.parse_response(F.col("body")))


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replace ``http_status`` and ``body`` with the response's ``outcome`` and its ``summary``, if any."""
    response = F.col("reply")
    succeeded = chat.call_succeeded(F.col("http_status"))
    outcome = (
        F.when(~succeeded, "failed")
        .when(response.isNull(), "malformed")
        .when(F.col("summary").isNull(), "no_content")
        .when(chat.response_finish_reason(response) == "length", "clipped")
        .otherwise("ok")
    )
    return (
        _with_reply(replies)
        .withColumn("summary", F.when(succeeded, chat.response_content(response)))
        .withColumn("outcome", outcome)
        .drop("http_status", "body", "reply")
    )


def retry_backlog(records: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the videos with a transcript in the summary topic but no complete service response."""
    transcripts_df = (
        decode_topic(records, SUMMARY_TOPIC)
        .filter(F.col("text") != "")
        .dropna(subset="doc_id")
    )
    latest_offsets_df = transcripts_df.groupBy("doc_id").agg(
        F.max("log_offset").alias("log_offset")
    )
    call_stats_df = (
        parse_replies(replies)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_calls"),
            F.max_by("outcome", F.struct("received_at", "reply_id")).alias(
                "last_outcome"
            ),
            F.bool_or(F.col("outcome") == "ok").alias("answered"),
        )
    )
    pending_df = latest_offsets_df.join(call_stats_df, "doc_id", "left").filter(
        ~F.col("answered").eqNullSafe(True)
    )
    return pending_df.drop("answered").fillna({"n_calls": 0})


def service_usage(replies: DataFrame) -> DataFrame:
    """Count calls, failures, videos and billed tokens by day and model."""
    response = F.col("reply")
    token_fields = ("prompt_tokens", "completion_tokens")
    return (
        _with_reply(replies)
        .groupBy(
            utc_day(F.col("received_at")).alias("call_day"),
            chat.response_model(response).alias("model_name"),
        )
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if(~chat.call_succeeded(F.col("http_status"))).alias("n_failed"),
            F.count_distinct("doc_id").alias("n_videos"),
            *(
                F.sum(chat.token_usage(response, field)).alias(field)
                for field in token_fields
            ),
        )
    )


def summary_length_histogram(summaries: DataFrame) -> DataFrame:
    """Count summaries per day and length bucket: missing, short, ok, long or hidden (too long to show)."""
    length = F.coalesce(F.length("summary"), F.lit(0))
    length_bucket = (
        F.when(length == 0, "missing")
        .when(length < MIN_SUMMARY_CHARS, "short")
        .when(length <= MAX_SUMMARY_CHARS, "ok")
        .when(length <= MAX_SUMMARY_LENGTH, "long")
        .otherwise("hidden")
    )
    return (
        summaries.groupBy(
            utc_day(F.col("ts")).alias("ingest_day"), length_bucket.alias("band")
        )
        .agg(F.count("*").alias("n"))
        .withColumn(
            "pct",
            percent(F.col("n"), F.sum("n").over(Window.partitionBy("ingest_day"))),
        )
    )


def latest_summaries(summaries: DataFrame) -> DataFrame:
    """Return each video's latest non-empty summary. Null ``ts`` is oldest; ties use the maximum ``summary``."""
    valid_df = summaries.filter(F.col("doc_id").isNotNull() & (F.col("summary") != ""))
    return greatest_row(valid_df, VIDEO_KEYS, ["ts", "summary"])


def tag_coverage(summaries: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count how many of each video's top tags appear in its latest summary, ignoring case."""
    tags_df = (
        top_tags(mentions, VIDEO_KEYS)
        .groupBy("doc_id")
        .agg(F.collect_list("tag").alias("tags"))
    )
    lowercased_df = latest_summaries(summaries).select(
        "doc_id", F.lower("summary").alias("summary")
    )
    matched_tags = F.filter("tags", lambda tag: F.col("summary").contains(F.lower(tag)))
    return (
        tags_df.join(lowercased_df, "doc_id")
        .select(
            "doc_id",
            F.array_size("tags").alias("n_tags"),
            F.array_size(matched_tags).alias("n_named"),
        )
        .withColumn("coverage", F.col("n_named") / F.col("n_tags"))
    )


def _ngram_overlap(candidate: Column, reference: Column, n: int) -> Column:
    """Count the n-grams in each of two term arrays and the n-grams they have in common."""

    def build_ngrams(tokens: Column, side: int) -> Column:
        def build_ngram(start: Column) -> Column:
            ngram_text = F.concat_ws(
                " ", *(tokens[start + offset] for offset in range(n))
            )
            return F.struct(ngram_text.alias("spelling"), F.lit(side).alias("side"))

        return F.transform(
            indices_where(tokens, lambda start: start + n <= F.array_size(tokens)),
            build_ngram,
        )

    def count_matches(group: Column) -> Column:
        return F.least(
            *(F.array_size(F.array_remove(group["side"], side)) for side in (0, 1))
        )

    match_counts = map_groups(
        F.concat(build_ngrams(candidate, 0), build_ngrams(reference, 1)),
        lambda ngram: ngram["spelling"],
        count_matches,
    )
    counts = {
        "n_extract": F.greatest(F.array_size(candidate) - n + 1, F.lit(0)),
        "n_hosted": F.greatest(F.array_size(reference) - n + 1, F.lit(0)),
        "n_shared": F.aggregate(match_counts, F.lit(0), lambda acc, x: acc + x),
    }
    return F.struct(
        F.lit(n).alias("gram_size"),
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def compute_rouge_scores(records: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute ROUGE-1 and ROUGE-2 (Lin, 2004) of each video's extractive summary against its hosted one.

    The candidate is extracted from the video's first transcript that contains words, and the reference
    is its earliest complete response. Only that transcript is summarised, and only if a reference exists.
    """
    transcripts_df = decode_topic(records, SUMMARY_TOPIC).filter(
        has_words(F.col("text"))
    )
    first_transcripts_df = transcripts_df.groupBy("doc_id").agg(
        F.min_by("text", "log_offset").alias("text")
    )
    complete_responses_df = parse_replies(replies).filter(F.col("outcome") == "ok")
    references_df = complete_responses_df.groupBy("doc_id").agg(
        F.min_by("summary", F.struct("received_at", "reply_id")).alias("hosted")
    )

    def compute_overlaps(candidate: Column) -> Column:
        return bind_once(
            terms(F.col("hosted")),
            lambda reference: F.array(
                *(_ngram_overlap(candidate, reference, n) for n in (1, 2))
            ),
        )

    overlap_counts = F.inline(
        bind_once(bind_once(extractive_summary(F.col("text")), terms), compute_overlaps)
    )
    metrics = {
        "precision_rate": F.try_divide("n_shared", "n_extract"),
        "recall_rate": F.try_divide("n_shared", "n_hosted"),
    }
    return (
        first_transcripts_df.join(references_df, "doc_id")
        .select("doc_id", overlap_counts)
        .withColumns(metrics)
    )

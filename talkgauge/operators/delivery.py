"""Delivery checks on the message log: missing chunks, topic count mismatches, lag and completeness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkgauge.functions.numbers import floor_div
from talkgauge.functions.payloads import json_integer, json_string
from talkgauge.functions.text import chunk_count
from talkgauge.functions.times import iso_timestamp, utc_day
from talkgauge.operators.chunking import split_into_chunks
from talkgauge.operators.events import CHUNK_TOPICS, SUMMARY_TOPIC, parse_payload
from talkgauge.operators.frames import union_by_name
from talkgauge.operators.groups import BLOCK_SIZE, lookup_join

SLOW_DELIVERY_MS = 30_000
_BITMAP_WORD_BITS = 64


def _delivered_chunks(records: DataFrame) -> DataFrame:
    chunk_records = records.filter(
        F.col("topic").isin(*CHUNK_TOPICS) & F.col("doc_id").isNotNull()
    )
    chunk_no = json_integer(F.col("event.id")).alias("chunk_no")
    return (
        parse_payload(chunk_records, "id VARIANT")
        .select("topic", "doc_id", chunk_no)
        .dropna()
    )


def missing_stretches(records: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return the ranges of missing chunk numbers per topic and video, below the highest one received.

    Chunk numbers are bucketed into blocks. Gaps within a block come from its sorted numbers, while
    gaps between blocks need only each block's minimum and maximum.
    """
    keys = ["topic", "doc_id"]
    arrived = F.col("arrived")
    blocks = (
        _delivered_chunks(records)
        .filter(F.col("chunk_no") >= 0)
        .groupBy(*keys, floor_div(F.col("chunk_no"), block_size).alias("block"))
        .agg(F.sort_array(F.collect_set("chunk_no")).alias("arrived"))
    )
    adjacent_pairs = F.transform(
        arrived,
        lambda chunk_no, i: F.struct(
            F.get(arrived, i - 1).alias("after"), chunk_no.alias("before")
        ),
    )
    previous_end = F.lag("last", 1, -1).over(Window.partitionBy(*keys).orderBy("block"))
    between_blocks = blocks.select(
        *keys,
        "block",
        F.array_min(arrived).alias("before"),
        F.array_max(arrived).alias("last"),
    ).select(*keys, previous_end.alias("after"), "before")
    n_missing = F.col("before").cast("long") - F.col("after") - 1
    return (
        blocks.select(*keys, F.inline(adjacent_pairs))
        .unionByName(between_blocks)
        .filter(n_missing > 0)
        .select(
            *keys,
            (F.col("after") + 1).alias("first_missing"),
            (F.col("before") - 1).alias("last_missing"),
            n_missing.alias("n_missing"),
        )
    )


def chunks_to_resend(records: DataFrame) -> DataFrame:
    """Return the chunks missing from each topic, rebuilt from the video's earliest full text in the log.

    Unlike :func:`missing_stretches`, this also detects the missing trailing chunks of an aborted video.
    """
    full_texts = records.filter(
        (F.col("topic") == SUMMARY_TOPIC) & F.col("doc_id").isNotNull()
    )
    text = json_string(F.col("event.message"))
    first_text = F.min_by(text, F.when(text.isNotNull(), F.col("log_offset"))).alias(
        "text"
    )
    expected = split_into_chunks(
        parse_payload(full_texts, "message VARIANT").groupBy("doc_id").agg(first_text)
    )
    delivered = (
        _delivered_chunks(records)
        .groupBy("doc_id", "chunk_no")
        .agg(F.collect_set("topic").alias("in"))
    )
    missing_topics = F.array_except(
        F.lit(list(CHUNK_TOPICS)), F.coalesce("in", F.array())
    )
    return expected.join(delivered, ["doc_id", "chunk_no"], "left").select(
        F.explode(missing_topics).alias("topic"),
        "doc_id",
        "chunk_no",
        F.col("text").alias("message"),
    )


def find_topic_count_mismatches(records: DataFrame) -> DataFrame:
    """Return the chunks whose record counts differ between the two chunk topics."""
    counts = [
        F.count_if(F.col("topic") == topic).alias(f"n_{topic}")
        for topic in CHUNK_TOPICS
    ]
    mismatch_type = (
        F.when(F.col("n_entities") == 0, "only_sentiment")
        .when(F.col("n_sentiment") == 0, "only_entities")
        .otherwise("uneven")
    )
    return (
        _delivered_chunks(records)
        .groupBy("doc_id", "chunk_no")
        .agg(*counts)
        .filter(F.col("n_sentiment") != F.col("n_entities"))
        .withColumn("finding", mismatch_type)
    )


def delivery_lag(
    records: DataFrame, slow_threshold_ms: int = SLOW_DELIVERY_MS
) -> DataFrame:
    """Compute the latency from intake to log append, per topic and day.

    Counts are exact. Quantiles are approximated by a mergeable sketch with a rank error of 0.05%.
    """
    sent_at = iso_timestamp(F.col("event")["@timestamp"])
    lag_ms = (F.unix_micros("appended_at") - F.unix_micros(sent_at)) / 1000.0
    percentiles = (50, 95, 99)
    return (
        parse_payload(records, "`@timestamp` STRING")
        .select(
            "topic",
            utc_day(F.col("appended_at")).alias("append_day"),
            lag_ms.alias("lag"),
        )
        .groupBy("topic", "append_day")
        .agg(
            F.count("lag").alias("n"),
            F.count_if(F.col("lag") > slow_threshold_ms).alias("n_slow"),
            F.percentile_approx("lag", [p / 100 for p in percentiles], 2000).alias(
                "quantiles"
            ),
        )
        .filter(F.col("n") > 0)
        .withColumns(
            {f"p{p}_ms": F.col("quantiles")[i] for i, p in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def topic_log_stats(records: DataFrame) -> DataFrame:
    """Return the record count, distinct offset count, offset range and payload bytes per topic and day."""
    return records.groupBy(
        "topic", utc_day(F.col("appended_at")).alias("append_day")
    ).agg(
        F.count("*").alias("n_records"),
        F.count_distinct("log_offset").alias("n_offsets"),
        F.min("log_offset").alias("min_offset"),
        F.max("log_offset").alias("max_offset"),
        F.sum(F.coalesce(F.length("payload"), F.lit(0))).alias("n_bytes"),
    )


def build_arrival_bitmaps(records: DataFrame) -> DataFrame:
    """Convert each record with a ``doc_id`` into a bitmap row that tracks its video's completeness.

    A chunk record sets one bit in its topic's column, where ``word_no`` is the index of the 64-bit
    word. A full-text record sets ``announced`` to its log offset and the expected chunk count.
    """
    topic = F.col("topic")
    message = F.col("message")
    chunk_no = F.col("chunk_no")
    events = parse_payload(
        records.filter(F.col("doc_id").isNotNull()), "id VARIANT, message VARIANT"
    )
    typed_events = events.withColumns(
        {
            "message": json_string(F.col("event.message")),
            "chunk_no": json_integer(F.col("event.id")),
        }
    )
    is_chunk = topic.isin(*CHUNK_TOPICS) & message.isNotNull() & (chunk_no >= 0)
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), chunk_no % _BITMAP_WORD_BITS
    )
    announced = F.struct("log_offset", chunk_count(message).alias("n_expected"))
    return typed_events.select(
        "doc_id",
        F.when(is_chunk, floor_div(chunk_no, _BITMAP_WORD_BITS))
        .otherwise(0)
        .alias("word_no"),
        *(
            F.when(is_chunk & (topic == name), bit).otherwise(0).alias(name)
            for name in CHUNK_TOPICS
        ),
        F.when((topic == SUMMARY_TOPIC) & message.isNotNull(), announced).alias(
            "announced"
        ),
    )


def unite_marks(marks: DataFrame) -> DataFrame:
    """Merge arrival bitmaps with a bitwise OR. The merge is order-independent and idempotent."""
    return marks.groupBy("doc_id", "word_no").agg(
        *(F.bit_or(name).alias(name) for name in CHUNK_TOPICS),
        F.min("announced").alias("announced"),
    )


def expected_bitmap_words(marks: DataFrame) -> DataFrame:
    """Return each expected ``word_no`` for the videos whose merged bitmaps have ``announced`` set."""
    word_indices = F.sequence(
        F.lit(0), floor_div(F.col("announced.n_expected"), _BITMAP_WORD_BITS)
    )
    return marks.select("doc_id", F.explode(word_indices).alias("word_no"))


def update_running_status(
    status: DataFrame, old_bitmaps: DataFrame, new_bitmaps: DataFrame
) -> DataFrame:
    """Apply the delta between old and new bitmaps to the ``status`` of videos with no full text yet."""

    def count_arrivals(bitmaps: DataFrame, sign: int) -> DataFrame:
        return bitmaps.select(
            "doc_id",
            *((sign * F.bit_count(name)).alias(f"n_{name}") for name in CHUNK_TOPICS),
        )

    totals = (F.sum(f"n_{name}").alias(f"n_{name}") for name in CHUNK_TOPICS)
    changes = union_by_name(
        status, count_arrivals(old_bitmaps, -1), count_arrivals(new_bitmaps, 1)
    )
    return changes.groupBy("doc_id").agg(*totals, F.lit("unknown").alias("status"))


def completion_status(marks: DataFrame) -> DataFrame:
    """Compute each video's expected and received chunk counts and its status from merged bitmaps."""
    expected_counts = (
        marks.filter(F.col("announced").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("announced")["n_expected"].alias("n_expected"))
    )
    expected = F.col("n_expected")
    remaining_bits = F.greatest(
        expected - F.col("word_no") * _BITMAP_WORD_BITS, F.lit(0)
    )
    all_bits = F.lit(-1).cast("long")
    mask = F.when(
        expected.isNull() | (remaining_bits >= _BITMAP_WORD_BITS), all_bits
    ).otherwise(
        F.bitwise_not(
            F.call_function("shiftleft", all_bits, remaining_bits.cast("int"))
        )
    )

    def count_arrivals(topic: str) -> Column:
        return F.sum(F.bit_count(F.col(topic).bitwiseAND(mask))).alias(f"n_{topic}")

    is_complete = (F.col("n_sentiment") == expected) & (F.col("n_entities") == expected)
    status = (
        F.when(expected.isNull(), "unknown")
        .when(is_complete, "complete")
        .otherwise("partial")
    )
    return (
        lookup_join(marks, expected_counts, ["doc_id"], "left")
        .groupBy("doc_id", "n_expected")
        .agg(*(count_arrivals(topic) for topic in CHUNK_TOPICS))
        .withColumn("status", status)
    )

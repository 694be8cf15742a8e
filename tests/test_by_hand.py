"""Tests that check reports on small synthetic inputs against hand-computed results."""

import json
from datetime import date
from math import log

import pytest

from talkgauge.plans import events, mood, requests, store, summaries, tags
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, make_timestamp

TODAY = date(2024, 6, 20)
TOMORROW = date(2024, 6, 21)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query on a data directory containing only the given rows."""
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def request(doc_id, size="tiny", link=None, **offset):
    return doc_id, make_timestamp(**offset), link, size, None, None


def make_sentiment_row(doc_id, chunk_no, *labels, text="", **offset):
    return doc_id, make_timestamp(**offset), chunk_no, text, list(labels)


def mentions(doc_id, chunk_no, *tag_names):
    return [(doc_id, make_timestamp(), chunk_no, "", tag) for tag in tag_names]


def records(*messages):
    return [
        (log_offset, doc_id, make_timestamp(), json.dumps(body).encode(), topic)
        for log_offset, (topic, doc_id, body) in enumerate(messages)
    ]


def reply(reply_id, doc_id, content, status=200, finish_reason="stop", **fields):
    choice = {"finish_reason": finish_reason, "message": {"content": content}}
    return (
        reply_id,
        doc_id,
        make_timestamp(seconds=reply_id),
        status,
        json.dumps({"choices": [choice], **fields}),
    )


def test_sentiment_arc_weights_videos_equally(answer):
    short_video_rows = [
        make_sentiment_row(1, 0, "positive"),
        make_sentiment_row(1, 1, "negative"),
        make_sentiment_row(1, -1, "negative"),
    ]
    long_video_rows = [
        make_sentiment_row(2, chunk_no, "neutral") for chunk_no in (0, 0, 1)
    ] + [make_sentiment_row(2, 1, "positive"), make_sentiment_row(2, 19)]
    result_df = answer(
        mood.sentiment_arc,
        sentiment_index=[
            *short_video_rows,
            *long_video_rows,
            make_sentiment_row(None, 0, "positive"),
        ],
    )
    expected = [
        (0, "positive", 2, 2, 62.5),
        (0, "neutral", 3, 2, 37.5),
        (5, "negative", 1, 1, 100.0),
    ]
    assert_same_rows(result_df.filter("n > 0"), expected)
    assert_same_rows(result_df.groupBy("tenth").count(), [(0, 3), (5, 3), (9, 3)])


def test_sentiment_by_model_size_includes_subtotals_and_grand_total(answer):
    request_rows = [
        request(1),
        request(2, days=1),
        request(3, "Tiny"),
        request(4, "base"),
    ]
    sentiment_rows = [make_sentiment_row(1, 0, "positive")] * 2 + [
        make_sentiment_row(2, 0, "neutral", "negative"),
        make_sentiment_row(3, 0),
        make_sentiment_row(9, 0),
    ]
    expected = [
        ("tiny", TODAY, 1, 2, 2, 0, 0),
        ("tiny", TOMORROW, 1, 1, 0, 1, 1),
        ("tiny", None, 2, 3, 2, 1, 1),
        ("other", TODAY, 1, 1, 0, 0, 0),
        ("other", None, 1, 1, 0, 0, 0),
        (None, None, 3, 4, 2, 1, 1),
    ]
    assert_same_rows(
        answer(
            mood.sentiment_by_model_size,
            video_requests=request_rows,
            sentiment_index=sentiment_rows,
        ),
        expected,
    )


def test_tag_sentiment_counts_each_chunk_once(answer):
    mention_rows = mentions(1, 0, "Rome", "Rome", "rome") + mentions(1, 1, "Rome")
    mention_rows += mentions(2, 0, "Rome", "x" * 257)
    sentiment_rows = [
        make_sentiment_row(1, 0, "positive"),
        make_sentiment_row(1, 0, "negative"),
        *[make_sentiment_row(1, 1, "positive")] * 2,
    ]
    expected = [("Rome", 3, 2, 0, 1, 1, 1 / 3), ("rome", 1, 1, 0, 1, 0, 0.0)]
    assert_same_rows(
        answer(
            tags.tag_sentiment,
            entity_index=mention_rows,
            sentiment_index=sentiment_rows,
        ),
        expected,
    )


def test_tag_present_in_every_video_has_zero_tf_idf(answer):
    mention_rows = mentions(1, 0, "all", "all", "all", "own", "own")
    mention_rows += mentions(2, 0, "all") + mentions(None, 0, "own")
    expected = [
        (1, "own", 1, 2, 1, 2 * log(2)),
        (1, "all", 2, 3, 2, 0.0),
        (2, "all", 1, 1, 2, 0.0),
    ]
    assert_same_rows(
        answer(tags.video_distinctive_tags, entity_index=mention_rows), expected
    )


def test_spelling_variants_normalize_case_and_trim_punctuation_but_keep_accents(answer):
    mention_rows = mentions(
        1, 0, "rome", "rome", "Rome.", "Rome.", " ROME", "Romé", "Ada", "Ada", "!", "?"
    )
    assert_same_rows(
        answer(tags.tag_spelling_variants, entity_index=mention_rows),
        [("rome", "Rome.", 3, 5, 2)],
    )


def test_video_history_groups_urls_by_video_key(answer):
    request_rows = [
        request(1, link="https://tube.example/watch?v=abcdefghijk"),
        request(2, link="https://tu.example/abcdefghijk?t=1", days=1),
        request(3, link="/abcdefghijk", days=2),
        request(4, link="/ABCDEFGHIJK"),
        request(5, link="/abcdefghijkl"),
    ]
    sentiment_rows = [
        make_sentiment_row(1, 0),
        *(make_sentiment_row(2, chunk_no) for chunk_no in (0, 0, 1, None)),
    ]
    expected = [
        ("abcdefghijk", 3, make_timestamp(), make_timestamp(days=2), 2, 2, 2),
        ("ABCDEFGHIJK", 1, make_timestamp(), make_timestamp(), 0, None, None),
    ]
    assert_same_rows(
        answer(
            requests.video_history,
            video_requests=request_rows,
            sentiment_index=sentiment_rows,
        ),
        expected,
    )


def test_tag_coverage_uses_latest_non_empty_summary(answer):
    summary_rows = [
        (1, make_timestamp(), "Ada"),
        (1, make_timestamp(days=1), "ROMEO in Paris"),
        (1, make_timestamp(days=2), ""),
        (2, make_timestamp(), "untagged"),
    ]
    mention_rows = mentions(1, 0, "Ada", "Rome", "paris", "Oslo") + mentions(
        3, 0, "Ada"
    )
    assert_same_rows(
        answer(
            summaries.summary_tag_coverage,
            summary_index=summary_rows,
            entity_index=mention_rows,
        ),
        [(1, 4, 2, 0.5)],
    )


def test_service_usage_ignores_non_integer_token_counts(answer):
    replies = [
        reply(
            1, 7, "a", model="m", usage={"prompt_tokens": 10, "completion_tokens": 2}
        ),
        reply(
            2, 7, "a", model="m", usage={"prompt_tokens": "5", "completion_tokens": 3}
        ),
        reply(3, None, None, status=429),
        (4, 8, make_timestamp(), None, None),
    ]
    expected = [(TODAY, "m", 2, 0, 1, 10, 5), (TODAY, None, 2, 2, 1, 0, 0)]
    assert_same_rows(
        answer(summaries.summary_service_usage, summary_replies=replies), expected
    )


def test_rebuild_transcripts_paginates_latest_chunks(answer):
    sentiment_rows = [
        make_sentiment_row(1, chunk_no, text=text)
        for chunk_no, text in [
            (999, "c"),
            (0, "old"),
            (10, "b"),
            (1000, "d"),
            (-1, "x"),
        ]
    ]
    result_df = answer(
        store.rebuild_transcripts,
        sentiment_index=[
            *sentiment_rows,
            *sentiment_rows,
            make_sentiment_row(1, 0, text="a", days=1),
        ],
    )
    assert_same_rows(
        result_df, [(1, 0, 0, 999, 3, "a b c"), (1, 1, 1000, 1000, 1, "d")]
    )


def test_reconcile_chunk_topics_reports_count_mismatches(answer):
    ids_by_topic = {
        "sentiment": [0, 1, 3, 3, "4"],
        "entities": [0, 2, 3],
        "summary": [5],
    }
    log_records = records(
        *(
            (topic, 1, {"id": chunk_id})
            for topic, chunk_ids in ids_by_topic.items()
            for chunk_id in chunk_ids
        )
    )
    expected = [
        (1, 1, 1, 0, "only_sentiment"),
        (1, 2, 0, 1, "only_entities"),
        (1, 3, 2, 1, "uneven"),
    ]
    assert_same_rows(
        answer(events.reconcile_chunk_topics, topic_records=log_records), expected
    )


def test_missing_chunks_are_regenerated_from_first_full_text(answer):
    first_chunk = " ".join("a" * 15)
    log_records = records(
        ("summary", 1, {"message": f"{first_chunk} the  end"}),
        ("summary", 1, {"message": "resent"}),
        ("sentiment", 1, {"id": 0, "message": first_chunk}),
        ("sentiment", 2, {"id": 5, "message": "a broadcast"}),
    )
    expected = [
        ("entities", 1, 0, first_chunk),
        ("entities", 1, 1, "the end"),
        ("sentiment", 1, 1, "the end"),
    ]
    assert_same_rows(
        answer(events.resend_missing_chunks, topic_records=log_records), expected
    )


def test_only_complete_reply_removes_video_from_retry_backlog(answer):
    log_records = records(
        *(
            ("summary", doc_id, {"message": "text" * (doc_id < 4)})
            for doc_id in (1, 2, 2, 3, 4)
        )
    )
    replies = [
        reply(1, 1, "fine"),
        reply(2, 1, None, 500),
        reply(3, 2, None, 500),
        reply(4, 2, "cut", 200, "length"),
    ]
    result_df = answer(
        summaries.summaries_to_retry, topic_records=log_records, summary_replies=replies
    )
    assert_same_rows(result_df, [(2, 2, 2, "clipped"), (3, 3, 0, None)])


def test_evaluate_summarizer_clips_ngram_overlap_to_reference_counts(answer):
    texts = [
        (1, " "),
        (1, "The cat. The cat sat."),
        (1, "later"),
        (2, "?!"),
        (3, "unanswered"),
    ]
    log_records = records(
        *(("summary", doc_id, {"message": text}) for doc_id, text in texts)
    )
    replies = [
        reply(1, 1, "cut", 200, "length"),
        reply(2, 1, "the CAT sat down"),
        reply(3, 1, "no"),
        reply(4, 2, "a"),
    ]
    expected = [
        (1, 1, 5, 4, 3, 0.6, 0.75),
        (1, 2, 4, 3, 2, 0.5, 2 / 3),
        (2, 1, 0, 1, 0, None, 0.0),
        (2, 2, 0, 0, 0, None, None),
    ]
    assert_same_rows(
        answer(
            summaries.evaluate_summarizer,
            topic_records=log_records,
            summary_replies=replies,
        ),
        expected,
    )


def test_request_funnel_handles_missing_log_lines_and_retries(answer):
    lines_by_doc = {
        2: ["download ok", "transcribe error", "transcribe timeout"],
        3: ["download error", "PUBLISH OK", "sentiment ok", "entities ok"],
        4: [
            "sentiment ok",
            "entities ok",
            "summary error",
            "summary ok",
            "backup error",
        ],
        9: ["download ok"],
    }
    log_rows = [
        (0, doc_id, make_timestamp(), *line.split())
        for doc_id, lines in lines_by_doc.items()
        for line in lines
    ]
    result_df = answer(
        requests.request_funnel,
        video_requests=list(map(request, range(1, 5))),
        service_log=log_rows,
    )
    failures_by_stage = {"requested": 0, "downloaded": 1, "published": 0, "analysed": 0}
    assert_same_rows(
        result_df,
        [
            (TODAY, stage, 1, n_failing)
            for stage, n_failing in failures_by_stage.items()
        ],
    )


def test_invalid_timestamps_are_flagged_and_do_not_inflate_turnaround(answer):
    sentiment_rows = [
        make_sentiment_row(1, 0, seconds=5),
        make_sentiment_row(1, 0, days=-16),
        make_sentiment_row(1, 1, seconds=9),
        make_sentiment_row(1, 1, days=3),
    ]
    sentiment_rows += [
        make_sentiment_row(1, 2, days=36_500),
        make_sentiment_row(2, 0, seconds=-1),
    ]
    result_df = answer(
        requests.request_turnaround,
        video_requests=[request(1), request(2)],
        sentiment_index=sentiment_rows,
    )
    assert_same_rows(
        result_df, [(1, "tiny", 3, 1, 5.0, 9.0), (2, "tiny", 1, 1, None, None)]
    )

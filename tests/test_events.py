"""Tests for JSON events, timestamp parsing and topics. The malformed payloads are synthetic."""

import json
from datetime import UTC, datetime

from talkgauge import schemas
from talkgauge.functions.media import report_title, video_key
from talkgauge.functions.payloads import json_integer, parse_json_object
from talkgauge.functions.times import iso_timestamp, utc_day
from talkgauge.operators import events
from talkgauge.plans import events as event_queries
from talkgauge.plans import summaries as summary_queries
from talkgauge.sources import landing, topics
from talkgauge.sources.tables import read_table
from talkgauge.streaming.runs import Run, Sink
from tests import plain
from tests.support import assert_same_rows, make_timestamp, apply_column_function, table


def test_parse_json_object_accepts_only_a_single_valid_object(spark):
    valid = ["{}", ' {"a": 1}\n', '{"a": {"b": [1]}, "unreadable": "x"}']
    invalid = [
        "",
        "null",
        "[{}]",
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]}",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += ['{"a": 1,}', '{"a": "line\nbreak"}', '{"b": "\\q"}', '{"a": 01}', None]
    actual = apply_column_function(
        spark,
        lambda text: parse_json_object(text, "a STRING").isNotNull(),
        valid + invalid,
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_json_integer_accepts_only_int32_literals(spark):
    values = [
        "7",
        "-2147483648",
        "2147483648",
        '"7"',
        "7.0",
        "7e0",
        "true",
        "null",
        "[7]",
        "9" * 40,
    ]
    bodies = [f'{{"id": {value}}}' for value in values]
    actual = apply_column_function(
        spark,
        lambda text: json_integer(parse_json_object(text, "id VARIANT")["id"]),
        bodies,
    )
    assert actual == [7, -(2**31)] + [None] * 8


def test_iso_timestamp_parses_to_utc(spark):
    cases = {
        "2024-06-20T12:00:00Z": make_timestamp(),
        "2024-06-20T12:00:00": make_timestamp(),
        "2024-06-20T12:00": make_timestamp(),
        "2024-06-20T12:00Z": make_timestamp(),
        "20240620T120000Z": make_timestamp(),
        "2024-06-20T12:00:00.123456999Z": make_timestamp(microseconds=123456),
        "2024-06-20T12:00:00,5": make_timestamp(seconds=0.5),
        "2024-06-20T14:00:00+02:00": make_timestamp(),
        "2024-06-20T14:30:00.25+0230": make_timestamp(seconds=0.25),
        "2024-06-20T07:00:00-05": make_timestamp(),
    }
    invalid = [
        "2024-06-20",
        "2024-06-31T00:00:00Z",
        "2024-06-20T25:00:00",
        "12:00:00",
        "now",
        "",
        None,
    ]
    invalid += [
        " 2024-06-20T12:00:00Z",
        "2024-06-20T12:00:00Z\n",
        "2024-06-20T12:00:00 CET",
    ]
    assert apply_column_function(spark, iso_timestamp, [*cases, *invalid]) == [
        *cases.values(),
        *[None] * len(invalid),
    ]


def test_utc_day_returns_utc_date(spark):
    timestamps = [
        make_timestamp(hours=11, minutes=59),
        make_timestamp(hours=12),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    assert apply_column_function(spark, utc_day, timestamps, "TIMESTAMP") == [
        ts.date() for ts in timestamps
    ]


def test_events_are_routed_to_topics(spark):
    bodies = [
        '{"id": 0, "message": "a", "isFullText": 0}',
        '{"id": "7", "message": " ", "isFullText": 0}',
        '{"message": "a", "isFullText": 1}',
        '{"id": 3, "message": {"b": [1, true]}}',
        '{"message": false, "isFullText": "0"}',
        '{"id": 1, "isFullText": 0}',
        '{"message": "", "isFullText": 1}',
        "oops",
    ]
    events_df = table(
        spark,
        schemas.INGEST_EVENTS,
        [(event_id, 1, make_timestamp(), body) for event_id, body in enumerate(bodies)],
    )
    decoded_df = events.decode_records(events.topic_records(events_df))
    expected = [
        (0, "sentiment", 0, "a"),
        (0, "entities", 0, "a"),
        (1, "sentiment", None, " "),
        (1, "entities", None, " "),
        (2, "summary", None, "a"),
        (3, "summary", 3, '{"b":[1,true]}'),
        (4, "summary", None, "false"),
    ]
    assert_same_rows(
        decoded_df.select("log_offset", "topic", "chunk_no", "text"), expected
    )


def test_json_encode_round_trips_transcripts(spark, odd_dir):
    expected = {}
    for row in read_table(spark, odd_dir, "transcripts").dropna().collect():
        expected[row.doc_id, None] = {"message": row.text, "isFullText": 1}
        for chunk_no, chunk in enumerate(plain.chunks(row.text)):
            expected[row.doc_id, chunk_no] = {
                "id": chunk_no,
                "message": chunk,
                "isFullText": 0,
            }
    encoded_rows = event_queries.json_encode(spark, odd_dir).collect()
    assert len(encoded_rows) == len(expected)
    assert {
        (row.doc_id, row.id): json.loads(row.body) for row in encoded_rows
    } == expected


def test_summary_requests_include_full_transcript(spark, odd_dir):
    text_by_doc = {
        row.doc_id: row.text
        for row in read_table(spark, odd_dir, "transcripts").dropna().collect()
    }
    requests = summary_queries.build_summary_requests(spark, odd_dir).collect()
    assert {row.doc_id: row.user_content for row in requests} == text_by_doc
    for row in requests:
        assert all(
            substring in row.instruction for substring in ("1500", "1700", "video")
        )
        assert json.loads(row.request_json)["messages"] == [
            {"role": "system", "content": row.instruction},
            {"role": "user", "content": text_by_doc[row.doc_id]},
        ]


def test_video_key_is_extracted_from_url(spark):
    urls = [
        "x?v=abcDEF123_-&t=4",
        "/twelve_chars/elevenchars",
        "v=short",
        "abcDEF123_-",
        None,
    ]
    assert apply_column_function(spark, video_key, urls) == [
        "abcDEF123_-",
        "elevenchars",
        None,
        None,
        None,
    ]


def test_report_title_is_file_name_with_mp3_extension(spark):
    paths = [
        "a/Talk.mp4",
        "a.b/Vol. 2.m4a",
        "a/.hidden",
        "a/..x.y",
        "plain",
        "x.",
        "a/",
        None,
    ]
    titles = [
        "Talk.mp3",
        "Vol. 2.mp3",
        ".hidden.mp3",
        "..x.mp3",
        "plain.mp3",
        "x.mp3",
        ".mp3",
        None,
    ]
    assert apply_column_function(spark, report_title, paths) == titles


def test_records_round_trip_through_kafka_schema(spark):
    rows = [
        (0, 7, make_timestamp(), b"{}", "summary"),
        (1, None, make_timestamp(), None, "entities"),
    ]
    produced_df = topics.to_kafka(table(spark, schemas.TOPIC_RECORDS, rows))
    consumed_df = produced_df.selectExpr(
        "*",
        "binary(NULL) AS key",
        "5L AS offset",
        "length(topic) AS partition",
        "now() AS timestamp",
    )
    records_df = topics.from_kafka(consumed_df)
    assert records_df.select("log_offset").distinct().count() == 2
    expected = [(7, b"{}", "summary"), (None, None, "entities")]
    assert_same_rows(records_df.select("doc_id", "payload", "topic"), expected)


def test_open_topics_selects_backend_by_uri_scheme():
    assert topics.open_topics("kafka://a:9092,b:9092") == topics.KafkaTopics(
        "a:9092,b:9092"
    )
    assert topics.open_topics("hdfs:///topics") == topics.FolderTopics("hdfs:///topics")


def test_edge_case_payloads_are_decoded_from_raw_text(spark):
    # Deliberately unusual or corrupt payloads, each mapped to its expected (chunk_no, text, malformed).
    long_number = "12345678901234567890.123456789"
    cases = {
        '{"message":"a"}],"x":[': (None, None, True),
        '{"message":"a"}],"values":[{},{"message":"b"}': (None, None, True),
        '{"message":"a"},{"message":"b"}': (None, None, True),
        '{"message":"a","id":{"k":1,"k":2}}': (None, "a", False),
        '{"message":{"k":1,"k":2},"id":3,"_seal":[]}': (3, '{"k":1,"k":2}', False),
        f'{{"id":4,"message":{long_number}}}': (4, long_number, False),
        '{"message": -1e999 }': (None, "-1e999", False),
        '{"message":[1e999,"\\" 1e999,",{"a":1E-999}]}': (
            None,
            '[1e999,"\\" 1e999,",{"a":1E-999}]',
            False,
        ),
        '{"message":"1: 1e999, he said"}': (None, "1: 1e999, he said", False),
        '{"message":1.2.3.4.5.6.7.8.9.0}': (None, None, True),
    }
    records_df = table(
        spark,
        "place INT, payload BINARY",
        enumerate(payload.encode() for payload in cases),
    )
    decoded_df = events.decode_records(records_df).select(
        "place", "chunk_no", "text", "malformed"
    )
    assert_same_rows(
        decoded_df, [(i, *expected) for i, expected in enumerate(cases.values())]
    )


def test_iso_timestamp_rejects_mixed_basic_and_extended_formats(spark):
    mixed_formats = [
        "2024-0615T13:2543Z",
        "2024-06-15T132543Z",
        "20240615T13:25:43Z",
        "2024-06-15T13:2543Z",
        "20240615T1325:43",
    ]
    assert apply_column_function(spark, iso_timestamp, mixed_formats) == [None] * len(
        mixed_formats
    )
    assert apply_column_function(
        spark, iso_timestamp, ["20240620T120000Z", "2024-06-20T14:00+02:00"]
    ) == [make_timestamp(), make_timestamp()]


def test_duplicate_lines_in_landing_files_get_unique_increasing_ids(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    lines = [f'{{"message": "{i // 2}"}}' for i in range(400)]
    (tmp_path / "landing").mkdir()
    for name in "ab":
        (tmp_path / "landing" / f"{name}.json").write_text("\n".join(lines))
    stream_df = landing.stream_intake_calls(spark, f"{tmp_path}/landing")
    Sink(f"{tmp_path}/calls").append(
        stream_df, lambda df: df, Run(f"{tmp_path}/progress")
    ).awaitTermination()
    rows = spark.read.parquet(f"{tmp_path}/calls").orderBy("event_id").collect()
    assert [row.body for row in rows] == lines * 2 and len(
        {row.event_id for row in rows}
    ) == len(rows)

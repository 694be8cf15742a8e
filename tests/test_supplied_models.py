"""Tests for user-supplied models: the model hook, the speech recogniser and the hosted summariser.

The API key, endpoint URL and chat responses are fake. No network connection is opened.
"""

import io
import json
from urllib.error import HTTPError

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from talkgauge.functions.chat import SUMMARY_INSTRUCTION
from talkgauge.models import chat_services
from talkgauge.models.hooks import ModelHook
from talkgauge.models.mean_vectors import MeanVectorModel
from talkgauge.models.speech import transcribe
from talkgauge.models.summarizers import HostedSummarizer
from talkgauge.plans.inputs import read_chunks
from talkgauge.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan, table

API_KEY_ENV_VAR = "MADE_UP_SUMMARY_KEY"


def test_row_error_does_not_fail_rest_of_batch(spark):
    def model(numbers):
        return {"inverse": [1 / number for number in numbers.to_pylist()]}

    hook = ModelHook(lambda: model, "inverse DOUBLE", batch_rows=16)
    df = spark.range(-20, 20, numPartitions=1).select(
        "id", hook(F.col("id")).alias("out")
    )
    expected = [(n, 1 / n, None) for n in range(-20, 20) if n]
    expected.append((0, None, "ZeroDivisionError: division by zero"))
    assert_same_rows(df.select("id", "out.*"), expected)


def test_model_loads_once_per_task_and_processes_each_row_once(spark):
    load_count = spark.sparkContext.accumulator(0)
    row_count = spark.sparkContext.accumulator(0)

    def model(numbers):
        row_count.add(len(numbers))
        return {"same": numbers}

    def load_model():
        load_count.add(1)
        return model

    output_col = ModelHook(load_model, "same BIGINT")(F.col("id")).alias("out")
    rows = (
        spark.range(30_000, numPartitions=2)
        .select(output_col)
        .select("out.*")
        .filter("same < 5")
        .collect()
    )
    assert (len(rows), load_count.value, row_count.value) == (5, 2, 30_000)


def test_model_load_error_fails_job(spark):
    def load_model():
        raise FileNotFoundError("no weights")

    with pytest.raises(PythonException, match="no weights"):
        spark.range(1, numPartitions=1).select(
            ModelHook(load_model, "x INT")(F.col("id"))
        ).collect()


def test_oversized_vector_table_falls_back_to_join_with_same_predictions(
    spark, odd_dir
):
    chunks = read_chunks(spark, odd_dir)
    vectors = read_table(spark, odd_dir, "word_vectors")
    joined_df, inline_df = (
        MeanVectorModel(vectors, limit).transform(chunks) for limit in (2, 1000)
    )
    assert "Join" in get_physical_plan(joined_df) and "Join" not in get_physical_plan(
        inline_df
    )
    assert_same_rows(
        *(
            df.select("doc_id", "chunk_no", "prediction.*")
            for df in (joined_df, inline_df)
        )
    )


def test_transcribe_uses_model_size_of_each_request(spark):
    load_count = spark.sparkContext.accumulator(0)

    def load_model(size):
        load_count.add(1)
        return lambda audio: f"{size}: {audio.decode('ascii')}"

    rows = [
        (1, "tiny", b"a"),
        (2, "base", b"b"),
        (3, "tiny", b"c"),
        (4, "tiny", b"\xff"),
    ]
    rows += [(5, "huge", b"e"), (6, None, None), (7, "small", None)]
    requests = table(
        spark, "doc_id BIGINT, model_size STRING, audio BINARY", rows
    ).coalesce(1)
    results = sorted(transcribe(requests, load_model).collect())
    assert [row.status for row in results] == ["done"] * 3 + [
        "failed",
        "bad_size",
        "bad_size",
        "no_audio",
    ]
    assert [row.text for row in results] == [
        "tiny: a",
        "base: b",
        "tiny: c",
        None,
        None,
        None,
        None,
    ]
    assert (
        results[3].error_text.startswith("UnicodeDecodeError") and load_count.value == 2
    )


def test_summarizer_sends_one_request_per_transcript_and_reports_failures(spark):
    call_count = spark.sparkContext.accumulator(0)
    instruction = SUMMARY_INSTRUCTION

    def fake_post(request_json):
        call_count.add(1)
        system_prompt, user_prompt = (
            message["content"] for message in json.loads(request_json)["messages"]
        )
        content = f"{user_prompt.upper()} {system_prompt == instruction}"
        responses = {
            "fine": (200, json.dumps({"choices": [{"message": {"content": content}}]}))
        }
        return (responses | {"busy": (429, "{}"), "html": (200, "<html>")})[user_prompt]

    texts = ["fine", "busy", "html", "raises", "", None]
    transcripts = table(spark, "doc_id BIGINT, text STRING", enumerate(texts))
    rows = sorted(
        HostedSummarizer(chat_services.LiveService(lambda: fake_post))
        .summarize(transcripts)
        .collect()
    )
    outcomes = ["ok", "failed", "malformed", "failed", "no_text", "no_text"]
    expected = [
        (doc_id, None if doc_id else "FINE True", outcome)
        for doc_id, outcome in enumerate(outcomes)
    ]
    assert [(row.doc_id, row.summary, row.outcome) for row in rows] == expected
    assert rows[3].error_text == "KeyError: 'raises'"
    assert call_count.value == 4


def test_endpoint_requires_api_key(monkeypatch):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match=API_KEY_ENV_VAR):
        chat_services.ChatEndpoint(
            "https://writer.example/chat", "writer", API_KEY_ENV_VAR
        )


@pytest.mark.parametrize(
    "answers, expected",
    [
        ([429, None, 200], (200, "reply")),
        ([401], (401, None)),
        ([503, 503, 503], (503, None)),
    ],
)
def test_endpoint_retries_only_transient_errors(monkeypatch, answers, expected):
    sent_requests = []

    def fake_urlopen(request, timeout):
        status = answers[len(sent_requests)]
        sent_requests.append(request)
        if status != 200:
            raise (
                HTTPError(request.full_url, status, "", {}, None)
                if status
                else TimeoutError()
            )
        response = io.BytesIO(b"reply")
        response.status = status
        return response

    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up-key")
    monkeypatch.setattr(chat_services, "urlopen", fake_urlopen)
    endpoint = chat_services.ChatEndpoint(
        "https://writer.example/chat", "writer", API_KEY_ENV_VAR, 1, (0, 0)
    )
    assert endpoint()('{"messages": []}') == expected
    assert len(sent_requests) == len(answers)
    assert json.loads(sent_requests[0].data) == {"model": "writer", "messages": []}
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-key"
    assert "made-up-key" not in repr(endpoint)

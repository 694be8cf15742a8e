"""Tests for secret scanning. All keys and passwords are synthetic."""

from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from talkgauge.llm.secrets import ALLOW_LIST, max_window_entropy, scan_secrets
from talkgauge.llm.spans import redact_spans
from tests.llm import plain
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    get_physical_plan,
)

RANDOM_KEY = "q7Zp2LxV9mKd4TnB8wRc5YhJ"


def scan_secret_spans(spark, texts, **options):
    rows = scan_secrets(documents(spark, texts), **options).orderBy("doc_id").collect()
    return [list(map(tuple, row.spans)) for row in rows]


def test_patterns_match_brute_force(spark):
    rng = Random(5)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "AKIA",
        "ABCD12",
        "0a1b2c3d4e5f6071",
        "🙂",
        "\n",
        "x.y",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        "token: secret: abcdefghij",
        "AKIA" + "A" * 11,
        "AKIA" + "A" * 12,
        "f" * 31,
        "f" * 32,
    ]
    actual = [
        [span for span in spans if span[0] in plain.SECRET_PATTERNS]
        for spans in scan_secret_spans(spark, texts)
    ]
    assert actual == [
        plain.find_pattern_spans(text, plain.SECRET_PATTERNS) for text in texts
    ]
    assert {span[0] for spans in actual for span in spans} == set(plain.SECRET_PATTERNS)


def test_sliding_window_entropy_matches_brute_force(spark):
    rng = Random(6)
    texts = [
        "".join(rng.choices(ascii_letters[: rng.randint(1, 52)], k=rng.randint(20, 90)))
        for _ in range(200)
    ]
    rows = (
        documents(spark, texts)
        .orderBy("doc_id")
        .select(max_window_entropy(F.col("text"), 20))
        .collect()
    )
    expected = [plain.peak_entropy(text, 20) for text in texts]
    assert [row[0] for row in rows] == pytest.approx(expected, abs=1e-9)


def test_entropy_detection_uses_per_charset_thresholds_and_finds_padded_keys(spark):
    texts = [
        f"🙂 {RANDOM_KEY}.",
        "9F86D081884C7D659A2FEAA0",
        "JBSWY3DPEHPK3PXP7QZM4N2A",
        "A" * 300 + RANDOM_KEY,
        "a1B" * 20,
    ]
    assert scan_secret_spans(spark, texts) == [
        [("entropy_base64", 2, 26)],
        [("entropy_hex", 0, 24)],
        [("entropy_base32", 0, 24)],
        [("entropy_base64", 0, 324)],
        [],
    ]


def test_detects_random_keys_with_high_recall(spark):
    rng = Random(7)
    keys = ["".join(rng.choices(ascii_letters + digits, k=32)) for _ in range(300)]
    assert sum(map(bool, scan_secret_spans(spark, keys))) >= 294


@pytest.mark.parametrize(
    ("kind", "alphabet"),
    [
        ("entropy_hex", "ABCDEF" + digits),
        ("entropy_base32", ascii_uppercase + digits),
        ("entropy_base36", ascii_lowercase + digits),
        ("entropy_base64", ascii_letters + digits),
    ],
)
def test_recall_per_charset_and_key_length(spark, kind, alphabet):
    rng = Random(9)
    min_recall_by_length = {20: 0.85, 24: 0.93, 32: 0.97}
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for length in min_recall_by_length
        for _ in range(1000)
    ]
    detected_lengths = [
        len(key)
        for key, spans in zip(keys, scan_secret_spans(spark, keys))
        if spans == [(kind, 0, len(key))]
    ]
    for length, min_recall in min_recall_by_length.items():
        assert detected_lengths.count(length) >= min_recall * 1000


def test_allow_list_suppresses_only_entropy_findings(spark):
    non_secrets = [
        "9b1deb4d-3f7c-4a08-92e6-5c0d7b3dcb6d",
        "AbstractSingletonProxyFactoryBean",
        "org/docs/2024/quick-brown-fox-jumps",
        "31415926535897932384626",
        f"sha256-{RANDOM_KEY}",
    ]
    assert all(scan_secret_spans(spark, non_secrets[:3], allow_list=())) and not any(
        scan_secret_spans(spark, non_secrets)
    )
    texts = [RANDOM_KEY, f"token={RANDOM_KEY}"]
    assert scan_secret_spans(spark, texts) == [
        [("entropy_base64", 0, 24)],
        [("assign", 0, 30)],
    ]
    assert scan_secret_spans(spark, texts, allow_list=[*ALLOW_LIST, "^q7Z"]) == [
        [],
        [("assign", 0, 30)],
    ]


def test_handles_long_text_with_many_secrets(spark):
    text = "é token=abcdefgh " * 20_000 + "ab-" * 50_000
    assert scan_secret_spans(spark, [text]) == [
        plain.find_pattern_spans(text, plain.SECRET_PATTERNS)
    ]


def test_redaction_merges_overlapping_spans(spark):
    texts = [f"🙂 token={'0a' * 16} and {RANDOM_KEY}!", RANDOM_KEY, "clean", None]
    scanned_df = scan_secrets(documents(spark, texts)).orderBy("doc_id")
    redacted_df = scanned_df.select(redact_spans(F.col("text"), F.col("spans")))
    assert "Python" not in get_physical_plan(redacted_df)
    assert [row[0] for row in redacted_df.collect()] == [
        "🙂 [assign] and [entropy_base64]!",
        "[entropy_base64]",
        "clean",
        None,
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark).withColumn("spans", F.lit("replaced"))
    rows = scan_secrets(docs).collect()
    assert [row.spans for row in rows] == [[]] * docs.count()
    assert_extra_columns_preserved(rows)
    assert scan_secrets(make_empty_documents(spark)).collect() == []

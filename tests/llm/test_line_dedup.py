"""Tests for line deduplication, which removes later occurrences of three-line windows."""

from random import Random

from talkgauge.llm.line_dedup import remove_repeated_lines
from tests.llm import plain
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import assert_same_rows


def run_line_dedup(spark, texts, **options):
    return (
        remove_repeated_lines(documents(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\n\n b\r\nc\nd\ny",
        "a\nb\nz\nc\nd",
        "p\nq\nr\n-\np\nq\nr",
        "a\nb\nc",
    ]
    assert [(row.text, row.removed_lines) for row in run_line_dedup(spark, texts)] == [
        ("a\nb\nc\nd", []),
        ("x\ny", [1, 2, 3, 4, 5]),
        ("a\nb\nz\nc\nd", []),
        ("p\nq\nr\n-", [4, 5, 6]),
        ("", [0, 1, 2]),
    ]


def test_random_texts_match_brute_force_with_shuffle_joins(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = Random(1)
    texts = [
        "\n".join(rng.choices([*"abcdefghijkl", "", " "], k=rng.randrange(25)))
        for _ in range(300)
    ]
    for width in (2, 3):
        actual = [row.text for row in run_line_dedup(spark, texts, window_lines=width)]
        assert actual == plain.remove_duplicate_lines(texts, width)


def test_handles_edge_case_rows(spark):
    rows = remove_repeated_lines(make_edge_case_documents(spark)).collect()
    passage = make_edge_case_rows()[3][1]
    expected = [
        (doc_id, "" if (doc_id, text) == (None, passage) else text)
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_same_rows([(row.doc_id, row.text) for row in rows], expected)
    assert_extra_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_empty_documents(spark)).collect() == []

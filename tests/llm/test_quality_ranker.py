"""Tests for the Bradley-Terry quality ranker."""

import pytest

from talkgauge.llm.quality_ranker import (
    set_threshold_at_quantile,
    fit_ranker,
    preferences_from_labels,
    train_quality_ranker,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    create_df,
    make_empty_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_noisy_text(seed: int, n_noisy_words: int) -> str:
    """Generate deliberately corrupted text by appending "#" to the first `n_noisy_words` words."""
    return " ".join(
        word + "#" * (i < n_noisy_words)
        for i, word in enumerate(generate_text(seed, 400).split())
    )


def test_ranker_trained_on_adjacent_quality_levels_ranks_held_out_documents(spark):
    docs = documents(spark, [generate_noisy_text(i, 80 * (i % 5)) for i in range(500)])
    pairs = [
        (i, (i + 1 + 5 * shift) % 400)
        for i in range(400)
        if i % 5 < 4
        for shift in range(3)
    ]
    preferences_df = create_df(
        spark, [*pairs, (None, 1), (9999, 1)], "better long, worse long"
    )
    rows = (
        set_threshold_at_quantile(fit_ranker(docs, preferences_df), docs, 0.4)
        .scored(docs)
        .collect()
    )
    held_out_rows = sorted(
        (row for row in rows if row.doc_id >= 400), key=lambda row: -row.score
    )
    assert [row.doc_id % 5 for row in held_out_rows] == sorted(
        row.doc_id % 5 for row in held_out_rows
    )
    assert {row.doc_id for row in rows if not row.predicted} == {
        i for i in range(500) if i % 5 >= 3
    }


def test_label_sampling_respects_max_docs_and_skips_invalid_labels(spark):
    rows = [(i, i % 2) for i in range(100)] * 2 + [
        (100, 0),
        (100, 1),
        (101, None),
        (None, 1),
        (102, 7),
    ]
    labels_df = create_df(spark, rows, LABELS_SCHEMA)
    pairs = preferences_from_labels(labels_df).collect()
    assert {pair.better for pair in pairs} == set(range(1, 100, 2))
    assert {pair.worse for pair in pairs} == set(range(0, 100, 2))
    sampled_pairs = preferences_from_labels(labels_df, max_docs=10).collect()
    assert len({doc_id for pair in sampled_pairs for doc_id in pair}) == 10


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).withColumnRenamed("source", "score")
    ranker = train_quality_ranker(
        docs,
        create_df(
            spark, [(1, 0), (3, 0), (4, 1), (5, 1), (6, 0), (None, 1)], LABELS_SCHEMA
        ),
    )
    rows = ranker.scored(docs).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert {row.doc_id: row.predicted for row in rows}.items() >= {
        1: 0,
        2: 0,
        4: 1,
        5: 1,
        6: 0,
    }.items()
    accepted_df = ranker.accepted(docs)
    assert accepted_df.columns == docs.columns and accepted_df.count() == sum(
        row.predicted for row in rows
    )
    assert_extra_columns_preserved(rows)


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_accepts_all_documents_with_equal_scores_without_negative_labels(spark, labels):
    docs = documents(spark, ["a b", "c", None])
    rows = (
        train_quality_ranker(docs, create_df(spark, labels, LABELS_SCHEMA))
        .scored(docs)
        .collect()
    )
    assert len({row.score for row in rows}) == 1 and all(row.predicted for row in rows)


def test_handles_empty_input(spark):
    docs = make_empty_documents(spark)
    assert (
        train_quality_ranker(docs, create_df(spark, [(1, 1), (2, 0)], LABELS_SCHEMA))
        .scored(docs)
        .collect()
        == []
    )

"""Tests for document quality rules and host-level blocking."""

from random import Random
from statistics import fmean, pvariance

import pytest
from pyspark.sql import functions as F

from talkgauge.llm.host_rules import (
    drop_failing_documents,
    evaluate_host_rules,
    text_metrics,
)
from talkgauge.llm.url_filter import url_host
from tests.llm import plain
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    create_df,
    make_empty_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tests.support import assert_same_rows


def measures(spark, texts):
    return (
        documents(spark, texts)
        .orderBy("doc_id")
        .select(text_metrics(F.col("text")).alias("m"))
    )


def test_text_metrics_match_hand_computed_values(spark):
    (row,) = measures(spark, ["é🙂 <b>\n\n \né🙂 <b>\né🙂 <b> \n\n"]).collect()
    expected = {
        "n_words": 6,
        "word_chars": 15,
        "n_symbols": 6,
        "n_lines": 3,
        "n_dup_lines": 1,
        "n_repeat_words": 0,
    }
    assert row.m.asDict() == expected


def test_repeated_ngram_word_counts_match_brute_force(spark):
    rng = Random(3)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(300)]
    texts += ["a " * n for n in (7, 8, 9)] + [
        f"{generate_text(1, 40_000)} {generate_text(1, 20_000)}"
    ]
    actual = [row.m.n_repeat_words for row in measures(spark, texts).collect()]
    assert actual == list(map(plain.repeat_words, texts))


def test_text_metrics_use_no_python_udfs(spark):
    assert "Python" not in get_physical_plan(measures(spark, ["a"]))


def test_smoothed_failure_rate_blocks_large_bad_host_but_not_small_one(spark):
    host_counts = {f"good{i}.example": (20, i % 4) for i in range(30)} | {
        "spam.example": (60, 50),
        "new.example": (3, 2),
    }
    rows = [
        (f"https://{host}/{i}", "too short" if i < n_bad else generate_text(i, 40))
        for host, (n_docs, n_bad) in host_counts.items()
        for i in range(n_docs)
    ]
    docs = create_df(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id long, url string, text string",
    )
    results = evaluate_host_rules(docs, url_host(F.col("url"))).collect()

    rates = [n_bad / n_docs for n_docs, n_bad in host_counts.values()]
    prior_mean = fmean(rates)
    sampling_noise = fmean(1 / n_docs for n_docs, _ in host_counts.values())
    correlation = (
        pvariance(rates) / (prior_mean * (1 - prior_mean)) - sampling_noise
    ) / (1 - sampling_noise)
    prior_strength = 1 / correlation - 1
    for row in results:
        n_docs, n_bad = host_counts[row.host]
        assert row.host_rate == pytest.approx(
            (n_bad + prior_mean * prior_strength) / (n_docs + prior_strength)
        )
        assert row.kept == (row.host != "spam.example" and not row.base_failed)


def test_values_exactly_at_threshold_pass(spark):
    repeated = f"{generate_text(1, 15)} {generate_text(1, 15)}"
    texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        f"{repeated} {generate_text(2, 70)}",
        f"{repeated} {generate_text(2, 69)}",
    ]
    results = (
        evaluate_host_rules(documents(spark, texts), F.lit(None).cast("string"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.failed_rules for row in results] == [
        ["too_short"],
        [],
        [],
        ["repeated_words"],
    ]
    assert [row.kept for row in results] == [False, True, True, False]


def test_handles_edge_case_rows(spark):
    results = evaluate_host_rules(make_edge_case_documents(spark)).collect()
    expected = [
        (doc_id, source, len(plain.words(text)))
        for doc_id, text, source in make_edge_case_rows()
    ]
    assert_same_rows([(row.doc_id, row.host, row.n_words) for row in results], expected)
    assert all(row.kept == (not row.base_failed) for row in results if row.host is None)
    passing_rows = drop_failing_documents(make_edge_case_documents(spark)).collect()
    assert len(passing_rows) == sum(row.kept for row in results)
    assert_extra_columns_preserved(passing_rows)


def test_handles_empty_input(spark):
    assert evaluate_host_rules(make_empty_documents(spark)).collect() == []

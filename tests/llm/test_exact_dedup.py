"""Tests for exact deduplication by radix partitioning."""

from collections import Counter
from random import Random

from talkgauge.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import assert_same_rows


def expected_verdicts(texts):
    group_sizes = Counter(text or "" for text in texts)
    keep_ids = {text or "": i for i, text in enumerate(texts)}
    return [
        (i, keep_ids[text or ""], group_sizes[text or ""], keep_ids[text or ""] == i)
        for i, text in enumerate(texts)
    ]


def test_texts_that_end_or_differ_at_any_byte_match_brute_force(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = Random(2)
    texts = [
        "é" * rng.randrange(9) + "".join(rng.choices("aA \0", k=rng.randrange(3)))
        for _ in range(400)
    ]
    texts += [None, *["the same"] * 200]
    result_df = find_exact_duplicates(
        documents(spark, texts), first_digit_bytes=3, digit_growth=2
    )
    assert_same_rows(map(tuple, result_df.collect()), expected_verdicts(texts))


def test_long_texts_differing_in_last_byte_are_not_duplicates(spark):
    texts = ["x" * 200_000 + suffix for suffix in ("a", "b", "a", "")]
    assert_same_rows(
        map(tuple, find_exact_duplicates(documents(spark, texts)).collect()),
        expected_verdicts(texts),
    )


def test_edge_case_rows_deduplicate_to_one_row_per_text(spark):
    deduped_rows = drop_exact_duplicates(make_edge_case_documents(spark)).collect()
    ids_by_text = {text or "": [] for _, text, _ in make_edge_case_rows()}
    for doc_id, text, _ in make_edge_case_rows():
        ids_by_text[text or ""] += [] if doc_id is None else [doc_id]
    expected = [
        (max(doc_ids, default=None), text) for text, doc_ids in ids_by_text.items()
    ]
    assert_same_rows([(row.doc_id, row.text or "") for row in deduped_rows], expected)
    assert_extra_columns_preserved(deduped_rows)


def test_identical_rows_all_count_towards_group_size(spark):
    result_df = find_exact_duplicates(make_edge_case_documents(spark), carry=["size"])
    rows = result_df.filter("keep_id = 4 AND group_size > 1").collect()
    assert_same_rows(
        map(tuple, rows),
        [
            (4, 4, 3, True, "size"),
            (4, 4, 3, False, "size"),
            (None, 4, 3, False, "size"),
        ],
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_empty_documents(spark)).collect() == []

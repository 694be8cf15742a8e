"""Tests for row keys, salting of heavily duplicated rows, and hash-based sampling."""

from collections import Counter

from pyspark.sql import functions as F

from talkgauge.llm.corpus import ROWS_PER_SALT, with_row_key, sample_by_hash, with_salt
from talkgauge.llm.jaccard_join import find_near_duplicates
from tests.llm.corpora import (
    create_df,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


def test_only_identical_rows_share_a_row_key(spark):
    keys = [
        row.row_key for row in with_row_key(make_edge_case_documents(spark)).collect()
    ]
    assert None not in keys and len(set(keys)) == len(set(make_edge_case_rows()))


def test_salting_splits_hot_key_without_losing_rows(spark):
    rows = (
        [(None, generate_text(1, 30))] * 1000
        + [(1, generate_text(1, 30))] * ROWS_PER_SALT
        + [(2, "alone")]
    )
    docs = create_df(spark, rows, "doc_id long, text string")
    salted_rows = with_salt(with_row_key(docs), "row_key").collect()
    assert_same_rows([row.row for row in salted_rows], rows)
    assert (
        max(Counter((row.row_key, row.bundle) for row in salted_rows).values())
        == ROWS_PER_SALT
    )

    result_df = find_near_duplicates(docs, block_bytes=50_000).select(
        "doc_id", "component_id", "component_size"
    )
    assert Counter(result_df.collect()) == {
        (None, 1, 1064): 1000,
        (1, 1, 1064): ROWS_PER_SALT,
        (2, 2, 1): 1,
    }


def test_sample_returns_rows_with_lowest_hashes(spark):
    df = spark.range(50_000, numPartitions=7)
    expected = df.orderBy(F.xxhash64(F.lit(0), "id")).limit(300).collect()
    assert sample_by_hash(df, 300).collect() == expected
    assert sample_by_hash(spark.range(5), 300).count() == 5

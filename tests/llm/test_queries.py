"""End-to-end tests for the named corpus queries and the corpus pipeline."""

from collections import Counter
from fractions import Fraction
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from talkgauge.llm import queries, queries_sql
from talkgauge.sources.workspace import materialize
from tests.llm import plain
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_df,
    make_empty_documents,
    make_edge_case_documents,
)
from tests.llm.test_mixing import assert_balanced
from tests.llm.test_packing import END, get_validated_sequence_lengths, token_ids
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def texts(spark, medium_dir) -> dict[int, str]:
    return dict(
        queries.read_documents(spark, medium_dir).select("doc_id", "text").collect()
    )


@pytest.mark.parametrize(
    "name", ["line_dedup", "url_filter", "jaccard_join", "exact_dedup"]
)
def test_query_matches_reference_sql(spark, medium_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, medium_dir),
        medium_dir,
        getattr(queries_sql, name.upper()),
    )


def test_host_rules_match_reference_sql_and_keep_high_quality_documents(
    spark, medium_dir
):
    result_df = queries.host_rules(spark, medium_dir)
    assert_matches_sql(
        result_df.select(result_df.columns[:7]), medium_dir, queries_sql.RULE_MEASURES
    )
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    labelled_df = result_df.filter("NOT base_failed").join(labels_df, "doc_id")
    keep_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.97 and keep_rate_by_label[0] < 0.3


@pytest.mark.parametrize(
    ("query", "patterns"),
    [
        (queries.secret_scan, plain.SECRET_PATTERNS),
        (queries.pii_scan, plain.PII_PATTERNS),
    ],
)
def test_span_reports_match_brute_force(spark, medium_dir, texts, query, patterns):
    rows = query(spark, medium_dir).collect()
    assert_same_rows([(row.doc_id,) for row in rows], [(doc_id,) for doc_id in texts])
    for row in rows:
        spans = plain.find_pattern_spans(texts[row.doc_id], patterns)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.split(":")[0] in patterns
        ] == serialized_spans
        assert Counter({kind: row[f"n_{kind}"] for kind in patterns}) == Counter(
            span[0] for span in spans
        )


def test_source_mix_matches_target_weights(spark, medium_dir, texts):
    rows = queries.source_mix(spark, medium_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, len(plain.words(text))) for doc_id, text in texts.items()],
    )
    assert_balanced(
        rows,
        {
            source: (3, 1, 2)[i % 3]
            for i, source in enumerate(sorted({row.source for row in rows}))
        },
    )


def test_packing_includes_each_token_once_with_minimal_padding(
    spark, medium_dir, texts
):
    segments = queries.retrieval_packing(spark, medium_dir).collect()
    tokens_by_doc = {
        doc_id: np.array([*ids, END], "<u4")
        for doc_id, ids in zip(texts, token_ids(texts.values()))
    }
    packed_lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert (segment.start, segment.doc_tokens) == (
            packed_lengths[segment.doc_id],
            len(tokens_by_doc[segment.doc_id]),
        )
        assert segment.ids_crc32 == crc32(
            tokens_by_doc[segment.doc_id][
                segment.start : segment.start + segment.length
            ]
        )
        packed_lengths[segment.doc_id] += segment.length
    assert packed_lengths == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    assert np.mean(get_validated_sequence_lengths(segments, 4096)) > 0.99 * 4096


def test_quality_ranking_is_accurate_on_held_out_rows_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    true_labels = dict(labels_df.select("doc_id", "quality").collect())
    rows = queries.quality_ranking(spark, medium_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        > 0.96
    )

    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.read_documents(spark, medium_dir).drop("lang", "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(queries.quality_ranking(spark, str(tmp_path)).collect()) == sorted(
        rows
    )


def run_stages(spark, docs, data_dir) -> list[list]:
    """Run the pipeline and return each stage's rows. All stages except packing must preserve the schema."""
    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        assert name == "packing" or docs.dtypes == input_dtypes
        results.append(docs.orderBy("doc_id").collect())
    return results


def test_each_pipeline_stage_produces_expected_output(spark, small_dir):
    docs = queries.read_documents(spark, small_dir)
    filtered, cleaned, deduplicated, mixed, segments = run_stages(
        spark, docs, small_dir
    )
    accepted_ids = {
        row.doc_id
        for row in queries.quality_ranking(spark, small_dir).collect()
        if row.predicted
    }
    assert {row.doc_id for row in filtered} == accepted_ids and len(
        filtered
    ) < docs.count()

    expected = zip(
        filtered, plain.remove_duplicate_lines([row.text for row in filtered])
    )
    assert [(row.doc_id, row.text, row.n_chars) for row in cleaned] == [
        (row.doc_id, text, len(text)) for row, text in expected if plain.words(text)
    ]
    representatives = set(
        plain.components([row.text for row in cleaned], 5, Fraction(4, 5))
    )
    assert deduplicated == [cleaned[i] for i in sorted(representatives)] and len(
        deduplicated
    ) < len(cleaned)
    assert set(mixed) <= set(deduplicated) and set(Counter(mixed).values()) == {1, 2}
    n_words = [
        sum(len(plain.words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], rel=0.02)
    n_tokens = sum(len(ids) + 1 for ids in token_ids(row.text for row in mixed))
    assert sum(segment.length for segment in segments) == n_tokens
    assert sorted(corpus_pipeline.run(spark, small_dir).collect()) == sorted(segments)


def test_pipeline_stages_handle_edge_case_rows_and_empty_input(spark, tmp_path):
    invalid_labels_df = create_df(
        spark, [(None, 1), (4, None)], "doc_id long, quality int"
    )
    invalid_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = make_edge_case_documents(spark).withColumns(
        {"removed_lines": F.lit("own"), "n_chars": F.lit(None).cast("long")}
    )
    *stage_outputs, segments = run_stages(spark, docs, str(tmp_path))
    assert [len(rows) for rows in stage_outputs[:3]] == [14, 13, 11]
    assert sum(segment.start == 0 for segment in segments) == len(stage_outputs[3])
    for rows in stage_outputs:
        assert_extra_columns_preserved(rows)
        assert {row.removed_lines for row in rows} == {"own"}
    assert run_stages(spark, make_empty_documents(spark), str(tmp_path)) == [[]] * 5

"""Tests for source mixing with balanced sampling (the cube method)."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from talkgauge.llm.mixing import apply_mix, assign_cyclic_weights, flight, plan_mix
from tests.llm import plain
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_df,
    make_empty_documents,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, source string"


def assert_balanced(plan, weights, budget_share=1.5, max_repeats=2):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in plain.compute_target_sizes(
        sizes, weights, budget_share, max_repeats
    ).items():
        rows, rate = rows_by_source[source], target / (sizes[source] or 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(
            abs(row.copies - rate) < 1 and row.taken == row.copies * row.size
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) <= 1 + 1e-6


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.random(12)
    sizes = np.array([0, 0, 0, 5, 5, 5, 5, 9, 40, 41, 300, 2000.0])
    draws = np.array([flight(probabilities, sizes, rng) for _ in range(2000)])
    assert ((draws % 1 != 0).sum(axis=1) <= 2).all()
    assert draws.sum(axis=1) == pytest.approx(probabilities.sum())
    assert draws @ sizes == pytest.approx(probabilities @ sizes)
    assert draws.mean(axis=0) == pytest.approx(probabilities, abs=0.04)


def test_weights_follow_code_point_order_with_null_last(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sources = [
        "",
        "B",
        "a",
        *sorted(f"s{i}" for i in range(40)),
        "é",
        "\uffff",
        "🙂",
        None,
    ]
    weights_df = assign_cyclic_weights(
        create_df(spark, [(source,) for source in sources * 2], "source string"),
        (3, 1, 2),
    )
    assert dict(weights_df.collect()) == {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)
    }


def test_skewed_source_is_balanced_over_multiple_levels_regardless_of_partitioning(
    spark,
):
    rng = Random(10)
    weights = {"hot": 6, "tiny": 3, "mid": 1, None: 2}
    sources = rng.choices(list(weights), [60, 1, 25, 14], k=1200)
    rows = [
        (i, "w " * int(rng.lognormvariate(3, 1)), source)
        for i, source in enumerate(sources)
    ]
    docs = create_df(spark, rows + [(7, "the same row", "hot")] * 400, SCHEMA)
    weights_df = create_df(spark, list(weights.items()), "source string, weight int")

    def collect_plan(df, seed=0):
        return plan_mix(df, weights_df, 1.5, 2, seed, block_docs=64).collect()

    plan = collect_plan(docs)
    assert_balanced(plan, weights)
    assert (
        Counter(collect_plan(docs.repartition(7)))
        == Counter(plan)
        != Counter(collect_plan(docs, seed=1))
    )


def test_handles_budget_above_all_caps_and_null_weight(spark):
    docs = create_df(spark, [(1, "a b", "x"), (2, "a b c", "y"), (3, "a", "z")], SCHEMA)
    weights_df = create_df(
        spark,
        [("x", 1.0), ("y", 5.0), ("z", None), ("absent", 9.0)],
        "source string, weight double",
    )
    assert {
        row.doc_id: row.taken for row in plan_mix(docs, weights_df, 10, 3).collect()
    } == {1: 6, 2: 9, 3: 0}


def test_heavily_duplicated_row_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [(1, "the same row", "x")] * 1500 + [(2, "another", "x")]
    docs = create_df(spark, rows, SCHEMA)
    mixed_df = apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, (1,)), 2, 2))
    results = mixed_df.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows([row[:3] for row in results], rows * 2)
    assert max(Counter(row.task for row in results).values()) < len(results) / 3


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    plan_df = plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)), 1.5, 2)
    plan_rows = plan_df.collect()
    expected = [
        (doc_id, source, len(plain.words(text)))
        for doc_id, text, source in make_edge_case_rows()
    ]
    assert_same_rows(
        [(row.doc_id, row.source, row.size) for row in plan_rows], expected
    )
    assert_balanced(plan_rows, {"a": 3, "b": 1, "é": 2, None: 3})

    mixed_rows = apply_mix(docs, plan_df).collect()
    expected_sample = [
        (row.doc_id, row.size) for row in plan_rows for _ in range(row.copies)
    ]
    assert_same_rows(
        [(row.doc_id, len(plain.words(row.text))) for row in mixed_rows],
        expected_sample,
    )
    assert_extra_columns_preserved(mixed_rows)


def test_handles_empty_input(spark):
    docs = make_empty_documents(spark)
    assert (
        apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, (1,)))).collect()
        == []
    )

"""Tests that check the graph operators against dense linear algebra and brute-force search."""

import tracemalloc
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from talkgauge import schemas
from talkgauge.operators import graphs, highlights, tag_network
from talkgauge.plans import summaries, tags
from talkgauge.plans.shared_sql import video_top_tags_sql
from talkgauge.plans.tags_sql import TAG_COOCCURRENCE
from talkgauge.sources.tables import read_table
from tests import plain
from tests.support import make_timestamp, run_sql, table


def solve_page_rank(weights: np.ndarray) -> np.ndarray:
    transition_matrix = weights / np.maximum(weights.sum(axis=0), 1)
    return np.linalg.solve(
        np.eye(len(weights)) - 0.85 * transition_matrix, np.full(len(weights), 0.15)
    )


def assert_page_ranks(ranks_df, edges) -> None:
    rows = ranks_df.collect()
    node_index = {row[0]: i for i, row in enumerate(rows)}
    assert (
        len(node_index)
        == len(rows)
        == len({node for edge in edges for node in edge[:2]})
    )
    weights = np.zeros((len(rows), len(rows)))
    for a, b, weight in edges:
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = weight
    assert [row[1] for row in rows] == list((weights > 0).sum(axis=0))
    assert [row[2] for row in rows] == pytest.approx(
        solve_page_rank(weights) / len(rows), rel=0.005
    )


def test_tag_centrality_matches_exact_page_rank(spark, medium_dir):
    pairs = run_sql(medium_dir, TAG_COOCCURRENCE).to_pylist()
    edges = [(pair["tag_a"], pair["tag_b"], pair["n_chunks"]) for pair in pairs]
    assert_page_ranks(tags.tag_centrality(spark, medium_dir), edges)


def test_page_rank_on_hub_and_chain_with_auto_broadcast_disabled(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(graphs, "ARCS_PER_SLICE", 8)
    edges = [(0, leaf, 1) for leaf in range(1, 200)] + [
        (node, node + 1, 9) for node in range(199, 230)
    ]
    assert_page_ranks(
        graphs.page_rank(table(spark, "a INT, b INT, weight INT", edges)), edges
    )


def test_tag_centrality_is_empty_for_empty_graph(spark, empty_dir):
    assert tags.tag_centrality(spark, empty_dir).count() == 0


@pytest.mark.parametrize("links_per_batch", ["3", "10000"])
def test_connected_components_on_long_chain_star_and_pair(
    spark, configure, links_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch})
    edges = [(node, node + 1) for node in range(400)] + [
        (1000, leaf) for leaf in range(1001, 1050)
    ]
    edges += [(2000, 2001), (2001, 2000), (2000, 2000)]
    nodes_by_component = defaultdict(list)
    for row in graphs.connected_components(
        table(spark, "a INT, b INT", edges)
    ).collect():
        nodes_by_component[row.component].append(row.node)
    expected = [list(range(401)), list(range(1000, 1050)), [2000, 2001]]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_related_videos_match_brute_force_search(spark, request, data):
    data_dir = request.getfixturevalue(data)
    top_tags_by_doc = defaultdict(set)
    for row in run_sql(data_dir, f"SELECT * FROM {video_top_tags_sql(10)}").to_pylist():
        top_tags_by_doc[row["doc_id"]].add(row["tag"])
    candidates = {
        (a, b, n)
        for a, b in permutations(top_tags_by_doc, 2)
        if (n := len(top_tags_by_doc[a] & top_tags_by_doc[b])) >= 3
    }
    actual = [tuple(row) for row in tags.related_videos(spark, data_dir).collect()]
    assert candidates and set(actual) <= candidates and len(set(actual)) == len(actual)
    candidate_counts = Counter(a for a, _, _ in candidates)
    assert Counter(a for a, _, _ in actual) == {
        a: min(n, 5) for a, n in candidate_counts.items()
    }


def test_videos_with_identical_tags_each_get_five_related_videos(spark):
    rows = [
        (doc_id, make_timestamp(), 0, "", tag)
        for doc_id in range(2000)
        for tag in "abcd"
    ]
    actual = tag_network.related_videos(
        table(spark, schemas.ENTITY_RESULTS, rows)
    ).collect()
    assert Counter(row.doc_id for row in actual) == dict.fromkeys(range(2000), 5)
    assert all(row.n_shared == 4 and row.doc_id != row.related_doc_id for row in actual)


@pytest.mark.parametrize("data", ["odd_dir", "small_dir"])
def test_sentence_centrality_matches_exact_page_rank(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows_by_doc = defaultdict(list)
    for row in sorted(summaries.central_sentences(spark, data_dir).collect()):
        rows_by_doc[row.doc_id].append(row)
    for transcript in read_table(spark, data_dir, "transcripts").collect():
        sentences, doc_rows = (
            plain.sentences(transcript.text),
            rows_by_doc[transcript.doc_id],
        )
        assert [(row.sentence_no, row.sentence) for row in doc_rows] == list(
            enumerate(sentences)
        )
        term_sets = [
            set(plain.extract_content_terms(sentence)) for sentence in sentences
        ]
        weights = np.zeros((len(term_sets), len(term_sets)))
        for a, b in permutations(range(len(term_sets)), 2):
            weights[a, b] = len(term_sets[a] & term_sets[b])
        assert [row.centrality for row in doc_rows] == pytest.approx(
            solve_page_rank(weights), rel=0.001
        )


TERM_LISTS_TYPE = pa.list_(pa.list_(pa.string()))


def generate_transcript(n_sentences: int, seed: int) -> list[list[str]]:
    """Generate a synthetic transcript with up to 20 distinct terms per sentence."""
    rng = np.random.default_rng(seed)
    return [
        [f"term{term_id}" for term_id in rng.permutation(200)[:n]]
        for n in rng.integers(0, 21, n_sentences)
    ]


def solve_centrality(transcript: list[list[str]]) -> np.ndarray:
    weights = np.zeros((len(transcript), len(transcript)))
    for a, b in permutations(range(len(transcript)), 2):
        weights[a, b] = len(set(transcript[a]) & set(transcript[b]))
    return solve_page_rank(weights)


def test_rank_batch_peak_memory_is_below_half_the_batch_size():
    transcripts = [generate_transcript(30, seed) for seed in range(10)]
    batch = pa.array(transcripts * 1000, TERM_LISTS_TYPE)
    tracemalloc.start()
    try:
        scores = highlights._rank_batch(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < batch.nbytes / 2
    expected = np.concatenate(
        [solve_centrality(transcript) for transcript in transcripts] * 1000
    )
    np.testing.assert_allclose(scores.flatten(), expected, rtol=0.001)


@pytest.mark.parametrize("slice_size", [1, 100, 10_000])
@pytest.mark.parametrize(
    "lengths", [[], [None, 0], [None, 3, 0, 60, 1, None, 2, 5, 40, 0]]
)
def test_rank_batch_preserves_transcript_boundaries_and_order_for_any_slice_size(
    monkeypatch, slice_size, lengths
):
    monkeypatch.setattr(highlights, "SLICE_SIZE", slice_size)
    transcripts = [
        None if n is None else generate_transcript(n, seed)
        for seed, n in enumerate(lengths)
    ]
    actual = highlights._rank_batch(pa.array(transcripts, TERM_LISTS_TYPE)).to_pylist()
    for scores, transcript in zip(actual, transcripts, strict=True):
        assert scores == pytest.approx(solve_centrality(transcript or []), rel=0.001)

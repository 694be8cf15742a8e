"""Tests for the Jaccard similarity join with grouped prefix filtering."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from talkgauge.llm import jaccard_join
from talkgauge.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    similarity_join,
)
from talkgauge.llm.shingle_sets import build_ordered_shingle_sets
from tests.llm import plain
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


def mutate_text(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"w{rng.randrange(10**9)}"
        ] * rng.randrange(2)
    return " ".join(words)


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate clusters of successively mutated texts, some with a shared footer, plus very short texts."""
    rng, texts = Random(seed), []
    for cluster_id in range(10):
        members = [
            generate_text(
                cluster_id, rng.randint(20, 150), vocabulary=rng.choice((4, 1000))
            )
        ]
        for _ in range(rng.randint(1, 70)):
            members.append(mutate_text(rng, rng.choice(members), rng.randrange(4)))
        texts += [
            text + rng.choice(("", "", " " + generate_text(99, 12))) for text in members
        ]
    texts += [" ".join(rng.choices("aAbÉé", k=rng.randrange(7))) for _ in range(80)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "slice_members"),
    [(4, "0.85", 4), (5, "0.8", 96), (2, "0.5", 7)],
)
def test_components_match_brute_force(spark, width, threshold, slice_members):
    texts = generate_near_duplicates(width)
    result_df = find_near_duplicates(
        documents(spark, texts), width, float(threshold), 40_000, slice_members
    )
    shingle_counts = [len(plain.get_shingles(text, width)) for text in texts]
    expected = zip(
        range(len(texts)),
        shingle_counts,
        plain.components(texts, width, Fraction(threshold)),
    )
    assert_same_rows([row[:3] for row in result_df.collect()], expected)


@pytest.mark.parametrize(
    ("width", "threshold", "slice_members"), [(4, "0.85", 5), (2, "0.5", 96)]
)
def test_pairs_and_edge_counts_match_brute_force(
    spark, width, threshold, slice_members
):
    texts = generate_near_duplicates(width)
    sets = [plain.get_shingles(text, width) for text in texts]
    class_ids = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    pairs, edge_counts = set(), Counter()
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(sets[a] & sets[b])
        union = len(sets[a] | sets[b])
        if overlap and Fraction(overlap, union) >= Fraction(threshold):
            edge_counts.update((a, b))
            pairs.add((*sorted((class_ids[a], class_ids[b])), overlap, overlap / union))

    result = similarity_join(
        documents(spark, texts), width, float(threshold), 40_000, slice_members
    )
    assert_same_rows(
        [(*sorted(row[:2]), *row[2:4]) for row in result.pairs.collect()],
        [pair for pair in pairs if pair[0] != pair[1]],
    )
    expected = [(i, class_id, edge_counts[i]) for i, class_id in enumerate(class_ids)]
    assert_same_rows(result.membership.drop("set_id"), expected)


def test_similarity_join_handles_edge_case_rows_and_empty_input(spark):
    pairs, membership = similarity_join(make_edge_case_documents(spark))
    duplicates = {make_edge_case_rows()[3][1]: (4, 2), "one": (-(2**63), 1)}
    expected = [
        (doc_id, *duplicates.get(text, (doc_id, 0)))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_same_rows(membership.drop("set_id"), expected)
    assert pairs.isEmpty() and all(
        df.isEmpty() for df in similarity_join(make_empty_documents(spark))
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words), " ".join(words[:85]), " ".join(words[16:])]
    results = (
        find_near_duplicates(documents(spark, texts), 1, 0.85)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_shingles, row.component_id) for row in results] == [
        (100, 0),
        (85, 0),
        (84, 2),
    ]


def test_large_cluster_collapses_into_groups_with_few_edges_per_set(spark, monkeypatch):
    rng, base_text = Random(9), generate_text(1, 200)
    docs = documents(
        spark, [base_text] * 500 + [mutate_text(rng, base_text, 2) for _ in range(1500)]
    )
    sets = build_ordered_shingle_sets(docs, 5, Fraction(4, 5)).collect()
    assert len({row.group_id for row in sets}) < len({row.set_id for row in sets})

    edge_counts = []
    original_connected_components = jaccard_join.connected_components
    monkeypatch.setattr(
        jaccard_join,
        "connected_components",
        lambda edges: edge_counts.append(edges.count())
        or original_connected_components(edges),
    )
    assert {row.component_id for row in find_near_duplicates(docs).collect()} == {0}
    assert edge_counts[0] < 3 * len({row.set_id for row in sets})


def test_handles_edge_case_rows(spark):
    results = find_near_duplicates(make_edge_case_documents(spark)).collect()
    passage = make_edge_case_rows()[3][1]
    min_id = -(2**63)
    expected = [
        (
            doc_id,
            len(plain.get_shingles(text, 5)),
            *{passage: (4, 3), "one": (min_id, 2)}.get(text, (doc_id, 1)),
        )
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_same_rows([row[:4] for row in results], expected)

    deduped_rows = drop_near_duplicates(make_edge_case_documents(spark)).collect()
    assert_same_rows(
        [row[:3] for row in deduped_rows],
        set(make_edge_case_rows()) - {(None, passage, "b"), (2**63 - 1, "one", "a")},
    )
    assert_extra_columns_preserved(deduped_rows)


def test_handles_empty_input_and_blank_texts(spark):
    assert find_near_duplicates(make_empty_documents(spark)).collect() == []
    results = find_near_duplicates(documents(spark, [None, "", " "])).collect()
    assert_same_rows([row[:3] for row in results], [(i, 0, i) for i in range(3)])

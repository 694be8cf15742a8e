"""Tests for PII detection. All names, addresses and numbers are synthetic."""

from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pytest

from talkgauge.llm.pii import find_pii, train_pii_tagger
from talkgauge.llm.pii_examples import generate_synthetic_examples
from talkgauge.llm.queries import read_documents
from talkgauge.llm.skip_chain import propagate_beliefs
from tests.llm import plain
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def corpus(spark, medium_dir):
    return read_documents(spark, medium_dir)


@pytest.fixture(scope="module")
def tagger(corpus):
    return train_pii_tagger(generate_synthetic_examples(corpus))


def found(spark, tagger, texts):
    rows = find_pii(documents(spark, texts), tagger).orderBy("doc_id").collect()
    return [list(map(tuple, row.spans)) for row in rows]


def spellings(spark, tagger, text):
    return [
        (kind, text[start:end]) for kind, start, end in found(spark, tagger, [text])[0]
    ]


def test_patterns_match_brute_force(spark, tagger):
    rng = Random(8)
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        "-",
        " ",
        "+1",
        "(",
        "25",
        "256",
        "0",
        "1.2.3",
        "4111111111111111",
        "555 0100",
        "🙂",
        "٣",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0" * 30 + "1.2.3.4",
        "9" * 30 + ".2.3.4",
    ]
    spans = [
        [span for span in doc_spans if span[0] in plain.PII_PATTERNS]
        for doc_spans in found(spark, tagger, texts)
    ]
    assert spans == [
        plain.find_pattern_spans(text, plain.PII_PATTERNS) for text in texts
    ]
    assert {span[0] for doc_spans in spans for span in doc_spans} == set(
        plain.PII_PATTERNS
    )


def test_long_repetitive_inputs_are_scanned_in_linear_time(spark, tagger):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
    ]
    spans = [
        [span for span in doc_spans if span[0] in plain.PII_PATTERNS]
        for doc_spans in found(spark, tagger, texts)
    ]
    assert spans == [[], [], [], [("email", 0, 200_003)]]


@pytest.mark.parametrize(("n_edges", "tolerance"), [(4, 1e-9), (6, 0.02)])
def test_belief_propagation_is_exact_on_chain_and_approximate_with_cycles(
    n_edges, tolerance
):
    rng = np.random.default_rng(1)
    edges = np.array([[0, 1, 2, 3, 0, 1], [1, 2, 3, 4, 3, 4]])[:, :n_edges]
    unary = rng.normal(size=(3, 5))
    potentials = np.exp(rng.normal(0, 0.5, (3, 3, n_edges)))
    marginals = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        weight = (
            np.exp(unary[labels, range(5)].sum())
            * potentials[*labels[edges], range(n_edges)].prod()
        )
        marginals[labels, range(5)] += weight
    assert propagate_beliefs(unary, edges, potentials)[0] == pytest.approx(
        marginals / marginals.sum(axis=0), abs=tolerance
    )


def test_skip_edges_propagate_name_label_to_distant_mentions(spark, tagger):
    text = f"🙂 ask Dr. Velmora about {generate_text(1, 3000)} then Velmora left Tarsina and VELMORA slept"
    assert spellings(spark, tagger, text) == [
        ("name", "Velmora"),
        ("name", "Velmora"),
        ("name", "VELMORA"),
    ]
    linear_chain_tagger = replace(
        tagger, edge_weights=tagger.edge_weights * (np.arange(8) < 6)
    )
    assert spellings(spark, linear_chain_tagger, text) == [("name", "Velmora")]


def test_partial_repeat_of_detected_phone_number_is_tagged(spark, tagger):
    text = f"try +1 (202) 555-0143 or {generate_text(2, 200)} just 555-0143 but not order 781-9920 now"
    assert spellings(spark, tagger, text) == [
        ("phone", "+1 (202) 555-0143"),
        ("identifier", "555-0143"),
    ]


@pytest.mark.parametrize("n_repeats", [50, 500, 5000])
@pytest.mark.parametrize(
    ("cue", "mention", "kind"),
    [
        ("Dr. ", "Velmora", "name"),
        ("Mrs. ", "Tarsina Velmora", "name"),
        ("SSN: ", "481-27-9054", "identifier"),
        ("+1 (202) ", "555-0143", "identifier"),
    ],
)
def test_repeated_mentions_are_tagged_only_when_one_has_a_context_cue(
    spark, tagger, cue, mention, kind, n_repeats
):
    repeated_text = f"{mention} today" + f" and then {mention} came up" * n_repeats
    assert (
        spellings(spark, tagger, f"ask {cue}{repeated_text}")[1:]
        == [(kind, mention)] * n_repeats
    )
    assert spellings(spark, tagger, f"ask {repeated_text}") == []


def test_cue_on_full_name_propagates_to_earlier_surname_mentions(spark, tagger):
    text = (
        "so "
        + "then Velmora left and " * 500
        + "we came to ask Dr. Tarsina Velmora about it"
    )
    names = ["Velmora"] * 500 + ["Tarsina Velmora"]
    assert spellings(spark, tagger, text) == [("name", name) for name in names]


def test_belief_propagation_reaches_end_of_long_chain():
    unary = np.zeros((2, 200))
    edges = np.stack([np.arange(199), np.arange(1, 200)])
    unary[1, 0] = 5
    assert (
        propagate_beliefs(unary, edges, np.dstack([np.exp(12 * np.eye(2))] * 199))[0][
            1
        ].min()
        > 0.99
    )


def test_evidence_does_not_leak_across_documents(spark, tagger):
    docs = documents(
        spark,
        ["we met Mr. Velmora today", "we met Velmora today", "ask Mr.", "Velmora left"],
    )
    rows = find_pii(docs.coalesce(1).sortWithinPartitions("doc_id"), tagger).collect()
    assert [len(row.spans) for row in rows] == [1, 0, 0, 0]


def test_held_out_precision_and_recall(corpus, tagger):
    examples_df = generate_synthetic_examples(corpus, 400, seed=1).withColumnRenamed(
        "spans", "gold"
    )
    n_correct = n_gold = n_predicted = 0
    for row in find_pii(examples_df, tagger).collect():
        pattern_spans = [span for span in row.spans if span.kind in plain.PII_PATTERNS]
        gold = {
            span
            for span in row.gold
            if not any(p.start <= span.start < p.end for p in pattern_spans)
        }
        predicted = set(row.spans) - set(pattern_spans)
        n_correct = n_correct + len(gold & predicted)
        n_gold = n_gold + len(gold)
        n_predicted = n_predicted + len(predicted)
    assert n_correct / n_gold > 0.9 and n_correct / n_predicted > 0.9


def test_false_positive_rate_is_low_on_clean_documents(corpus, tagger):
    rows = find_pii(corpus, tagger).collect()
    clean_rows = [
        row
        for row in rows
        if not any(span.kind in plain.PII_PATTERNS for span in row.spans)
    ]
    assert sum(bool(row.spans) for row in clean_rows) <= 0.005 * len(clean_rows)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark).withColumnRenamed("source", "spans")
    rows = find_pii(
        docs, train_pii_tagger(generate_synthetic_examples(docs, 300))
    ).collect()
    assert [row.spans for row in rows] == [[]] * docs.count()
    assert_extra_columns_preserved(rows)
    empty_df = make_empty_documents(spark)
    assert (
        find_pii(
            empty_df, train_pii_tagger(generate_synthetic_examples(empty_df, 20))
        ).collect()
        == []
    )
    untrained_tagger = train_pii_tagger(
        generate_synthetic_examples(empty_df, 20).limit(0)
    )
    assert found(spark, untrained_tagger, ["Mr. Velmora a@b.c", None]) == [
        [("email", 12, 17)],
        [],
    ]

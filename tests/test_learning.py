"""Tests for the trained models, including evaluation on held-out videos."""

from bisect import bisect
from collections import Counter, defaultdict
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from talkgauge import schemas
from talkgauge.functions.mentions import BIO_TAGS
from talkgauge.functions.results import LABELS
from talkgauge.functions import text as T
from talkgauge.models import entities, sentences, stages, topics, vectors
from talkgauge.models.annotators import load_or_build_annotator
from talkgauge.models.sentiment import fit_sentiment_annotator
from talkgauge.operators.enrichment import extract_typed_mentions
from talkgauge.operators.evaluation import is_held_out
from talkgauge.plans import annotation, learning, streams, streams_sql
from talkgauge.plans.inputs import gazetteer_annotator, read_chunks
from talkgauge.sources.tables import read_table
from tests import plain
from tests.support import assert_same_rows, run_sql, table

TOPIC_VOCABULARIES = (
    "pasta sauce basil oven dough garlic".split(),
    "goal match coach league pitch striker".split(),
    "orbit comet planet rocket lunar nebula".split(),
)


@pytest.fixture
def subject_texts(spark):
    rng = Random(1)
    rows = [
        (doc_id, " ".join(rng.choices(TOPIC_VOCABULARIES[doc_id % 3], k=40)))
        for doc_id in range(90)
    ]
    rows += [
        (100, None),
        (101, "?!"),
        *((doc_id, "lonely") for doc_id in range(102, 107)),
    ]
    return table(spark, schemas.DOCUMENTS, rows)


def test_sentiment_classifier_meets_accuracy_threshold(spark, large_dir):
    rows = learning.train_sentiment_classifier(spark, large_dir).collect()
    assert {row.doc_id % 5 for row in rows} == {0}
    assert np.mean([row.predicted == row.label for row in rows]) >= 0.8


def test_held_out_labels_do_not_leak_into_predictions(spark, medium_dir, tmp_path):
    replaced_labels = F.transform(
        "result", lambda label: F.when(label.isin(*LABELS), LABELS[0]).otherwise(label)
    )
    original_df = read_table(spark, medium_dir, "sentiment_index")
    relabelled_df = original_df.withColumn(
        "result", F.when(is_held_out(), replaced_labels).otherwise(F.col("result"))
    )
    relabelled_df.write.parquet(f"{tmp_path}/sentiment_index.parquet")

    def train_and_predict(data_dir):
        return (
            learning.train_sentiment_classifier(spark, data_dir)
            .drop("label")
            .distinct()
        )

    assert_same_rows(train_and_predict(str(tmp_path)), train_and_predict(medium_dir))


def test_class_imbalance_does_not_bias_common_words(spark):
    counts = {
        ("super", "positive"): 400,
        ("awful", "negative"): 30,
        ("plain", "neutral"): 30,
    }
    rows = [
        (i, f"the {word} n{i}", label)
        for (word, label), n in counts.items()
        for i in range(n)
    ]
    model = fit_sentiment_annotator(
        table(spark, "doc_id BIGINT, text STRING, label STRING", rows)
    )
    expected = [
        ("the SUPER", "positive"),
        ("the the awful", "negative"),
        ("the unseen", "neutral"),
    ]
    texts_df = table(spark, "text STRING", [(text,) for text, _ in expected])
    assert_same_rows(
        model.transform(texts_df).select("text", "sentiment.label"), expected
    )


def test_learned_sentiment_stream_agrees_with_lexicon_stream(spark, medium_dir):
    lexicon_rows = (
        run_sql(medium_dir, streams_sql.STREAM_SENTIMENT)
        .sort_by("log_offset")
        .to_pylist()
    )
    learned_rows = sorted(streams.stream_learned_sentiment(spark, medium_dir).collect())
    pairs = list(zip(learned_rows, lexicon_rows, strict=True))
    assert all(
        a.text == b["text"] and (a.predicted in LABELS) == bool(b["result"])
        for a, b in pairs
    )
    assert np.mean([[a.predicted] == b["result"] for a, b in pairs]) >= 0.7


def test_entity_tagger_meets_f1_threshold(spark, medium_dir):
    rows = learning.train_entity_tagger(spark, medium_dir).collect()
    pairs = [(row.gold_tag[2:], row.predicted_tag[2:]) for row in rows]
    true_positives = sum(gold == predicted != "" for gold, predicted in pairs)
    assert (
        2
        * true_positives
        / sum(bool(gold) + bool(predicted) for gold, predicted in pairs)
        >= 0.85
    )


def test_entity_tagger_returns_every_valid_held_out_token(spark, odd_dir):
    expected = [
        (
            chunk.chunk_id,
            token_no,
            chunk.text[t.begin_at : t.end_at + 1],
            t.tag if t.tag in BIO_TAGS else "O",
        )
        for chunk in read_table(spark, odd_dir, "annotated_chunks").collect()
        for token_no, t in enumerate(chunk.tokens or [])
        if chunk.doc_id % 5 == 0 and t and t.begin_at is not None
        if 0 <= t.begin_at <= t.end_at < len(chunk.text)
    ]
    rows = learning.train_entity_tagger(spark, odd_dir).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert {row.predicted_tag for row in rows} <= set(BIO_TAGS)


def test_trained_annotator_extracts_unseen_entities_from_raw_text(spark, medium_dir):
    annotator = entities.fit_entity_annotator(
        read_table(spark, medium_dir, "annotated_chunks")
    )
    texts_df = table(
        spark, "text STRING", [("so Zzzovik Qqqovik paid 731 dollars",), (None,)]
    )
    mentions_df = extract_typed_mentions(texts_df, annotator).select(
        "entity_type", "tag"
    )
    assert_same_rows(
        mentions_df, [("PERSON", "Zzzovik Qqqovik"), ("MONEY", "731 dollars")]
    )


def test_sentence_detector_meets_accuracy_threshold(spark, medium_dir):
    rows = learning.train_sentence_detector(spark, medium_dir).collect()
    assert np.mean([row.predicted == row.ends_sentence for row in rows]) >= 0.97


def test_trained_sentence_detector_outperforms_rule_based_splitter(
    spark, medium_dir, tmp_path
):
    candidates_df = sentences.extract_boundary_candidates(
        read_table(spark, medium_dir, "annotated_chunks")
    )
    sentence_stages = [
        stages.SentenceStage(outputCol="by_rule"),
        sentences.fit_sentence_stage(candidates_df),
    ]
    model = load_or_build_annotator(
        spark,
        f"{tmp_path}/m",
        lambda: PipelineModel([stages.DocumentStage(), *sentence_stages]),
    )
    texts_df = table(
        spark,
        "id INT, text STRING",
        enumerate(["It is approx. ten... or so. Why? So", "", None]),
    )
    text_row, empty_row, null_row = sorted(model.transform(texts_df).collect())
    assert text_row.sentences == [
        (0, 26, "It is approx. ten... or so."),
        (28, 31, "Why?"),
        (33, 34, "So"),
    ]
    assert (len(text_row.by_rule), empty_row.sentences, null_row.sentences) == (
        5,
        [],
        None,
    )


def test_sentence_detector_classifies_every_held_out_boundary_candidate(spark, odd_dir):
    expected = [
        (chunk.chunk_id, token_no, token.sentence_no != next_token.sentence_no)
        for chunk in read_table(spark, odd_dir, "annotated_chunks").collect()
        for token_no, (token, next_token) in enumerate(pairwise(chunk.tokens or []))
        if chunk.doc_id % 5 == 0
        and token
        and None not in (token.begin_at, token.sentence_no, next_token.sentence_no)
        if token.begin_at == token.end_at and chunk.text[token.begin_at] in ".!?"
    ]
    rows = learning.train_sentence_detector(spark, odd_dir).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert expected and None not in {row.predicted for row in rows}


def test_word_vector_nearest_neighbours_share_a_topic(subject_texts):
    rows = vectors.learn_word_vectors(subject_texts).collect()
    term_counts = Counter(
        term for row in subject_texts.collect() for term in plain.terms(row.text)
    )
    assert {row.term: row.n for row in rows} == term_counts
    embeddings = {row.term: np.array(row.embedding) for row in rows}
    assert [np.linalg.norm(v) for v in embeddings.values()] == pytest.approx(
        [1] * len(rows), abs=1e-5
    )
    for vocabulary in TOPIC_VOCABULARIES:
        for word in vocabulary:
            nearest = max(
                embeddings.keys() - {word},
                key=lambda other: embeddings[other] @ embeddings[word],
            )
            assert nearest in vocabulary


def test_adjacent_words_are_more_similar_than_random_pairs(spark, large_dir):
    rows = learning.train_word_vectors(spark, large_dir).collect()
    tokenized_docs = [
        plain.terms(row.text)
        for row in read_table(spark, large_dir, "transcripts").collect()
    ]
    term_counts = Counter(term for doc in tokenized_docs for term in doc)
    assert {row.term: row.n for row in rows} == {
        term: n for term, n in term_counts.items() if n >= 5
    }
    matrix = np.array([row.embedding for row in rows])
    matrix -= matrix.mean(axis=0)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    embeddings = {
        row.term: embedding for row, embedding in zip(rows, matrix, strict=True)
    }
    adjacent_pairs = {
        frozenset(pair)
        for doc in tokenized_docs
        for pair in pairwise(doc)
        if pair[0] != pair[1]
    }
    mean_similarity = np.mean(
        [
            embeddings[a] @ embeddings[b]
            for a, b in adjacent_pairs
            if a in embeddings and b in embeddings
        ]
    )
    assert mean_similarity - np.square(matrix.mean(axis=0)).sum() >= 0.1


def squared_distances(points: np.ndarray, assignments: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [
            points[assignments == cluster_no].mean(axis=0)
            for cluster_no in np.unique(assignments)
        ]
    )
    return np.square(points[:, None] - centroids).sum(axis=2)


def converged_k_means_cost(points: np.ndarray, seed: int) -> float:
    initial_centroids = np.random.default_rng(seed).choice(points, 12, replace=False)
    distances = np.square(points[:, None] - initial_centroids).sum(axis=2)
    for _ in range(100):
        distances = squared_distances(points, distances.argmin(axis=1))
    return distances.min(axis=1).sum()


def test_video_clusters_converge_with_cost_close_to_reference_k_means(
    spark, medium_dir
):
    embeddings = dict(read_table(spark, medium_dir, "word_vectors").collect())
    embeddings_by_doc = {
        row.doc_id: [
            embeddings[term] for term in plain.terms(row.text) if term in embeddings
        ]
        for row in read_table(spark, medium_dir, "transcripts").collect()
    }
    rows = learning.cluster_videos(spark, medium_dir).collect()
    assert {row.doc_id: row.n_known for row in rows} == {
        doc_id: len(v) for doc_id, v in embeddings_by_doc.items() if v
    }
    points = np.array([np.mean(embeddings_by_doc[row.doc_id], axis=0) for row in rows])
    cluster_nos, assignments = np.unique(
        [row.cluster_no for row in rows], return_inverse=True
    )
    distances = squared_distances(points, assignments)
    assert set(cluster_nos) <= set(range(12))
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.95
    best_cost = min(converged_k_means_cost(points, seed) for seed in range(10))
    assert distances[np.arange(len(rows)), assignments].sum() <= 1.6 * best_cost


@pytest.mark.parametrize(
    "texts", [["good"], ["good", "GOOD good", "bad", "meh ada"] * 10]
)
def test_clustering_handles_fewer_distinct_videos_than_clusters(spark, odd_dir, texts):
    transcripts_df = table(
        spark, schemas.DOCUMENTS, enumerate([*texts, "unknown", None])
    )
    rows = vectors.cluster_videos(
        transcripts_df, read_table(spark, odd_dir, "word_vectors")
    ).collect()
    groups = {
        (frozenset(plain.terms(texts[row.doc_id])), row.cluster_no) for row in rows
    }
    assert len(rows) == len(texts)
    assert (
        len(groups)
        == len({terms for terms, _ in groups})
        == len({cluster_no for _, cluster_no in groups})
    )


def test_topic_model_separates_disjoint_vocabularies(subject_texts):
    topics_by_doc = defaultdict(list)
    for row in topics.fit_topic_distributions(
        subject_texts, n_topics=6, n_words=3, max_share=0.5
    ).collect():
        topics_by_doc[row.doc_id].append(row)
    assert 100 not in topics_by_doc and 101 not in topics_by_doc
    for doc_id in range(90):
        assert sum(row.share for row in topics_by_doc[doc_id]) == pytest.approx(1)
        assert set(
            max(topics_by_doc[doc_id], key=lambda row: row.share).leading_words
        ) <= set(TOPIC_VOCABULARIES[doc_id % 3])


def test_topic_model_keeps_all_eligible_terms_and_gives_null_shares_to_videos_without_any(
    spark,
):
    words = ["".join(letters) for letters in product("abcdefghi", repeat=4)]
    rows = [(doc_id, " ".join(words[doc_id % 10 :: 10])) for doc_id in range(30)] + [
        (30, "unheard elsewhere")
    ]
    topics_df = topics.fit_topic_distributions(
        table(spark, schemas.DOCUMENTS, rows), 2, len(words), steps=1
    )
    assert set(topics_df.first().leading_words) == set(words) and len(words) > 6000
    share_totals = dict(topics_df.groupBy("doc_id").sum("share").collect())
    assert share_totals == {**dict.fromkeys(range(30), pytest.approx(1)), 30: None}


def test_production_settings_yield_distinct_topics_and_concentrated_distributions(
    spark, medium_dir
):
    topics_by_doc = defaultdict(list)
    for row in (
        learning.discover_topics(spark, medium_dir)
        .filter("share IS NOT NULL")
        .collect()
    ):
        topics_by_doc[row.doc_id].append(row)
    assert all(
        sum(row.share for row in rows) == pytest.approx(1)
        for rows in topics_by_doc.values()
    )
    assert (
        len(
            {
                tuple(row.leading_words)
                for rows in topics_by_doc.values()
                for row in rows
            }
        )
        == 12
    )
    assert (
        np.mean([max(row.share for row in rows) for rows in topics_by_doc.values()])
        > 0.5
    )


def test_clustering_iterates_until_nearly_all_videos_are_assigned_to_nearest_centroid(
    spark,
):
    points = np.random.default_rng(0).normal(size=(600, 8)).astype(np.float32)
    embeddings_df = table(
        spark,
        schemas.WORD_VECTORS,
        [(str(i), point.tolist()) for i, point in enumerate(points)],
    )
    texts_df = table(
        spark, schemas.DOCUMENTS, [(i, str(i)) for i in range(len(points))]
    )
    rows = sorted(
        vectors.cluster_videos(
            texts_df, embeddings_df, iterations=2, starts=1
        ).collect()
    )
    assignments = np.array([row.cluster_no for row in rows])
    assert (
        np.mean(squared_distances(points, assignments).argmin(axis=1) == assignments)
        >= 0.95
    )


def test_saved_annotator_with_trained_detector_extracts_sentences_and_mentions(
    spark, large_dir
):
    rows = annotation.annotate_sentences_and_mentions(spark, large_dir).collect()
    chunks_df = read_chunks(spark, large_dir).withColumn(
        "by_rule", T.sentences(F.col("text"))
    )
    annotated_df = gazetteer_annotator(spark, large_dir).transform(chunks_df)
    expected = {
        row[:2]: row
        for row in annotated_df.select(*chunks_df.columns, "mentions").collect()
    }
    assert len(rows) == len(expected)

    def get_end_offsets(sentence_texts: list[str]) -> list[int]:
        return np.cumsum([len(sentence) + 1 for sentence in sentence_texts]).tolist()

    n_candidates = n_mismatches = 0
    for row in rows:
        chunk = expected[row[:2]]
        assert " ".join(row.sentences) == chunk.text and all(
            s[-1] in ".!?" for s in row.sentences[:-1]
        )
        assert row.tags == [mention.text for mention in chunk.mentions]
        assert row.tag_sentence_nos == [
            bisect(get_end_offsets(row.sentences), m.begin_at) for m in chunk.mentions
        ]
        n_candidates += sum(word[-1] in ".!?" for word in chunk.text.split(" ")[:-1])
        n_mismatches += len(
            set(get_end_offsets(row.sentences)) ^ set(get_end_offsets(chunk.by_rule))
        )
    assert n_mismatches <= 0.04 * n_candidates


@pytest.mark.parametrize(
    "query",
    [
        annotation.annotate_sentences_and_mentions,
        learning.train_sentiment_classifier,
        learning.train_entity_tagger,
        learning.train_sentence_detector,
        learning.train_word_vectors,
        learning.cluster_videos,
        learning.discover_topics,
    ],
)
def test_empty_training_data_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0

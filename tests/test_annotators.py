"""Tests for annotators as Spark ML models: composition, persistence and large dictionaries."""

import pytest
from pyspark.ml import Pipeline, PipelineModel

from talkgauge.jobs.analysis import analyze_texts
from talkgauge.models import annotators, stages
from talkgauge.operators import enrichment
from talkgauge.operators.dictionary import TermDictionary, with_embedding
from talkgauge.plans import annotation_sql
from talkgauge.plans.inputs import read_chunks
from talkgauge.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan, table


def test_large_lexicon_falls_back_to_join(spark, odd_dir):
    lexicon = TermDictionary(
        read_table(spark, odd_dir, "sentiment_lexicon"), max_inline_terms=2
    )
    annotator = annotators.sentiment_annotator(lexicon)
    assert not lexicon.is_inline
    scores_df = annotator.transform(read_chunks(spark, odd_dir)).select(
        "doc_id", "chunk_no", "sentiment.*"
    )
    assert_matches_sql(scores_df, odd_dir, annotation_sql.SCORE_CHUNK_SENTIMENT)


def test_large_gazetteer_falls_back_to_join_after_reload(spark, odd_dir, tmp_path):
    gazetteer = TermDictionary(
        read_table(spark, odd_dir, "entity_gazetteer"), max_inline_terms=2
    )
    annotators.entity_annotator(gazetteer).save(f"{tmp_path}/model")
    loaded_model = PipelineModel.load(f"{tmp_path}/model")
    mentions_df = enrichment.extract_typed_mentions(
        read_chunks(spark, odd_dir), loaded_model
    ).drop("text")
    assert "Join" in get_physical_plan(mentions_df)
    assert_matches_sql(mentions_df, odd_dir, annotation_sql.EXTRACT_MENTIONS)


def test_vectors_above_broadcast_threshold_use_shuffle_join(spark, odd_dir):
    terms_df = table(
        spark, "term STRING", [("good",), ("good",), ("unknown",), (None,)]
    )
    vectors_df = read_table(spark, odd_dir, "word_vectors")
    broadcast_df = with_embedding(terms_df, vectors_df)
    shuffled_df = with_embedding(terms_df, vectors_df, max_broadcast_bytes=100)
    assert "Broadcast" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffled_df)
    assert_same_rows(shuffled_df, broadcast_df)


def test_saved_annotator_preserves_rules_and_is_not_rebuilt(spark, tmp_path):
    rules = [(r"\p{Lu}{2,}", "ORG"), (r"\p{L}+", "WORD")]
    annotators.load_or_build_annotator(
        spark, f"{tmp_path}/m", lambda: annotators.entity_annotator(None, rules)
    )
    loaded_model = annotators.load_or_build_annotator(
        spark, f"{tmp_path}/m", lambda: pytest.fail("built again")
    )
    mentions_df = enrichment.extract_typed_mentions(
        table(spark, "text STRING", [("the old UN 7",)]), loaded_model
    )
    assert_same_rows(
        mentions_df.select("entity_type", "tag"), [("WORD", "the old"), ("ORG", "UN")]
    )


def test_pipeline_stages_support_custom_columns(spark):
    lexicon = TermDictionary.of(spark, {"fine": 1, "so-so": 0}, "weight INT")
    pipeline_stages = [
        stages.DocumentStage(inputCols=["remark"]),
        stages.TermStage(),
        stages.LexiconClassifier(lexicon, outputCol="verdict"),
    ]
    remarks_df = table(spark, "remark STRING", [("Fine, FINE, so-so",), ("?",)])
    predictions_df = (
        Pipeline(stages=pipeline_stages)
        .fit(remarks_df)
        .transform(remarks_df)
        .select("verdict.*")
    )
    assert_same_rows(predictions_df, [(3, 2, "positive"), (0, 0, "neutral")])


def test_analyze_texts_supports_custom_key_and_text_columns(spark):
    rows = [("a", "UN good UN, EU" + " filler" * 11 + " bad"), ("b", None), ("c", " ")]
    texts_df = table(spark, "key STRING, body STRING", rows)
    report_df = analyze_texts(
        texts_df, {"good": 1, "bad": -1}, [("[A-Z]+", "ORG")], "key", "body"
    )
    expected = [
        ("a", 1, 0, 1, 3, "UN"),
        ("b", 0, 0, 0, 0, None),
        ("c", 0, 0, 0, 0, None),
    ]
    assert_same_rows(report_df, expected)

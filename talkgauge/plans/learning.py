"""Queries that train models and evaluate annotators on stored and annotated data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkgauge.models import entities, sentences, sentiment, topics, vectors
from talkgauge.models.annotators import load_or_build_annotator
from talkgauge.operators import evaluation
from talkgauge.operators.evaluation import is_held_out
from talkgauge.plans.inputs import gazetteer_annotator, lexicon_annotator, read_texts
from talkgauge.sources.tables import read_table
from talkgauge.sources.workspace import new_work_folder_path, materialize


def _read_sentiment_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.sentiment_examples(read_table(spark, data_dir, "sentiment_index"))


def _read_annotated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "annotated_chunks", spread_by="chunk_id")


def learn_sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a positive-versus-negative log-odds weight for each term from the stored labels."""
    return sentiment.build_log_odds_lexicon(_read_sentiment_examples(spark, data_dir))


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a three-class classifier on the stored labels, and classify the chunks of held-out videos."""
    examples_df = _read_sentiment_examples(spark, data_dir)
    model = load_or_build_annotator(
        spark,
        new_work_folder_path(spark, "sentiment-model"),
        lambda: sentiment.fit_sentiment_annotator(examples_df.filter(~is_held_out())),
    )
    predicted = F.col("sentiment.label").alias("predicted")
    return model.transform(examples_df.filter(is_held_out())).select(
        *examples_df.columns, predicted
    )


def evaluate_sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the lexicon's labels against the stored model's labels."""
    confusion_df = evaluation.confusion_matrix(
        _read_sentiment_examples(spark, data_dir), lexicon_annotator(spark, data_dir)
    )
    return confusion_df.withColumnsRenamed(
        {"label": "stored_label", "predicted": "lexicon_label"}
    )


def train_entity_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an entity tagger on annotated chunks, and tag the tokens of held-out videos."""
    chunks_df = _read_annotated_chunks(spark, data_dir)
    model = load_or_build_annotator(
        spark,
        new_work_folder_path(spark, "entity-model"),
        lambda: entities.fit_entity_annotator(chunks_df.filter(~is_held_out())),
    )
    return entities.predict_token_tags(chunks_df.filter(is_held_out()), model)


def evaluate_entity_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gazetteer's precision and recall on the annotated mentions, per entity type."""
    return evaluation.evaluate_mentions(
        _read_annotated_chunks(spark, data_dir), gazetteer_annotator(spark, data_dir)
    )


def train_sentence_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentence boundary detector, and classify the candidate punctuation of held-out videos."""
    candidates_df = sentences.extract_boundary_candidates(
        read_table(spark, data_dir, "annotated_chunks")
    )
    detector = sentences.fit_sentence_stage(candidates_df.filter(~is_held_out()))
    predictions_df = sentences.predict_sentence_boundaries(
        candidates_df.filter(is_held_out()), detector
    )
    return predictions_df.select("chunk_id", "token_no", "ends_sentence", "predicted")


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word vectors on the transcripts, and save them as a table."""
    return materialize(
        vectors.learn_word_vectors(read_texts(spark, data_dir)), "word-vectors"
    )


def cluster_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the transcribed videos into twelve clusters by content similarity."""
    word_vectors_df = read_table(spark, data_dir, "word_vectors")
    return vectors.cluster_videos(read_texts(spark, data_dir), word_vectors_df)


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's distribution over twelve learned topics, with each topic's top terms."""
    return topics.fit_topic_distributions(read_texts(spark, data_dir))

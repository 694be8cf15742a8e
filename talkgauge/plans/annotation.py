"""Sentiment analysis and entity extraction queries for transcripts and other long texts."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from talkgauge.jobs import analysis
from talkgauge.models import annotators, sentences
from talkgauge.models.mean_vectors import MeanVectorModel
from talkgauge.operators import enrichment, evaluation, panels, tags
from talkgauge.operators.chunking import split_into_chunks
from talkgauge.operators.frames import VIDEO_KEYS
from talkgauge.plans.inputs import (
    gazetteer_annotator,
    lexicon_annotator,
    read_chunks,
    read_texts,
    read_transcripts,
    reloaded_gazetteer_annotator,
)
from talkgauge.sources.tables import read_table
from talkgauge.sources.workspace import new_work_folder_path

# Example of a custom lexicon and tag rules for multilingual text.
DOCUMENT_LEXICON = {
    **dict.fromkeys(("and", "with", "best", "et", "und", "y"), 1),
    **dict.fromkeys(("to", "no", "stupid", "idiot", "des", "nicht"), -1),
}
DOCUMENT_TAG_RULES = ((r"\p{Lu}\p{Ll}{2,}", "ORG"), ("[0-9]+", "CARDINAL"))


def _read_timestamped_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    transcripts_df = read_transcripts(spark, data_dir)
    return split_into_chunks(transcripts_df.withColumnRenamed("transcribed_at", "ts"))


def score_chunk_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and fit the sentiment pipeline, and return each chunk's lexicon score and label."""
    chunks_df = read_chunks(spark, data_dir)
    model = annotators.build_sentiment_pipeline(
        read_table(spark, data_dir, "sentiment_lexicon")
    ).fit(chunks_df)
    return model.transform(chunks_df).select("doc_id", "chunk_no", "sentiment.*")


def sentiment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sentiment table rows for the transcripts."""
    annotator = lexicon_annotator(spark, data_dir)
    return enrichment.sentiment_rows(
        _read_timestamped_chunks(spark, data_dir), annotator
    )


def transcript_sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transcript's positive, neutral and negative shares directly from its text."""
    return panels.sentiment_distribution(sentiment_rows(spark, data_dir), VIDEO_KEYS)


def label_with_supplied_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each chunk using the custom model hook, reporting failures per row."""
    model = MeanVectorModel(read_table(spark, data_dir, "word_vectors"))
    return analysis.label_chunks(
        read_texts(spark, data_dir), model, new_work_folder_path(spark, "labels")
    )


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a BIO (begin, inside, outside) tag to each token."""
    annotator = gazetteer_annotator(spark, data_dir)
    return enrichment.assign_bio_tags(read_chunks(spark, data_dir), annotator).drop(
        "text"
    )


def merge_entity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the BIO tags of annotated chunks into mentions, preserving original offsets and text."""
    return evaluation.gold_mentions(read_table(spark, data_dir, "annotated_chunks"))


def extract_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed mentions and their offsets from each chunk using a saved annotator."""
    annotator = reloaded_gazetteer_annotator(spark, data_dir)
    return enrichment.extract_typed_mentions(
        read_chunks(spark, data_dir), annotator
    ).drop("text")


def entity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the entity table rows for the transcripts: one per mention, including duplicates."""
    annotator = gazetteer_annotator(spark, data_dir)
    return enrichment.entity_rows(_read_timestamped_chunks(spark, data_dir), annotator)


def top_tags_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tags per entity type, so that numbers and dates do not crowd out names."""
    annotator = gazetteer_annotator(spark, data_dir)
    return tags.top_tags_by_type(
        enrichment.extract_typed_mentions(read_chunks(spark, data_dir), annotator)
    )


def boundary_cut_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the full mentions that span a 15-word chunk boundary."""
    return enrichment.find_cross_chunk_mentions(
        read_texts(spark, data_dir), gazetteer_annotator(spark, data_dir)
    )


def analyze_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk, label, tag and summarise all transcripts, store the results and return a per-video report."""
    return analysis.analyze_corpus(
        read_transcripts(spark, data_dir),
        new_work_folder_path(spark, "analysis"),
        lexicon_annotator(spark, data_dir),
        gazetteer_annotator(spark, data_dir),
    )


def analyze_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment and tag counts for documents using a custom lexicon and tag rules."""
    documents_df = read_table(spark, data_dir, "documents", spread_by="doc_id")
    return analysis.analyze_texts(documents_df, DOCUMENT_LEXICON, DOCUMENT_TAG_RULES)


def annotate_sentences_and_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each chunk's sentences and their mentions using a saved annotator with a trained sentence detector."""

    def build_annotator() -> PipelineModel:
        candidates_df = sentences.extract_boundary_candidates(
            read_table(spark, data_dir, "annotated_chunks")
        )
        gazetteer_df = read_table(spark, data_dir, "entity_gazetteer")
        return annotators.entity_annotator(
            gazetteer_df, sentence_stage=sentences.fit_sentence_stage(candidates_df)
        )

    annotator = annotators.load_or_build_annotator(
        spark, new_work_folder_path(spark, "sentence-annotator"), build_annotator
    )
    return enrichment.extract_sentences_and_mentions(
        read_chunks(spark, data_dir), annotator
    )

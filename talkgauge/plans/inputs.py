"""Input readers and annotator factories shared by the named queries."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from talkgauge.models import annotators
from talkgauge.operators.chunking import split_into_chunks
from talkgauge.sources.tables import read_table
from talkgauge.sources.workspace import new_work_folder_path


def read_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all transcripts, repartitioned to parallelize downstream text processing."""
    return read_table(spark, data_dir, "transcripts", spread_by="doc_id")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` and ``text`` of all transcripts."""
    return read_transcripts(spark, data_dir).select("doc_id", "text")


def read_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all transcripts and split them into ``doc_id``, ``chunk_no``, ``text`` rows."""
    return split_into_chunks(read_texts(spark, data_dir))


def lexicon_annotator(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Build the sentiment annotator from the lexicon in ``data_dir``."""
    return annotators.sentiment_annotator(
        read_table(spark, data_dir, "sentiment_lexicon")
    )


def gazetteer_annotator(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Build the entity annotator from the gazetteer in ``data_dir``."""
    return annotators.entity_annotator(read_table(spark, data_dir, "entity_gazetteer"))


def reloaded_gazetteer_annotator(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Build the entity annotator, save it with its gazetteer, and reload it."""
    model_dir = new_work_folder_path(spark, "entity-annotator")
    return annotators.load_or_build_annotator(
        spark, model_dir, lambda: gazetteer_annotator(spark, data_dir)
    )

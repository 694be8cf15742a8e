"""Queries that split transcripts into words, chunks, sentences and tokens."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkgauge.functions import text as T
from talkgauge.operators import chunking
from talkgauge.plans.inputs import read_chunks, read_texts
from talkgauge.sources.tables import read_table


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each transcript into one row per word, with its position."""
    return chunking.explode_text(
        read_texts(spark, data_dir), T.words(F.col("text")), "word_no", "word"
    )


def chunk_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an array of 15-word chunks per transcript. Null or blank text yields an empty array."""
    chunks = T.chunks(F.coalesce("text", F.lit(""))).alias("chunks")
    return read_texts(spark, data_dir).select("doc_id", chunks)


def chunk_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each transcript into numbered 15-word chunks, the unit for all positions and timelines."""
    return read_chunks(spark, data_dir).withColumn(
        "n_words", T.count_spaces(F.col("text")) + 1
    )


def assemble_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each chunk to a single document span, the input format for annotators."""
    document = T.document_span(F.col("text")).alias("document")
    chunks = read_chunks(spark, data_dir).select("doc_id", "chunk_no", document)
    return chunks.select("doc_id", "chunk_no", "document.*")


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each chunk into sentences with offsets. Known abbreviations do not end a sentence."""
    return chunking.split_into_sentences(read_chunks(spark, data_dir))


def tokenize_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each chunk into word and punctuation tokens with offsets."""
    return chunking.split_into_tokens(read_chunks(spark, data_dir))


def embed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the word vector for each token in each chunk, ignoring case."""
    word_vectors = read_table(spark, data_dir, "word_vectors")
    return chunking.embedded_tokens(read_chunks(spark, data_dir), word_vectors)

"""Split texts into chunk, sentence and token rows without a shuffle.

Each operator takes a DataFrame with a ``text`` column and passes its other columns through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.functions import text as T
from talkgauge.operators.dictionary import with_embedding


def explode_text(
    df: DataFrame, segments: Column, index_col: str, output_col: str
) -> DataFrame:
    """Drop ``text`` and explode ``segments`` into one row per element, with its zero-based index."""
    passthrough_cols = [column for column in df.columns if column != "text"]
    return df.select(
        *passthrough_cols, F.posexplode(segments).alias(index_col, output_col)
    )


def split_into_chunks(texts: DataFrame, max_words: int = T.CHUNK_WORDS) -> DataFrame:
    """Return one row per chunk, with ``chunk_no`` and ``text``. Null and blank texts produce no rows."""
    return explode_text(texts, T.chunks(F.col("text"), max_words), "chunk_no", "text")


def _explode_spans(chunks: DataFrame, spans: Column, unit: str) -> DataFrame:
    exploded = explode_text(chunks, spans, f"{unit}_no", "span")
    return exploded.select(*exploded.columns[:-1], "span.*").withColumnRenamed(
        "text", unit
    )


def split_into_sentences(chunks: DataFrame) -> DataFrame:
    """Return one row per sentence, with ``sentence_no``, ``begin_at``, ``end_at`` and ``sentence``."""
    return _explode_spans(chunks, T.sentence_spans(F.col("text")), "sentence")


def split_into_tokens(chunks: DataFrame) -> DataFrame:
    """Return one row per token, with ``token_no``, ``begin_at``, ``end_at`` and ``token``."""
    return _explode_spans(chunks, T.token_spans(F.col("text")), "token")


def embedded_tokens(chunks: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Return one row per token, with ``token_no``, ``token`` and the ``embedding`` of its lowercase form."""
    tokens = explode_text(chunks, T.tokens(F.col("text")), "token_no", "token")
    return with_embedding(
        tokens.withColumn("term", F.lower("token")), word_vectors
    ).drop("term")

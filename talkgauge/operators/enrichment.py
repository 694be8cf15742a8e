"""Apply annotators to DataFrames with a ``text`` column and convert the annotations into result rows."""

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.functions import text as T
from talkgauge.functions.arrays import bind_once
from talkgauge.functions.mentions import (
    full_tags,
    mention_surface_forms,
    token_span_text,
    bio_tags_to_spans,
)
from talkgauge.operators.frames import explode_with_index


def sentiment_result() -> Column:
    """Return an annotated row's sentiment label as the array ``result``, empty if the text has no words."""
    label = F.when(T.has_words(F.col("text")), F.col("sentiment.label"))
    return F.array_compact(F.array(label)).alias("result")


def sentiment_rows(texts: DataFrame, annotator: Transformer) -> DataFrame:
    """Annotate chunks and add ``result`` to produce rows for the sentiment table."""
    return annotator.transform(texts).select(*texts.columns, sentiment_result())


def extract_typed_mentions(texts: DataFrame, annotator: Transformer) -> DataFrame:
    """Return one row per mention: ``mention_no``, ``entity_type``, ``begin_at``, ``end_at``, ``tag``."""
    return explode_with_index(
        annotator.transform(texts), "mentions", "mention_no", "mention"
    ).select(
        *texts.columns,
        "mention_no",
        "mention.entity_type",
        "mention.begin_at",
        "mention.end_at",
        F.col("mention.text").alias("tag"),
    )


def spellings() -> Column:
    """Return the mentions' surface forms as the array ``spellings``, avoiding the cost of computing offsets."""
    return mention_surface_forms(F.col("text"), F.col("tokens"), F.col("tags")).alias(
        "spellings"
    )


def entity_rows(texts: DataFrame, annotator: Transformer) -> DataFrame:
    """Return one entity table row per mention, with ``mention_no`` and its surface form as ``entities``."""
    annotated = annotator.transform(texts).select(*texts.columns, spellings())
    return explode_with_index(annotated, "spellings", "mention_no", "entities").drop(
        "spellings"
    )


def extract_sentences_and_mentions(
    texts: DataFrame, annotator: Transformer
) -> DataFrame:
    """Replace ``text`` with its ``sentences``, its ``tags``, and the sentence index of each tag."""

    def sentence_index(mention: Column) -> Column:
        return F.array_size(
            F.filter(
                "sentences", lambda sentence: sentence["end_at"] < mention["begin_at"]
            )
        )

    annotated = annotator.transform(texts).withColumn(
        "tag_sentence_nos", F.transform("mentions", sentence_index)
    )
    return annotated.select(
        *texts.drop("text").columns,
        F.col("sentences.text").alias("sentences"),
        F.col("mentions.text").alias("tags"),
        "tag_sentence_nos",
    )


def assign_bio_tags(texts: DataFrame, annotator: Transformer) -> DataFrame:
    """Return one row per token, with ``token_no``, ``token`` and ``bio_tag``."""
    pairs = F.arrays_zip(
        F.col("tokens").alias("token"), full_tags(F.col("tags")).alias("bio_tag")
    )
    exploded = annotator.transform(texts).select(
        *texts.columns, F.posexplode(pairs).alias("token_no", "pair")
    )
    return exploded.select(*texts.columns, "token_no", "pair.*")


def find_cross_chunk_mentions(
    transcripts: DataFrame, annotator: Transformer, max_words: int = T.CHUNK_WORDS
) -> DataFrame:
    """Return the mentions in full transcripts that cross a chunk boundary, with their first and last chunk."""
    texts = transcripts.select(
        "doc_id", T.chunks(F.col("text"), max_words).alias("chunks")
    )
    tokens_by_chunk = F.transform(
        "chunks",
        lambda chunk: T.tokens_with_leading_whitespace(F.concat(F.lit(" "), chunk)),
    )
    chunk_nos = F.transform(
        "pieces", lambda chunk_tokens, i: F.array_repeat(i, F.array_size(chunk_tokens))
    )
    token_arrays = F.struct(
        F.flatten("pieces").alias("padded"), F.flatten(chunk_nos).alias("chunk_no")
    )

    def find_crossing_spans(tokens: Column) -> Column:
        def first_chunk(span: Column) -> Column:
            return tokens.chunk_no[span["first"]].alias("first_chunk")

        def last_chunk(span: Column) -> Column:
            return tokens.chunk_no[span["last"]].alias("last_chunk")

        def to_mention(span: Column) -> Column:
            surface_form = token_span_text(tokens.padded, span).alias("tag")
            return F.struct(
                first_chunk(span),
                last_chunk(span),
                span.entity_type.alias("entity_type"),
                surface_form,
            )

        spans = F.filter(
            bio_tags_to_spans(F.col("tags")),
            lambda span: first_chunk(span) != last_chunk(span),
        )
        return F.transform(spans, to_mention)

    return (
        annotator.transform(texts.withColumn("text", F.array_join("chunks", " ")))
        .withColumn("pieces", tokens_by_chunk)
        .select("doc_id", F.inline(bind_once(token_arrays, find_crossing_spans)))
    )

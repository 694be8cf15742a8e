"""Batch analysis of a transcript corpus."""

from collections.abc import Callable, Mapping

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.functions import results as R
from talkgauge.functions.text import chunks
from talkgauge.models import annotators
from talkgauge.models.summarizers import ExtractiveSummarizer, Summarizer
from talkgauge.operators import enrichment, panels, reports
from talkgauge.operators.chunking import split_into_chunks
from talkgauge.operators.dictionary import TermDictionary
from talkgauge.operators.frames import VIDEO_KEYS
from talkgauge.sources.result_store import ResultTables, ResultStore
from talkgauge.sources.stores import AppendTable

PREDICTIONS_SCHEMA = (
    "doc_id BIGINT, chunk_no INT, label STRING, confidence DOUBLE, error_text STRING"
)


def enrich_transcripts(
    transcripts: DataFrame,
    sentiment_annotator: Transformer,
    entity_annotator: Transformer,
    summarizer: Summarizer,
) -> ResultTables:
    """Build the sentiment, entity and summary tables, using ``transcribed_at`` as ``ts``."""
    texts = transcripts.select("doc_id", F.col("transcribed_at").alias("ts"), "text")
    chunked = split_into_chunks(texts)
    return ResultTables(
        enrichment.sentiment_rows(chunked, sentiment_annotator),
        enrichment.entity_rows(chunked, entity_annotator),
        summarizer.summarize(texts),
    )


def analyze_corpus(
    transcripts: DataFrame,
    output_folder: str,
    sentiment_annotator: Transformer,
    entity_annotator: Transformer,
    summarizer: Summarizer | None = None,
) -> DataFrame:
    """Chunk, label, tag and summarise transcripts, store the results and return a per-video report.

    A rerun overwrites the stored results. The report contains each video's chunk counts by label,
    mention counts, top tag (with that tag's first and median chunk) and summary.
    """
    store = ResultStore(transcripts.sparkSession, output_folder)
    summarizer = summarizer or ExtractiveSummarizer()
    store.replace(
        enrich_transcripts(
            transcripts, sentiment_annotator, entity_annotator, summarizer
        )
    )
    stored = store.read()
    top_tags = panels.tag_positions(stored.entities, VIDEO_KEYS, k=1)
    return reports.outer_join_by_video(
        reports.sentiment_counts(stored.sentiment),
        reports.mention_counts(stored.entities),
        top_tags.select(
            "doc_id", F.col("tag").alias("top_tag"), "first_chunk", "median_chunk"
        ),
        stored.summary.select("doc_id", "summary"),
    )


def analyze_texts(
    texts: DataFrame,
    lexicon: Mapping[str, int] | annotators.Terms,
    tag_rules: annotators.TagRules,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each text's chunk counts by label, mention count and ``top_tag``.

    Scans the input once and does not persist any results.
    """
    if isinstance(lexicon, Mapping):
        lexicon = TermDictionary.of(texts.sparkSession, lexicon, "weight INT")
    annotated = texts.select(
        id_column, F.explode_outer(chunks(F.col(text_column))).alias("text")
    )
    for annotator in annotators.sentiment_annotator(
        lexicon
    ), annotators.entity_annotator(None, tag_rules):
        annotated = annotator.transform(annotated)

    # Each chunk explodes to one row per mention, or a single row if it has none.
    # Count its label on the first row only, to avoid double counting.
    mentions = F.posexplode_outer("spellings").alias("mention_no", "mention")
    label = F.when(F.col("text").isNotNull(), F.col("sentiment.label")).alias("label")
    is_first_row = F.coalesce("mention_no", F.lit(0)) == 0
    top_tag = F.min(
        F.when(
            F.col("tag").isNotNull(),
            F.struct((-F.col("n_mentions")).alias("minus_n"), "tag"),
        )
    )
    return (
        annotated.select(id_column, label, enrichment.spellings())
        .select(id_column, "label", mentions)
        .groupBy(
            id_column,
            R.null_if_too_long(F.col("mention"), R.MAX_TAG_LENGTH).alias("tag"),
        )
        .agg(
            *(
                F.count_if(is_first_row & (F.col("label") == name)).alias(f"n_{name}")
                for name in R.LABELS
            ),
            F.count("mention").alias("n_mentions"),
        )
        .groupBy(id_column)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*R.LABEL_COUNT_COLUMNS, "n_mentions")
            ),
            top_tag["tag"].alias("top_tag"),
        )
    )


def label_chunks(
    transcripts: DataFrame,
    model: Callable[[Column], Column] | Transformer,
    output_folder: str,
) -> DataFrame:
    """Run a user-supplied model on all chunks, store its predictions and return the stored rows.

    ``model`` is either a :class:`~talkgauge.models.hooks.ModelHook` that maps the text to ``label``
    and ``confidence``, or a transformer that adds the same struct as ``prediction``. Predictions are
    persisted so that downstream reports never rerun inference.
    """
    chunked = split_into_chunks(transcripts.select("doc_id", "text"))
    if isinstance(model, Transformer):
        predictions = model.transform(chunked)
    else:
        predictions = chunked.withColumn("prediction", model(F.col("text")))
    table = AppendTable(transcripts.sparkSession, output_folder, PREDICTIONS_SCHEMA)
    table.replace(predictions.select("doc_id", "chunk_no", "prediction.*"))
    return table.read()

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input schema, including any extra columns. Every stage returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkgauge.llm import queries
from talkgauge.llm.corpus import WORD, checkpoint_and_free_shuffle
from talkgauge.llm.jaccard_join import drop_near_duplicates
from talkgauge.llm.line_dedup import remove_repeated_lines
from talkgauge.llm.mixing import apply_mix
from talkgauge.llm.quality_ranker import train_quality_ranker


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality ranker on the ``labels`` table in ``sf_dir`` and drop the documents it rejects.

    The decision depends only on the full text, with null treated as empty, so duplicate rows are
    kept or dropped together. If there are no usable labels, all rows are kept.
    """
    return train_quality_ranker(
        docs, queries.read_training_labels(spark, sf_dir)
    ).accepted(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows, and drop documents left with no words.

    ``n_chars`` is recomputed from the new text. Rows with no lines removed are unchanged, even if the
    text is null or empty. Exact duplicate rows count as one document, and null ids sort last.
    """
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))
    )
    has_removed_lines = F.size("removed_lines") > 0
    columns = {name: F.col("rest")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(has_removed_lines, F.length("text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.filter(~has_removed_lines | F.col("text").rlike(WORD))
    return filtered_df.select(*(value.alias(name) for name, value in columns.items()))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (5-word shingles, Jaccard similarity >= 0.8).

    Null ids sort last, and exact duplicate rows are kept once. Texts with no words never match and are kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents, at most twice each, so that the sources reach their target weights.

    A document sampled twice yields two identical rows. Null is treated as a separate source, null
    text counts as zero words, and duplicate rows are sampled independently.
    """
    return apply_mix(docs, queries.plan_production_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 4,096-token sequences, with one row per segment and its ids.

    Null or empty text yields only the end-of-document token. Long text spans multiple sequences.
    """
    return queries.pack_production_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing after each stage."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_and_free_shuffle(stage(spark, docs, sf_dir), name)
    return docs

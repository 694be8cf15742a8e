"""Build labelled examples and evaluate annotators against them."""

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.functions.mentions import annotated_mentions
from talkgauge.functions.numbers import percent
from talkgauge.functions.results import LABELS
from talkgauge.operators.frames import CHUNK_KEYS, filter_valid_chunk_keys


def is_held_out(modulus: int = 5) -> Column:
    """Return whether a row is in the test set. Splitting by video prevents train/test leakage."""
    return F.col("doc_id") % modulus == 0


def filter_single_label_rows(sentiment: DataFrame) -> DataFrame:
    """Keep the rows with a non-null text and exactly one of the three labels, returned as ``label``."""
    label = F.when(F.array_size("result") == 1, F.get("result", 0))
    valid_rows = sentiment.filter(F.col("text").isNotNull() & label.isin(*LABELS))
    return valid_rows.select(*CHUNK_KEYS, "text", label.alias("label"))


def sentiment_examples(sentiment: DataFrame) -> DataFrame:
    """Return the single-label chunks, deduplicated across replays."""
    return filter_single_label_rows(filter_valid_chunk_keys(sentiment)).distinct()


def confusion_matrix(examples: DataFrame, annotator: Transformer) -> DataFrame:
    """Return ``n`` and ``pct`` for all nine combinations of true ``label`` and ``predicted`` label."""
    grouped = annotator.transform(examples).groupBy(
        "label", F.col("sentiment.label").alias("predicted")
    )

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    def build_cell(label: str, predicted: str) -> Column:
        has_label = F.col("label") == label
        n = count_where(has_label & (F.col("predicted") == predicted))
        label_cols = F.lit(label).alias("label"), F.lit(predicted).alias("predicted")
        return F.struct(
            *label_cols, n.alias("n"), percent(n, count_where(has_label)).alias("pct")
        )

    cells = F.array(
        *(build_cell(label, predicted) for label in LABELS for predicted in LABELS)
    )
    return grouped.count().agg(cells.alias("cells")).select(F.inline("cells"))


def gold_mentions(annotated_chunks: DataFrame) -> DataFrame:
    """Return one row per ground-truth mention tagged in the annotated chunks."""
    mentions = annotated_mentions(F.col("text"), F.col("tokens"))
    exploded = annotated_chunks.select(
        "chunk_id", F.posexplode(mentions).alias("mention_no", "found")
    )
    return exploded.select("chunk_id", "mention_no", "found.*").withColumnRenamed(
        "text", "mention"
    )


def evaluate_mentions(annotated_chunks: DataFrame, annotator: Transformer) -> DataFrame:
    """Compute an annotator's precision and recall per entity type. Type and both offsets must match."""
    gold, predicted = F.col("gold"), F.col("mentions")
    labelled = annotated_chunks.filter(F.col("tokens").isNotNull()).select(
        "text", annotated_mentions(F.col("text"), F.col("tokens")).alias("gold")
    )
    types_by_kind = F.create_map(
        *(F.lit("gold"), gold["entity_type"]),
        *(F.lit("found"), predicted["entity_type"]),
        *(F.lit("correct"), F.array_intersect(predicted, gold)["entity_type"]),
    )
    kinds = ("gold", "found", "correct")
    return (
        annotator.transform(labelled)
        .select(F.explode(types_by_kind).alias("kind", "types"))
        .select("kind", F.explode("types").alias("entity_type"))
        .groupBy("entity_type")
        .agg(*(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in kinds))
        .withColumn("precision_rate", F.try_divide("n_correct", "n_found"))
        .withColumn("recall_rate", F.try_divide("n_correct", "n_gold"))
    )

"""Back-off classifiers used by the trainable entity tagger and sentence detector.

Each item has features ordered from most specific to most general. Training counts labels per feature
and keeps the features whose majority label has enough support and agreement. Prediction uses the label
of an item's first retained feature. Training takes two aggregations, and the model is a term dictionary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.functions.arrays import slice_inclusive, bind_once
from talkgauge.operators.dictionary import TermDictionary

MIN_SUPPORT = 2
MIN_AGREEMENT = 0.6


def features(**feature_cols: Column) -> Column:
    """Build an item's array of ``name=value`` features, most specific first. Null features never match."""
    return F.array(
        *(F.concat(F.lit(f"{name}="), value) for name, value in feature_cols.items())
    )


def fit_rules(training_df: DataFrame) -> TermDictionary:
    """Learn majority-label rules with enough support and agreement from rows of ``features`` and ``label``."""
    feature_labels_df = training_df.select(
        F.explode_outer("features").alias("term"), "label"
    ).dropna()
    support = F.col("best.count")
    return TermDictionary(
        feature_labels_df.groupBy("term", "label")
        .count()
        .groupBy("term")
        .agg(
            F.max(F.struct("count", "label")).alias("best"),
            F.sum("count").alias("total"),
        )
        .filter((support >= MIN_SUPPORT) & (support >= MIN_AGREEMENT * F.col("total")))
        .select("term", "best.label")
    )


def classify(
    df: DataFrame, item_features: Column, rules: TermDictionary, output_col: str
) -> DataFrame:
    """Add the array ``output_col`` with each item's predicted label, or null if no rule matches."""

    def get_first_label(feature_labels: Column, item: Column, i: Column) -> Column:
        size = F.array_size(item)
        return F.get(
            F.array_compact(
                slice_inclusive(feature_labels, i * size, i * size + size - 1)
            ),
            0,
        )

    labeled_df = rules.translate(
        df.withColumn("_items", item_features), F.flatten("_items"), output_col
    )
    labels = bind_once(
        F.col(output_col),
        lambda feature_labels: F.transform(
            "_items", lambda item, i: get_first_label(feature_labels, item, i)
        ),
    )
    return labeled_df.withColumn(output_col, labels).drop("_items")

"""Helpers for querying stored results: sentiment labels and length limits for text grouping keys."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE, NEUTRAL, NEGATIVE = LABELS = ("positive", "neutral", "negative")
LABEL_COUNT_COLUMNS = tuple(f"n_{label}" for label in LABELS)

# Maximum lengths, in code points, of tags and summaries used as grouping keys in dashboard panels.
MAX_TAG_LENGTH = 256
MAX_SUMMARY_LENGTH = 5000


def score_to_label(score: Column) -> Column:
    """Map the sign of a score to a sentiment label."""
    return F.when(score > 0, POSITIVE).when(score < 0, NEGATIVE).otherwise(NEUTRAL)


def holds(label: str) -> Column:
    """Return whether the ``result`` array contains an exact match for ``label``. Never null."""
    return F.coalesce(F.array_contains("result", label), F.lit(False))


def label_flags() -> list[Column]:
    """Return the per-row 0/1 indicator columns ``n_positive``, ``n_neutral`` and ``n_negative``."""
    return [holds(label).cast("int").alias(f"n_{label}") for label in LABELS]


def label_counts() -> list[Column]:
    """Return the aggregates ``n_positive``, ``n_neutral`` and ``n_negative`` over the ``result`` column."""
    return [F.count_if(holds(label)).alias(f"n_{label}") for label in LABELS]


def explode_by_label(**fields: Callable[[str], Column]) -> Column:
    """Explode into one row per label, with ``label`` and the given fields computed for that label."""

    def build_row(label: str) -> Column:
        values = (
            build_field(label).alias(name) for name, build_field in fields.items()
        )
        return F.struct(F.lit(label).alias("label"), *values)

    return F.inline(F.array(*(build_row(label) for label in LABELS)))


def null_if_too_long(value: Column, max_length: int) -> Column:
    """Return the value, or null if it exceeds ``max_length`` code points. Values are never truncated."""
    return F.when(F.length(value) <= max_length, value)


def tag() -> Column:
    """Return the ``entities`` column as ``tag``, without normalization, or null if it exceeds ``MAX_TAG_LENGTH``."""
    return null_if_too_long(F.col("entities"), MAX_TAG_LENGTH).alias("tag")

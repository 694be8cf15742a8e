"""Train a count-based sentiment lexicon from labelled texts."""

from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.functions.results import (
    LABELS,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    score_to_label,
)
from talkgauge.functions.text import terms
from talkgauge.models.stages import (
    DocumentStage,
    LexiconClassifier,
    LowerCaseStage,
    TermStage,
)
from talkgauge.operators.dictionary import TermDictionary
from talkgauge.operators.groups import lookup_join

# Hyperparameter grid of (pseudocount, minimum share of the positive or negative label) pairs.
SMOOTHING_GRID = tuple(product((3.0, 10.0, 30.0, 100.0), (0.45, 0.5, 0.55, 0.6, 0.7)))

_WEIGHT_SCALE = 100


def _count_terms_by_label(examples: DataFrame) -> DataFrame:
    """Return each term's document frequency per label (``n_<label>``) and the label totals (``all_<label>``)."""

    def count_by_label(prefix: str) -> list:
        return [
            F.count_if(F.col("label") == label).alias(f"{prefix}_{label}")
            for label in LABELS
        ]

    terms_df = examples.select(
        "label", F.explode(F.array_distinct(terms(F.col("text")))).alias("term")
    )
    return lookup_join(
        terms_df.groupBy("term").agg(*count_by_label("n")),
        examples.agg(*count_by_label("all")),
        [],
    )


def build_log_odds_lexicon(examples: DataFrame, min_examples: int = 5) -> DataFrame:
    """Compute smoothed positive-to-negative log odds for terms in at least ``min_examples`` non-neutral examples."""
    positive = F.col("n_positive")
    negative = F.col("n_negative")
    odds = ((positive + 1.0) * (F.col("all_negative") + 2)) / (
        (negative + 1.0) * (F.col("all_positive") + 2)
    )
    return (
        _count_terms_by_label(examples.filter(F.col("label") != NEUTRAL))
        .filter(positive + negative >= min_examples)
        .select("term", positive, negative, F.log(odds).alias("weight"))
    )


def _term_weight(pseudocount: Column | float, min_share: Column | float) -> Column:
    """Return a term's scaled log odds, or null unless its positive or negative share exceeds ``min_share``."""
    total_examples = sum(F.col(f"all_{label}") for label in LABELS)
    smoothed_counts = {
        label: F.col(f"n_{label}")
        / F.greatest(f"all_{label}", F.lit(1))
        * total_examples
        + pseudocount
        for label in LABELS
    }
    polar_share = F.greatest(
        smoothed_counts[POSITIVE], smoothed_counts[NEGATIVE]
    ) / sum(smoothed_counts.values())
    log_odds = F.round(
        _WEIGHT_SCALE * F.log(smoothed_counts[POSITIVE] / smoothed_counts[NEGATIVE])
    )
    return F.when(polar_share > min_share, log_odds.cast("int"))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    return examples.select(F.lower("text").alias("text"), "label").distinct()


def tune_smoothing(examples: DataFrame) -> tuple[float, float]:
    """Grid search for the most accurate smoothing parameters, holding out 25% of the videos for validation."""
    is_validation = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    weights = F.transform(
        F.lit(list(map(list, SMOOTHING_GRID))),
        lambda params: _term_weight(params[0], params[1]),
    )
    counts_df = _count_terms_by_label(
        _deduplicate_examples(examples.filter(~is_validation))
    )
    lexicons_df = counts_df.select("term", weights.alias("weights"))
    validation_df = _deduplicate_examples(examples.filter(is_validation))
    validation_terms_df = validation_df.select(
        F.xxhash64("text").alias("example"),
        "label",
        F.explode(terms(F.col("text"))).alias("term"),
    )
    grid_indices = range(len(SMOOTHING_GRID))
    scores = F.array(*(F.sum(F.col("weights")[i]) for i in grid_indices)).alias(
        "scores"
    )
    scored_df = (
        lookup_join(validation_terms_df, lexicons_df, ["term"])
        .groupBy("example", "label")
        .agg(scores)
    )
    is_correct = [
        score_to_label(F.col("scores")[i]) == F.col("label") for i in grid_indices
    ]
    correct_counts = scored_df.agg(*map(F.count_if, is_correct)).first()
    return SMOOTHING_GRID[max(grid_indices, key=correct_counts.__getitem__)]


def fit_sentiment_annotator(
    examples: DataFrame, smoothing: tuple[float, float] | None = None
) -> PipelineModel:
    """Train a sentiment annotator on rows of ``doc_id``, ``text`` and ``label``.

    Term counts are reweighted to balance the three classes, then smoothed towards a uniform
    distribution with a pseudocount. Terms whose positive or negative share exceeds a minimum form
    the lexicon, weighted by their log odds. A text with no lexicon terms is neutral. ``smoothing``
    is ``(pseudocount, min_share)``; if omitted, it is tuned on a validation split of ``examples``.
    """
    weight = _term_weight(*(smoothing or tune_smoothing(examples))).alias("weight")
    lexicon = TermDictionary(
        _count_terms_by_label(_deduplicate_examples(examples))
        .select("term", weight)
        .dropna()
    )
    return PipelineModel(
        [DocumentStage(), LowerCaseStage(), TermStage(), LexiconClassifier(lexicon)]
    )

"""A Bradley-Terry quality classifier trained on pairwise preferences and thresholded at a score quantile.

One document is preferred to another with probability ``sigmoid(s1 - s2)``, where each score is linear
in the text features. This is equivalent to logistic regression on feature differences. The scores rank
documents but have no natural zero, so the decision threshold is set at a quantile of the scores over
the whole corpus.

The weights are fitted on a bounded sample of preferences. Scoring and the quantile use all rows.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.llm import batches
from talkgauge.llm.corpus import sample_by_hash
from talkgauge.operators.groups import lookup_join

MAX_LABELLED_DOCS = 10_000
MAX_PAIRS = 30_000
L2_PENALTY = 1e-4

_WORD_BUCKETS = 128
_MAX_WORD_LENGTH = 24
_REPEAT_WIDTHS = (1, 2, 4, 8)
_SHORT_TEXT_WORDS = (1, 5, 10, 20, 40, 80)
_QUANTILES = np.linspace(0, 1, 1001)
# Scores are aggregated into a histogram. Features lie in [0, 1], so the number of bins is bounded.
_BINS_PER_UNIT = 256


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: byte, word-length and hashed-word frequencies, repetition and length."""
    data, n_bytes = batches.texts_to_bytes(texts)
    starts, lengths = batches.runs(batches.is_word_byte(data))
    hashes = batches.span_hashes(data, starts, lengths)
    n_words = batches.count_per_segment(starts, n_bytes)

    def sqrt_frequencies(
        values: np.ndarray, counts: np.ndarray, n_values: int
    ) -> np.ndarray:
        flat_indices = np.repeat(np.arange(len(texts)) * n_values, counts) + values
        histograms = np.bincount(flat_indices, minlength=len(texts) * n_values).reshape(
            len(texts), n_values
        )
        return np.sqrt(histograms / np.maximum(counts, 1)[:, None])

    def duplicate_shingle_ratio(width: int) -> np.ndarray:
        shingles, counts = batches.shingle_hashes(hashes, n_words, width)
        sorted_keys = np.sort(
            batches.segment_ids(counts) << 40 | (shingles >> 24).view(np.int64)
        )
        duplicates = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
        return np.bincount(duplicates >> 40, minlength=len(texts)) / np.maximum(
            counts, 1
        )

    return np.column_stack(
        [
            sqrt_frequencies(np.minimum(data, 128), n_bytes, 129),
            sqrt_frequencies(
                np.minimum(lengths, _MAX_WORD_LENGTH) - 1, n_words, _MAX_WORD_LENGTH
            ),
            sqrt_frequencies(
                (hashes % _WORD_BUCKETS).view(np.int64), n_words, _WORD_BUCKETS
            ),
            *map(duplicate_shingle_ratio, _REPEAT_WIDTHS),
            *(np.exp(-n_words / scale) for scale in _SHORT_TEXT_WORDS),
        ]
    )


def _extract_binary_features(texts: pa.Array) -> pa.Array:
    features = np.concatenate(
        [
            _extract_features(texts[batch_slice])
            for batch_slice in batches.iter_batch_slices(texts)
        ]
    ).astype(np.float32)
    return batches.to_binary(
        features.ravel(), np.full(len(features), features.shape[1])
    )


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranker with feature ``weights`` and a threshold ``cut``, the minimum raw score to accept."""

    weights: np.ndarray
    cut: float = 0.0

    def raw_score(self, text: Column) -> Column:
        """Return the Bradley-Terry score of the full text. It depends only on the text."""
        weights = self.weights

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            batch_scores = [
                (_extract_features(texts[batch_slice]) * weights).sum(axis=1)
                for batch_slice in batches.iter_batch_slices(texts)
            ]
            return pa.array(np.concatenate(batch_scores))

        # Mark the UDF nondeterministic, or Spark evaluates it once for a filter and again for the output.
        return score.asNondeterministic()(text)

    def scored(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` in [0, 1] and ``predicted``, which is 1 if the score is at least 0.5, else 0.

        The score is the probability that the document is preferred to one at the threshold. A null text
        is scored as empty, and long texts are not truncated. Identical texts get the same score and
        prediction regardless of their ids. Other columns pass through.
        """
        score = 1 / (1 + F.exp(self.cut - self.raw_score(F.col("text"))))
        return docs.withColumn("score", score).withColumn(
            "predicted", (F.col("score") >= 0.5).cast("int")
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score at or above the threshold, without adding columns."""
        return docs.filter(self.raw_score(F.col("text")) >= self.cut)


def _drop_conflicting_labels(labels: DataFrame) -> DataFrame:
    """Return one ``quality`` label (0 or 1) per ``doc_id``, dropping documents with conflicting labels."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    return (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
    )


def preferences_from_labels(
    labels: DataFrame, max_docs: int = MAX_LABELLED_DOCS, n_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Return random pairs of a ``better`` document (``quality`` 1) and a ``worse`` one (``quality`` 0).

    Pairs are drawn from at most ``max_docs`` documents, up to half per label, sampled by id hash.
    """
    consistent_labels = _drop_conflicting_labels(labels)
    rng = np.random.default_rng(0)

    def sample_ids(quality: int) -> pa.ChunkedArray:
        ids = consistent_labels.filter(F.col("quality") == quality).select("doc_id")
        return sample_by_hash(ids, max_docs // 2).toArrow()["doc_id"]

    candidate_ids = {"better": sample_ids(1), "worse": sample_ids(0)}
    n_pairs = min(n_pairs, len(candidate_ids["better"]) * len(candidate_ids["worse"]))
    pair_columns = {
        name: ids.take(rng.permutation(n_pairs) % max(len(ids), 1))
        for name, ids in candidate_ids.items()
    }
    return labels.sparkSession.createDataFrame(pa.table(pair_columns))


def _fit_pairwise_logistic(
    features: np.ndarray, better: np.ndarray, worse: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression on pairwise feature differences using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        gradient = penalty * weights
        hessian = penalty * np.eye(len(weights))
        for pair_indices in np.array_split(
            np.arange(len(better)), len(better) // 4096 + 1
        ):
            differences = features[better[pair_indices]] - features[worse[pair_indices]]
            misrank_prob = (
                1 - np.tanh(differences @ weights.astype(np.float32) / 2)
            ) / 2
            gradient -= misrank_prob @ differences / max(len(better), 1)
            hessian += (
                (differences.T * (misrank_prob * (1 - misrank_prob)))
                @ differences
                / max(len(better), 1)
            )
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if step @ gradient < 1e-8:
            break
    return weights


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    penalty: float = L2_PENALTY,
) -> QualityRanker:
    """Fit a ranker on ``preferences``, which are pairs of ``better`` and ``worse`` document ids.

    At most ``max_pairs`` pairs are sampled by hash, which bounds the data broadcast and collected.
    Pairs that reference a missing document are ignored. If an id has several texts, one is chosen
    deterministically. With no pairs, all documents get the same score.
    """
    pairs = sample_by_hash(
        preferences.select("better", "worse").dropna(), max_pairs
    ).toArrow()
    all_ids = pa.concat_arrays([column.combine_chunks() for column in pairs.columns])
    distinct_ids = pa.table({"doc_id": all_ids.unique()})
    training_docs = docs.select("doc_id", "text").join(
        F.broadcast(docs.sparkSession.createDataFrame(distinct_ids)), "doc_id"
    )
    doc_features = training_docs.select(
        "doc_id",
        F.arrow_udf(_extract_binary_features, "binary")("text").alias("features"),
    )
    feature_table = (
        doc_features.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )

    n_features = _extract_features(pa.array([""])).shape[1]
    features = batches.from_binary(feature_table["features"], np.float32)[0].reshape(
        len(feature_table), n_features
    )
    index_by_id = {
        doc_id: i for i, doc_id in enumerate(feature_table["doc_id"].to_pylist())
    }
    index_pairs = [
        (index_by_id.get(pair["better"]), index_by_id.get(pair["worse"]))
        for pair in pairs.to_pylist()
    ]
    better, worse = (
        np.array([pair for pair in index_pairs if None not in pair], np.int64)
        .reshape(-1, 2)
        .T
    )
    return QualityRanker(_fit_pairwise_logistic(features, better, worse, penalty))


def _bin_scores(docs: DataFrame, ranker: QualityRanker) -> DataFrame:
    return docs.select(
        "doc_id", F.floor(ranker.raw_score(F.col("text")) * _BINS_PER_UNIT).alias("bin")
    )


def _count_bins_below(counts: np.ndarray, quantiles: np.ndarray | float) -> np.ndarray:
    """For each quantile, count the lowest bins that together hold at most that fraction of all documents."""
    return np.searchsorted(
        np.cumsum(counts), np.round(quantiles * counts.sum()), side="right"
    )


def _with_threshold_above_bins(
    ranker: QualityRanker, bins: np.ndarray, n_below: int
) -> QualityRanker:
    """Return the ranker with its threshold midway between the lowest ``n_below`` sorted bins and the rest."""
    if not len(bins):
        return ranker
    padded = np.concatenate(
        [[bins[0] - 2 * _BINS_PER_UNIT], bins, [bins[-1] + 2 * _BINS_PER_UNIT]]
    )
    return replace(
        ranker,
        cut=float(padded[n_below] + 1 + padded[n_below + 1]) / 2 / _BINS_PER_UNIT,
    )


def set_threshold_at_quantile(
    ranker: QualityRanker, docs: DataFrame, drop_share: float
) -> QualityRanker:
    """Return the ranker with a threshold that rejects the lowest ``drop_share`` of documents, keeping ties."""
    histogram = (
        _bin_scores(docs, ranker).groupBy("bin").count().toArrow().sort_by("bin")
    )
    return _with_threshold_above_bins(
        ranker,
        histogram["bin"].to_numpy(),
        _count_bins_below(histogram["count"].to_numpy(), drop_share),
    )


def tune_threshold(
    ranker: QualityRanker, docs: DataFrame, labels: DataFrame
) -> QualityRanker:
    """Return the ranker thresholded at the score quantile (in 0.1% steps) that misclassifies the fewest ``labels``."""
    labelled = lookup_join(
        _bin_scores(docs, ranker), _drop_conflicting_labels(labels), ["doc_id"], "left"
    )
    net_positives = F.coalesce(F.sum(2 * F.col("quality") - 1), F.lit(0)).alias(
        "good_minus_bad"
    )
    histogram = (
        labelled.groupBy("bin")
        .agg(F.count("*").alias("count"), net_positives)
        .toArrow()
        .sort_by("bin")
    )
    candidates = _count_bins_below(histogram["count"].to_numpy(), _QUANTILES)
    errors = batches.counts_to_offsets(histogram["good_minus_bad"].to_numpy())[
        candidates
    ]
    best = candidates[errors == errors.min()]
    return _with_threshold_above_bins(
        ranker, histogram["bin"].to_numpy(), best[(len(best) - 1) // 2]
    )


def train_quality_ranker(
    docs: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    max_docs: int = MAX_LABELLED_DOCS,
) -> QualityRanker:
    """Fit a ranker on ``labels`` (``doc_id``, ``quality`` 0 or 1) and threshold it at a score quantile of ``docs``.

    The weights are fitted on at most ``max_docs`` labelled documents. If ``drop_share`` is None, the
    quantile is tuned on the labels. Null and conflicting labels are ignored, and duplicates count once.
    Unless both classes are present, all documents tie and are rejected only if all labels are 0.
    """
    matched_labels = labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    ranker = fit_ranker(docs, preferences_from_labels(matched_labels, max_docs))
    if drop_share is None:
        return tune_threshold(ranker, docs, labels)
    return set_threshold_at_quantile(ranker, docs, drop_share)

"""Sentence centrality within transcripts, computed with TextRank (Mihalcea and Tarau, 2004)."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkgauge.functions import text as T
from talkgauge.functions.extracts import content_terms
from talkgauge.operators.chunking import explode_text
from talkgauge.operators.frames import with_pushdown_barrier
from talkgauge.workers import register_modules_by_value

DAMPING = 0.85
TOLERANCE = 0.001
# Target number of sentences plus terms per slice. Keeps the working arrays to a few megabytes.
SLICE_SIZE = 2**16


def text_rank(
    sentence_ids: np.ndarray, term_ids: np.ndarray, n_sentences: int
) -> np.ndarray:
    """Compute sentence centrality from distinct (sentence, term) pairs, given as parallel arrays.

    The edge weight between two sentences is the number of terms they share, but the edges are never
    materialized: scores are summed per term and then per sentence, excluding the sentence's own
    contribution. Each iteration is therefore linear in the text length. Once no score changes by
    more than ``TOLERANCE`` times the minimum possible score, every score is guaranteed to be within
    that relative tolerance of the solution.
    """

    def sum_over_neighbours(values: np.ndarray) -> np.ndarray:
        contributions = values[sentence_ids]
        return np.bincount(
            sentence_ids,
            np.bincount(term_ids, contributions)[term_ids] - contributions,
            n_sentences,
        )

    scores = np.ones(n_sentences)
    weighted_degree = np.maximum(sum_over_neighbours(scores), 1)
    while True:
        new_scores = (
            1 - DAMPING + DAMPING * sum_over_neighbours(scores / weighted_degree)
        )
        if np.abs(new_scores - scores).max(initial=0) <= TOLERANCE * (1 - DAMPING):
            return new_scores
        scores = new_scores


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _split_batch(transcripts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into slices of whole transcripts.

    Excluding its first transcript, each slice has fewer than ``SLICE_SIZE`` sentences plus terms.
    """
    sentence_ends = np.cumsum(_list_lengths(transcripts))
    term_ends = np.append(0, np.cumsum(_list_lengths(transcripts.flatten())))[
        sentence_ends
    ]
    split_points = (
        np.flatnonzero(np.diff((sentence_ends + term_ends) // SLICE_SIZE)) + 1
    )
    return (
        transcripts[start:end]
        for start, end in pairwise([0, *split_points.tolist(), len(transcripts)])
    )


def _rank_slice(transcripts: pa.Array) -> pa.Array:
    """Run TextRank on a slice as one sparse system. Each transcript is a list of per-sentence term lists."""
    sentences = transcripts.flatten()
    sentence_counts = _list_lengths(transcripts)
    transcript_ids = np.repeat(np.arange(len(transcripts)), sentence_counts)
    sentence_ids = np.repeat(np.arange(len(sentences)), _list_lengths(sentences))
    terms = sentences.flatten().dictionary_encode()
    transcript_term_keys = (
        transcript_ids[sentence_ids] * len(terms.dictionary) + terms.indices.to_numpy()
    )
    _, term_ids, term_counts = np.unique(
        transcript_term_keys, return_inverse=True, return_counts=True
    )
    is_shared = term_counts[term_ids] > 1
    scores = text_rank(sentence_ids[is_shared], term_ids[is_shared], len(sentences))
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sentence_counts)).astype(np.int32), scores
    )


def _rank_batch(transcripts: pa.Array) -> pa.Array:
    """Rank a batch one slice at a time, so the working arrays do not grow with the batch size."""
    return pa.concat_arrays(
        [_rank_slice(batch_slice) for batch_slice in _split_batch(transcripts)]
    )


def sentence_centrality(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per sentence, with ``sentence_no``, ``sentence`` and ``centrality``.

    Spark splits the sentences and TextRank runs on Arrow batches, so no shuffle is needed.
    """
    register_modules_by_value(__name__)
    sentences = F.col("sentences")
    with_sentences = with_pushdown_barrier(
        texts, "sentences", T.sentences(T.normalize_whitespace(F.col("text")))
    )
    term_lists = F.transform(
        sentences, lambda sentence: F.array_distinct(content_terms(sentence))
    )
    scored = with_sentences.withColumn(
        "scores", F.arrow_udf(_rank_batch, "array<double>")(term_lists)
    )
    exploded = explode_text(
        scored, F.arrays_zip("sentences", "scores"), "sentence_no", "pair"
    )
    output_cols = {
        "sentence": F.col("pair.sentences"),
        "centrality": F.col("pair.scores"),
    }
    return exploded.withColumns(output_cols).drop("sentences", "scores", "pair")

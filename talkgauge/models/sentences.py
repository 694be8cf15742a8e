"""A sentence boundary detector trained on annotated chunks. It requires no abbreviation list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.functions import text as T
from talkgauge.functions.arrays import bind_once, indices, indices_where
from talkgauge.models import backoff
from talkgauge.models.stages import TextStage

MARKS = (".", "!", "?")

_CANDIDATE_BREAK_PATTERN = "(?<=[.!?])(?= )"
_MAX_ABBREVIATION_LENGTH = 12
_CHARACTER_SHAPES = {r"\p{Lu}": "A", r"\p{Ll}": "a", r"\p{N}": "0"}


def boundary_features(text: Column, offset: Column) -> Column:
    """Extract the word before a punctuation mark (a possible abbreviation) and the shape of the text after it."""
    left_context = T.substring_by_offsets(
        text, F.greatest(offset - _MAX_ABBREVIATION_LENGTH, F.lit(0)), offset - 1
    )
    shape = T.substring_by_offsets(text, offset, offset + 2)
    for pattern, replacement in _CHARACTER_SHAPES.items():
        shape = F.regexp_replace(shape, pattern, replacement)
    return bind_once(
        shape,
        lambda bound: backoff.features(
            word=F.concat(F.substring_index(left_context, " ", -1), bound),
            shape=bound,
            mark=F.left(bound, F.lit(2)),
        ),
    )


class LearnedSentenceStage(TextStage):
    """Splits a single-spaced document into sentences by classifying word-final punctuation marks.

    A candidate that matches no learned rule is treated as a sentence boundary.
    """

    INPUTS, OUTPUT = ["document"], "sentences"

    def judge(
        self, df: DataFrame, text: Column, offsets: Column, output_col: str
    ) -> DataFrame:
        """Add ``output_col``, a boolean array indicating whether the mark at each offset ends a sentence."""
        features = F.transform(offsets, lambda offset: boundary_features(text, offset))
        predictions = F.transform(
            output_col, lambda prediction: F.coalesce(prediction, F.lit(True))
        )
        return backoff.classify(df, features, self.dictionary, output_col).withColumn(
            output_col, predictions
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = self._inputs()[0]["text"]
        output_col = self.getOutputCol()
        segments = F.split(text, _CANDIDATE_BREAK_PATTERN)
        offsets = bind_once(
            segments,
            lambda arr: T.end_offsets(
                arr, F.slice(indices(arr), 1, F.array_size(arr) - 1)
            ),
        )
        classified_df = self.judge(
            dataset.withColumn("_marks", offsets), text, F.col("_marks"), output_col
        )
        inner_ends = bind_once(
            F.col(output_col),
            lambda is_boundary: F.filter("_marks", lambda _, i: is_boundary[i]),
        )
        final_end = F.array_compact(F.array(F.when(text != "", F.length(text) - 1)))

        def build_span(ends: Column, end_at: Column, index: Column) -> Column:
            begin_at = F.coalesce(F.get(ends, index - 1) + 1, F.lit(0))
            return T.span(
                F.ltrim(T.substring_by_offsets(text, begin_at, end_at)), end_at
            )

        spans = bind_once(
            F.array_union(inner_ends, final_end),
            lambda ends: F.transform(ends, lambda end, i: build_span(ends, end, i)),
        )
        return classified_df.withColumn(output_col, spans).drop("_marks")


def extract_boundary_candidates(annotated_chunks: DataFrame) -> DataFrame:
    """Return ``token_no``, ``mark_at`` and ``ends_sentence`` for each punctuation mark followed by a token."""
    text = F.col("text")
    tokens = F.col("tokens")
    token_no = F.col("token_no")

    def is_boundary(index: Column) -> Column:
        return tokens[index]["sentence_no"] != F.get(tokens, index + 1)["sentence_no"]

    def is_candidate(index: Column) -> Column:
        offset = tokens[index]["begin_at"]
        is_single_char = (offset >= 0) & (offset == tokens[index]["end_at"])
        return (
            is_single_char
            & T.substring_by_offsets(text, offset, offset).isin(*MARKS)
            & is_boundary(index).isNotNull()
        )

    candidates_df = annotated_chunks.withColumn(
        "token_no", F.explode(indices_where(tokens, is_candidate))
    )
    boundary_columns = {
        "mark_at": tokens[token_no]["begin_at"],
        "ends_sentence": is_boundary(token_no),
    }
    return candidates_df.withColumns(boundary_columns).drop("tokens")


def fit_sentence_stage(candidates_df: DataFrame) -> LearnedSentenceStage:
    """Train a sentence boundary detector on the output of :func:`extract_boundary_candidates`."""
    features = boundary_features(F.col("text"), F.col("mark_at")).alias("features")
    training_df = candidates_df.select(features, F.col("ends_sentence").alias("label"))
    return LearnedSentenceStage(backoff.fit_rules(training_df))


def predict_sentence_boundaries(
    candidates_df: DataFrame, stage: LearnedSentenceStage
) -> DataFrame:
    """Add a boolean ``predicted`` column, computed only from ``text`` and ``mark_at``."""
    classified_df = stage.judge(
        candidates_df, F.col("text"), F.array("mark_at"), "predicted"
    )
    return classified_df.withColumn("predicted", F.col("predicted")[0])

"""A named entity tagger trained on annotated chunks."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.functions.arrays import bind_once, indices_where
from talkgauge.functions.mentions import (
    BIO_TAGS,
    OUTSIDE_TAG,
    full_tags,
    inside_tag,
    has_valid_offsets,
    tag_type,
)
from talkgauge.functions.text import substring_by_offsets
from talkgauge.models import backoff
from talkgauge.models.stages import DocumentStage, MentionStage, TextStage, TokenStage


def token_features(tokens: Column) -> Column:
    """Extract features for each token. Adjacent tokens help classify numbers, and suffixes help classify names."""

    def extract_features(forms: Column, form: Column, index: Column) -> Column:
        is_number = form.contains("0")
        previous_form = F.get(forms, index - 1)
        case_prefix = F.when(
            F.left(tokens[index], F.lit(1)) == F.left(form, F.lit(1)), "a "
        ).otherwise("A ")
        return backoff.features(
            number_before=F.when(is_number, F.get(forms, index + 1)),
            number_after=F.when(
                is_number & (F.length(previous_form) == 1), previous_form
            ),
            form=form,
            long_ending=F.concat(case_prefix, F.right(form, F.lit(4))),
            ending=F.concat(case_prefix, F.right(form, F.lit(3))),
        )

    def normalize_token(token: Column) -> Column:
        lowercased = F.lower(token)
        return F.when(
            token.between("0", ":"), F.regexp_replace(lowercased, "[1-9]", "0")
        ).otherwise(lowercased)

    forms = F.transform(tokens, normalize_token)
    return bind_once(
        forms,
        lambda arr: F.transform(arr, lambda form, i: extract_features(arr, form, i)),
    )


class LearnedTagger(TextStage):
    """Tags each token using the rules learned by :func:`fit_entity_annotator`."""

    INPUTS, OUTPUT = ["tokens"], "tags"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        (tokens,), output_col = self._inputs(), self.getOutputCol()
        tags = F.transform(
            output_col, lambda label: F.when(label != OUTSIDE_TAG, inside_tag(label))
        )
        classified_df = backoff.classify(
            dataset, token_features(tokens), self.dictionary, output_col
        )
        return classified_df.withColumn(output_col, tags)


def collect_gold_tokens(annotated_chunks: DataFrame) -> DataFrame:
    """Return ``tokens``, ``gold_tags`` and ``token_nos`` per chunk, excluding tokens with invalid offsets."""
    text, annotations = F.col("text"), F.col("listed")

    def get_valid_indices(text_length: Column) -> Column:
        return indices_where(
            annotations,
            lambda index: has_valid_offsets(F.get(annotations, index), text_length),
        )

    def get_token_text(index: Column) -> Column:
        return substring_by_offsets(
            text, annotations[index]["begin_at"], annotations[index]["end_at"]
        )

    def get_gold_tag(index: Column) -> Column:
        return F.when(
            annotations[index]["tag"].isin(*BIO_TAGS), annotations[index]["tag"]
        ).otherwise(OUTSIDE_TAG)

    return (
        annotated_chunks.withColumnRenamed("tokens", "listed")
        .withColumn("token_nos", bind_once(F.length(text), get_valid_indices))
        .withColumn("tokens", F.transform("token_nos", get_token_text))
        .withColumn("gold_tags", F.transform("token_nos", get_gold_tag))
        .drop("listed", "text")
    )


def fit_entity_annotator(annotated_chunks: DataFrame) -> PipelineModel:
    """Train an entity annotator that is a drop-in replacement for the gazetteer annotator."""

    def build_example(features: Column, tag: Column) -> Column:
        label = F.coalesce(tag_type(tag), F.lit(OUTSIDE_TAG))
        return F.struct(features.alias("features"), label.alias("label"))

    examples = F.inline(
        F.zip_with(token_features(F.col("tokens")), "gold_tags", build_example)
    )
    tagger = LearnedTagger(
        backoff.fit_rules(collect_gold_tokens(annotated_chunks).select(examples))
    )
    return PipelineModel([DocumentStage(), TokenStage(), tagger, MentionStage()])


def predict_token_tags(
    annotated_chunks: DataFrame, annotator: PipelineModel
) -> DataFrame:
    """Return one row per annotated token with its ``gold_tag`` and the tagger's ``predicted_tag``."""
    (tagger,) = (stage for stage in annotator.stages if stage.getOutputCol() == "tags")
    token_structs = F.arrays_zip(
        "token_nos", "tokens", "gold_tags", full_tags(F.col("tags"))
    )
    return tagger.transform(collect_gold_tokens(annotated_chunks)).select(
        "chunk_id",
        F.inline(token_structs).alias("token_no", "token", "gold_tag", "predicted_tag"),
    )

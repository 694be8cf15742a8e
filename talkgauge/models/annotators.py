"""Prebuilt annotators: Spark ML models that apply to any DataFrame with a ``text`` column.

A sentiment annotator adds the struct ``sentiment`` with a ``label``. An entity annotator adds the
arrays ``tokens``, ``tags`` and ``mentions``. The jobs accept any model with the same output columns.
"""

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from talkgauge.functions.mentions import inside_tag
from talkgauge.models import stages as S
from talkgauge.operators.dictionary import TermDictionary
from talkgauge.sources import files

Terms = DataFrame | TermDictionary
TagRules = Sequence[tuple[str, str]]


def _to_term_dictionary(terms: Terms) -> TermDictionary:
    return TermDictionary(terms) if isinstance(terms, DataFrame) else terms


def build_sentiment_pipeline(lexicon: Terms) -> Pipeline:
    """Build a pipeline of document, term and classifier stages from a lexicon of ``term`` and ``weight``."""
    classifier = S.LexiconClassifier(_to_term_dictionary(lexicon))
    return Pipeline(stages=[S.DocumentStage(), S.TermStage(), classifier])


def sentiment_annotator(lexicon: Terms) -> PipelineModel:
    """Build a model that labels each text by the sum of its term weights."""
    return PipelineModel(build_sentiment_pipeline(lexicon).getStages())


def entity_annotator(
    gazetteer: Terms | None,
    rules: TagRules = S.NUMBER_RULES,
    sentence_stage: S.TextStage | None = None,
) -> PipelineModel:
    """Build a model that finds mentions using pattern rules and a gazetteer of ``term`` and ``entity_type``.

    An optional ``sentence_stage``, rule-based or trained, adds ``sentences`` without affecting the mentions.
    """
    tag_dictionary = (
        None
        if gazetteer is None
        else _to_term_dictionary(gazetteer).map_values(inside_tag, "tag")
    )
    tagger = S.GazetteerTagger(tag_dictionary, rules=rules)
    sentence_stages = [sentence_stage] if sentence_stage else []
    return PipelineModel(
        [S.DocumentStage(), *sentence_stages, S.TokenStage(), tagger, S.MentionStage()]
    )


def load_or_build_annotator(
    spark: SparkSession, path: str, build: Callable[[], PipelineModel] | None = None
) -> PipelineModel:
    """Load the annotator from ``path``. If none exists and ``build`` is given, build and save it first."""
    if build:
        files.publish(
            spark,
            path,
            lambda staging_path: build().write().session(spark).save(staging_path),
        )
    return PipelineModel.read().session(spark).load(path)

"""Spark ML stages for text annotation. They compose in a ``Pipeline`` and support standard ML persistence."""

import json
import time
from typing import ClassVar

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.functions import text as T
from talkgauge.functions.mentions import inside_tag, tagged_mentions
from talkgauge.functions.results import score_to_label
from talkgauge.operators.dictionary import TermDictionary
from talkgauge.sources import files

NUMBER_RULES = ((T.DIGITS, "CARDINAL"),)

_METADATA_PATH = "metadata/part-00000"


class _StageWriter(MLWriter):
    """Writes the standard Spark ML metadata file directly, avoiding the Spark job the default writer triggers."""

    def __init__(self, stage: "TextStage"):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage = self.stage
        dictionary = self.stage.dictionary
        metadata = {
            "class": f"{type(stage).__module__}.{type(stage).__name__}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": self.sparkSession.version,
            "uid": stage.uid,
            "paramMap": {
                param.name: value for param, value in stage.extractParamMap().items()
            },
            "defaultParamMap": {},
        }
        if dictionary:
            dictionary.entries.write.parquet(f"{path}/dictionary")
            metadata["dictionary"] = {
                "schema": dictionary.entries.schema.toDDL(),
                "maxInlineTerms": dictionary.max_inline_terms,
            }
        files.write_text(
            self.sparkSession, f"{path}/{_METADATA_PATH}", json.dumps(metadata)
        )


class _StageReader(MLReader):
    def __init__(self, stage_class: type["TextStage"]):
        super().__init__()
        self.stage_class = stage_class

    def load(self, path: str) -> "TextStage":
        metadata = json.loads(
            files.read_text(self.sparkSession, f"{path}/{_METADATA_PATH}")
        )
        stage = self.stage_class()._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        if dictionary_metadata := metadata.get("dictionary"):
            entries_df = self.sparkSession.read.schema(
                dictionary_metadata["schema"]
            ).parquet(f"{path}/dictionary")
            stage.dictionary = TermDictionary(
                entries_df, dictionary_metadata["maxInlineTerms"]
            )
        return stage


class TextStage(Transformer, HasInputCols, HasOutputCol, MLReadable, MLWritable):
    """Base class for stages that add one annotation column. Any dictionary is saved with the stage."""

    INPUTS: ClassVar[list[str]]
    OUTPUT: ClassVar[str]

    def __init__(self, dictionary: TermDictionary | None = None, **params):
        super().__init__()
        self.dictionary = dictionary
        self._setDefault(inputCols=self.INPUTS, outputCol=self.OUTPUT)
        self._set(**params)

    def annotate(self, *inputs: Column) -> Column:
        """Compute the annotation column from the stage's input columns."""
        raise NotImplementedError

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)

    def _inputs(self) -> list[Column]:
        return [F.col(name) for name in self.getInputCols()]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), self.annotate(*self._inputs()))


class DocumentStage(TextStage):
    """Wraps a text column in a single document span."""

    INPUTS, OUTPUT = ["text"], "document"

    def annotate(self, text: Column) -> Column:
        return T.document_span(text)


class LowerCaseStage(TextStage):
    """Lowercases a document for models that must be fully case-insensitive."""

    INPUTS, OUTPUT = ["document"], "document"

    def annotate(self, document: Column) -> Column:
        return T.document_span(F.lower(document["text"]))


class SentenceStage(TextStage):
    """Splits a single-spaced document into sentence spans without breaking at known abbreviations."""

    INPUTS, OUTPUT = ["document"], "sentences"

    def annotate(self, document: Column) -> Column:
        return T.sentence_spans(document["text"])


class TokenStage(TextStage):
    """Splits a document into word and punctuation tokens, preserving their original form."""

    INPUTS, OUTPUT = ["document"], "tokens"

    def annotate(self, document: Column) -> Column:
        return T.tokens(document["text"])


class TermStage(TextStage):
    """Splits a document into lowercase word tokens."""

    INPUTS, OUTPUT = ["document"], "terms"

    def annotate(self, document: Column) -> Column:
        return T.terms(document["text"])


class LexiconClassifier(TextStage):
    """Sums the lexicon weights of a document's terms, producing ``STRUCT<n_matched, score, label>``."""

    INPUTS, OUTPUT = ["terms"], "sentiment"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        (terms,), weights, score = self._inputs(), F.col("_weights"), F.col("_score")
        prediction = F.struct(
            F.array_size(weights).cast("long").alias("n_matched"),
            score.alias("score"),
            score_to_label(score).alias("label"),
        )
        return (
            self.dictionary.translate(dataset, terms, "_weights")
            .withColumn("_weights", F.array_compact(weights))
            .withColumn(
                "_score",
                F.aggregate(weights, F.lit(0).cast("long"), lambda acc, x: acc + x),
            )
            .withColumn(self.getOutputCol(), prediction)
            .drop("_weights", "_score")
        )


class GazetteerTagger(TextStage):
    """Tags each token by dictionary lookup, falling back to the first matching rule."""

    INPUTS, OUTPUT = ["tokens"], "tags"

    rules = Param(
        Params._dummy(),
        "rules",
        "pairs of a pattern that a whole token must match and the entity type that it then has",
        TypeConverters.toList,
    )

    def __init__(self, dictionary: TermDictionary | None = None, **params):
        super().__init__(dictionary, **{"rules": NUMBER_RULES, **params})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        (tokens,), output_col = self._inputs(), self.getOutputCol()

        def resolve_tag(token: Column, dictionary_tag: Column) -> Column:
            rule_tags = (
                F.when(T.is_full_match(token, pattern), inside_tag(F.lit(entity_type)))
                for pattern, entity_type in self.getOrDefault(self.rules)
            )
            return F.coalesce(dictionary_tag, *rule_tags)

        if self.dictionary is None:
            return dataset.withColumn(
                output_col,
                F.transform(tokens, lambda token: resolve_tag(token, F.lit(None))),
            )
        return self.dictionary.translate(
            dataset, tokens, output_col, F.lower, resolve_tag
        )


class MentionStage(TextStage):
    """Merges a document's BIO tags into entity mentions with their type, offsets and surface text."""

    INPUTS, OUTPUT = ["document", "tags"], "mentions"

    def annotate(self, document: Column, tags: Column) -> Column:
        return tagged_mentions(document["text"], tags)

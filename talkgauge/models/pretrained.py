"""Annotators backed by user-supplied pretrained models. See :mod:`.networks` for the model format."""

from pyspark.ml import PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkgauge.models.hooks import ModelHook, raise_on_row_error
from talkgauge.models.networks import Network
from talkgauge.models.stages import DocumentStage, MentionStage, TextStage, TokenStage
from talkgauge.sources import files
from talkgauge.workers import register_modules_by_value


class NetworkStage(TextStage):
    """Base stage for running an ONNX model, loaded once per task from shared storage.

    Any row-level inference error fails the job, so a streaming query never commits a missing result.
    """

    # The model output field to use as the annotation, or None to use the whole struct.
    FIELD: str | None = None

    modelFolder = Param(
        Params._dummy(), "modelFolder", "the exported model", TypeConverters.toString
    )
    window = Param(
        Params._dummy(), "window", "word pieces read at a time", TypeConverters.toInt
    )

    def __init__(self, **params):
        super().__init__(**{"window": 128, **params})

    def _hook(self, method_name: str, output_schema: str) -> ModelHook:
        register_modules_by_value(Network.__module__)
        model_uri = files.to_arrow_uri(
            SparkSession.active(), self.getOrDefault(self.modelFolder)
        )
        window_size = self.getOrDefault(self.window)
        return ModelHook(
            lambda: getattr(Network(model_uri, window_size), method_name), output_schema
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_col = self.getOutputCol()
        validated = raise_on_row_error(F.col(output_col))
        return (
            super()
            ._transform(dataset)
            .withColumn(output_col, validated[self.FIELD] if self.FIELD else validated)
        )


class NetworkClassifier(NetworkStage):
    """Labels a document with a sequence classifier, producing ``STRUCT<label, confidence, error_text>``."""

    INPUTS, OUTPUT = ["document"], "sentiment"

    def annotate(self, document: Column) -> Column:
        return self._hook("classify", "label STRING, confidence DOUBLE")(
            document["text"]
        )


class NetworkTagger(NetworkStage):
    """Assigns a BIO tag to each token using a token classifier."""

    INPUTS, OUTPUT, FIELD = ["tokens"], "tags", "tags"

    def annotate(self, tokens: Column) -> Column:
        return self._hook("tag", "tags ARRAY<STRING>")(tokens)


class NetworkEmbedder(NetworkStage):
    """Computes a contextual embedding for each token from the model's last hidden state."""

    INPUTS, OUTPUT, FIELD = ["tokens"], "embeddings", "vectors"

    def annotate(self, tokens: Column) -> Column:
        return self._hook("embed", "vectors ARRAY<ARRAY<FLOAT>>")(tokens)


def pretrained_sentiment_annotator(model_folder: str) -> PipelineModel:
    """Build a sentiment pipeline from a sequence classifier with positive, neutral and negative labels."""
    return PipelineModel([DocumentStage(), NetworkClassifier(modelFolder=model_folder)])


def pretrained_entity_annotator(model_folder: str) -> PipelineModel:
    """Build an entity recognition pipeline from a token classifier whose labels are BIO tags."""
    tagger = NetworkTagger(modelFolder=model_folder)
    return PipelineModel([DocumentStage(), TokenStage(), tagger, MentionStage()])

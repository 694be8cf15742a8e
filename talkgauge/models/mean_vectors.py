"""A lightweight sentiment model that derives logits from mean word vectors and runs via the model hook."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkgauge.functions.text import terms
from talkgauge.models.hooks import ModelHook
from talkgauge.operators.dictionary import MAX_INLINE_TERMS, TermDictionary
from talkgauge.workers import register_modules_by_value

LOGIT_LABELS = ("negative", "neutral", "positive")
MODEL_WINDOW = 128


def _classify(logit_lists: pa.Array) -> dict:
    n_rows = len(logit_lists)
    term_counts = pc.list_value_length(logit_lists).fill_null(0).to_numpy()
    row_indices = np.repeat(np.arange(n_rows), term_counts)
    logits = logit_lists.flatten().flatten().to_numpy().reshape(-1, len(LOGIT_LABELS))
    means = np.stack(
        [np.bincount(row_indices, column, n_rows) for column in logits.T]
    ) / np.maximum(term_counts, 1)
    error_mask = term_counts == 0
    return {
        "label": pa.array(LOGIT_LABELS).take(
            pa.array(means.argmax(axis=0), mask=error_mask)
        ),
        "confidence": pa.array(
            1 / np.exp(means - means.max(axis=0)).sum(axis=0), mask=error_mask
        ),
        "error_text": pc.if_else(
            error_mask, "The model knows none of the tokens.", None
        ),
    }


class MeanVectorModel(Transformer):
    """Averages the vectors of a text's in-vocabulary terms and uses the first three dimensions as logits.

    Adds ``prediction``, a struct of ``label``, ``confidence`` and ``error_text``. As with a neural
    model, input is truncated to :data:`MODEL_WINDOW` tokens. A table with more than
    ``max_inline_terms`` vectors is joined rather than inlined.
    """

    def __init__(
        self, word_vectors: DataFrame, max_inline_terms: int = MAX_INLINE_TERMS
    ):
        super().__init__()
        logits = F.slice("embedding", 1, len(LOGIT_LABELS)).alias("logits")
        self._logits = TermDictionary(
            word_vectors.select("term", logits), max_inline_terms
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        register_modules_by_value(__name__)
        hook = ModelHook(lambda: _classify, "label STRING, confidence DOUBLE", 10_000)
        logits_df = self._logits.translate(
            dataset, F.slice(terms(F.col("text")), 1, MODEL_WINDOW), "prediction"
        )
        return logits_df.withColumn("prediction", hook(F.array_compact("prediction")))

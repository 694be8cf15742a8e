"""Speech-to-text transcription with a user-supplied recogniser."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkgauge.functions.media import is_model_size
from talkgauge.models.hooks import Model, ModelHook, ModelUnavailableError, error_text

# Takes a model size and returns a function that transcribes the bytes of an audio file.
RecogniserFactory = Callable[[str], Callable[[bytes], str]]


def transcribe(requests: DataFrame, load_recogniser: RecogniserFactory) -> DataFrame:
    """Replace ``audio`` with ``status``, ``text`` and ``error_text``, using each row's ``model_size``.

    ``status`` is 'bad_size', 'no_audio', 'failed' or 'done'. Each partition is sorted by model size,
    so a task loads each recogniser at most once and keeps only one in memory. A failure to load a
    recogniser fails the job, because it is not caused by any individual request.
    """

    def load_model() -> Model:
        recogniser_cache = {}

        def get_recogniser(model_size: str) -> Callable[[bytes], str]:
            if model_size not in recogniser_cache:
                recogniser_cache.clear()
                try:
                    recogniser_cache[model_size] = load_recogniser(model_size)
                except Exception as error:
                    raise ModelUnavailableError(
                        f"Cannot load the {model_size} recogniser. {error_text(error)}"
                    ) from error
            return recogniser_cache[model_size]

        def transcribe_row(
            model_size: str, audio: bytes | None
        ) -> tuple[str | None, str | None]:
            if audio is None:
                return None, None
            recogniser = get_recogniser(model_size)
            try:
                return recogniser(audio), None
            except Exception as error:
                return None, error_text(error)

        def transcribe_batch(model_sizes: pa.Array, audio_batch: pa.Array) -> dict:
            results = map(
                transcribe_row,
                model_sizes.to_pylist(),
                (audio.as_py() for audio in audio_batch),
            )
            texts, errors = zip(*results, strict=True)
            return {"text": texts, "error_text": errors}

        return transcribe_batch

    model_size = F.col("model_size")
    audio = F.col("audio")
    rejection_reason = F.col("refusal")
    transcription = ModelHook(load_model, "text STRING")(
        model_size, F.when(rejection_reason.isNull(), audio)
    )
    transcription_status = F.when(F.col("heard.text").isNull(), "failed").otherwise(
        "done"
    )
    return (
        requests.sortWithinPartitions(model_size)
        .withColumn(
            "refusal",
            F.when(~is_model_size(model_size), "bad_size").when(
                audio.isNull(), "no_audio"
            ),
        )
        .withColumn("heard", transcription)
        .select(
            "*",
            F.coalesce(rejection_reason, transcription_status).alias("status"),
            "heard.*",
        )
        .drop("audio", "refusal", "heard")
    )

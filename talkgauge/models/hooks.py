"""Run a user-supplied Python model on Arrow batches inside Spark tasks.

A *model* takes one Arrow array per input column and returns a mapping from each output column to
its values. It reports a failed row by raising an exception or setting the ``error_text`` output.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from talkgauge.workers import register_modules_by_value

Model = Callable[..., Mapping[str, Sequence]]


class ModelUnavailableError(RuntimeError):
    """Raised when a model cannot run at all. Unlike row-level errors, it fails the job."""


def raise_on_row_error(outputs: Column) -> Column:
    """Return a hook's outputs, failing the job on any row error. Use for tables with no error column."""
    failure = F.raise_error(
        F.concat(F.lit("The model failed on a row. "), outputs["error_text"])
    )
    return F.when(outputs["error_text"].isNull(), outputs).otherwise(failure)


def error_text(error: Exception) -> str:
    """Format an exception as a row-level error message."""
    return f"{type(error).__name__}: {error}"


def _to_struct_array(
    outputs: Mapping[str, Sequence], n_rows: int, row_type: pa.StructType
) -> pa.Array:
    columns = [
        (
            pa.array(outputs[field.name], field.type)
            if field.name in outputs
            else pa.nulls(n_rows, field.type)
        )
        for field in row_type
    ]
    if any(len(column) != n_rows for column in columns):
        raise ValueError(f"The model must return {n_rows} values per output.")
    return pa.StructArray.from_arrays(columns, fields=list(row_type))


def _predict_with_error_isolation(
    model: Model, batch: pa.StructArray, row_type: pa.StructType
) -> list[pa.Array]:
    """Run the model on a batch. If it raises, recursively bisect the batch to isolate the failing rows."""
    try:
        outputs = model(*batch.flatten())
    except ModelUnavailableError:
        raise
    except Exception as error:
        if len(batch) > 1:
            mid = len(batch) // 2
            return _predict_with_error_isolation(
                model, batch[:mid], row_type
            ) + _predict_with_error_isolation(model, batch[mid:], row_type)
        outputs = {"error_text": [error_text(error)]}
    return [_to_struct_array(outputs, len(batch), row_type)]


@dataclass(frozen=True)
class ModelHook:
    """Wraps a model as an Arrow UDF. ``load`` runs once per task, and ``outputs`` is the DDL output schema.

    A failure to load the model fails the job. A failure on an individual row does not.
    """

    load: Callable[[], Model]
    outputs: str
    batch_rows: int = 64

    def __call__(self, *inputs: Column) -> Column:
        """Return a struct of the model's outputs and ``error_text``, which is null unless the row failed."""
        register_modules_by_value(__name__)
        schema = StructType.fromDDL(f"{self.outputs}, error_text STRING")
        load_model = self.load
        batch_size = self.batch_rows
        row_type = to_arrow_type(schema)

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = None
            for batch in batches:
                model = model or load_model()
                results = [pa.array([], row_type)]
                for start in range(0, len(batch), batch_size):
                    results += _predict_with_error_isolation(
                        model, batch[start : start + batch_size], row_type
                    )
                yield pa.concat_arrays(results)

        # Mark the UDF nondeterministic so Spark does not copy it into a filter and evaluate it twice.
        predict_udf = F.arrow_udf(predict, schema).asNondeterministic()
        return predict_udf(
            F.struct(*(column.alias(f"input_{i}") for i, column in enumerate(inputs)))
        )

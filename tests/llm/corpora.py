"""Small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_key",
    "size",
    "count",
    "block",
    "node",
    "rest",
    "high",
    "low",
    "ticket",
    "copies",
    "label",
    "weight",
    "known",
    "best",
    "ids",
    "bin",
    "measures",
    "_hash",
    "_keys",
    "a.b",
)


def generate_text(seed: int, n_words: int, vocabulary: int = 50_000) -> str:
    """Generate random alphabetic words, deterministically for a given seed."""
    rng = Random(seed)
    numbers = (str(rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(numbers).translate(str.maketrans("0123456789", "aeioubdlmn"))


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from the rows, spread over a few partitions."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    )
    return spark.createDataFrame(table, schema).repartition(3)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential IDs starting at 0."""
    return create_df(spark, list(enumerate(texts)), "doc_id long, text string")


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows with nulls, blanks, very long texts, and duplicate IDs and rows."""
    passage = "\n".join(generate_text(seed, 12) for seed in range(4))
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \n\t\r\n", None),
        (4, passage, "a"),
        (4, passage, "a"),
        (4, generate_text(40, 30), "b"),
        (None, passage, "b"),
        (None, generate_text(41, 30), None),
        (None, None, None),
        (5, generate_text(42, 120_000), "b"),
        (6, "x" * 300_000, "b"),
        (7, "Ünï\u00a0cödé 🙂 J\u030c \x00 текст", "é"),
        (-(2**63), "one", "a"),
        (2**63 - 1, "one", "a"),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of the edge-case rows, with an extra column for each conflicting name."""
    docs = create_df(
        spark, make_edge_case_rows(), "doc_id long, text string, source string"
    )
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_empty_documents(spark: SparkSession) -> DataFrame:
    """Create an empty documents DataFrame."""
    return create_df(spark, [], "doc_id long, text string, source string")


def assert_extra_columns_preserved(rows: list) -> None:
    """Assert that every column with a conflicting name still holds its original value."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

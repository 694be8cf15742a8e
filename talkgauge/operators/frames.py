"""DataFrame helpers shared by the operators."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.functions.results import tag

# Key columns that identify a video and a chunk.
VIDEO_KEYS = ["doc_id"]
CHUNK_KEYS = ["doc_id", "chunk_no"]


def drop_nulls(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a null in any of ``cols``. Unlike ``dropna``, this is pushed down to the scan."""
    return reduce(lambda acc, name: acc.filter(F.col(name).isNotNull()), cols, df)


def filter_valid_chunk_keys(results: DataFrame) -> DataFrame:
    """Keep the result rows with a non-null ``doc_id`` and ``chunk_no``."""
    return drop_nulls(results, *CHUNK_KEYS)


def filter_valid_tags(mentions: DataFrame, *required_cols: str) -> DataFrame:
    """Add ``tag`` and keep the entity rows where it and all ``required_cols`` are non-null."""
    return drop_nulls(mentions.select("*", tag()), "tag", *required_cols)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column behind a predicate pushdown barrier, so it is evaluated once per row.

    Spark pushes a filter on a derived column below the projection and then re-evaluates the
    expression for each reference. It never pushes such a filter through the generator used here.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def explode_with_index(
    df: DataFrame, array_col: str, index_col: str, output_col: str
) -> DataFrame:
    """Explode an array column into one row per element, with its zero-based index.

    Uses an outer explode because Spark infers a size filter for a plain explode, which would
    evaluate the array twice.
    """
    exploded = df.select(
        "*", F.posexplode_outer(array_col).alias(index_col, output_col)
    )
    return exploded.filter(F.col(index_col).isNotNull())

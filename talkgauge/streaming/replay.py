"""Replay stored tables through an incremental job in batches, for backfills or dry runs."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from talkgauge.sources.stores import AppendTable
from talkgauge.workers import run_concurrently

DEFAULT_NUM_BATCHES = 2


def split_into_batches(
    df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split the rows into ``num_batches`` batches by content hash. Each row lands in exactly one batch."""
    batch_index = F.pmod(F.xxhash64(*df.columns), num_batches)
    return [df.filter(batch_index == i) for i in range(num_batches)]


def replay(
    tables: Sequence[DataFrame],
    staging_dir: str,
    start_query: Callable[..., StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Stage the tables batch by batch, running ``start_query(*streams)`` to completion after each batch."""
    spark = tables[0].sparkSession
    sources = [
        AppendTable(spark, f"{staging_dir}/{i}", df.schema.toDDL())
        for i, df in enumerate(tables)
    ]
    for i, batches in enumerate(
        zip(*(split_into_batches(df, num_batches) for df in tables), strict=True)
    ):
        writes = zip(sources, batches, strict=True)
        run_concurrently(
            spark,
            *(partial(source.append, batch, f"part-{i}") for source, batch in writes),
        )
        start_query(*(source.stream() for source in sources)).awaitTermination()

"""Storage for the three result tables that feed the dashboard: sentiment, entities and summary."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from talkgauge import schemas
from talkgauge.sources.stores import AppendTable, Storage
from talkgauge.sources.tables import read_table
from talkgauge.workers import run_concurrently


class ResultTables(NamedTuple):
    """One DataFrame for each of the three result tables."""

    sentiment: DataFrame
    entities: DataFrame
    summary: DataFrame


RESULT_SCHEMAS = {
    "sentiment": schemas.SENTIMENT_RESULTS,
    "entities": schemas.ENTITY_RESULTS,
    "summary": schemas.SUMMARY_RESULTS,
}
INDEX_TABLES = ("sentiment_index", "entity_index", "summary_index")


def read_indexes(spark: SparkSession, data_dir: str) -> ResultTables:
    """Read the three result tables from a data folder."""
    return ResultTables(*(read_table(spark, data_dir, name) for name in INDEX_TABLES))


@dataclass(frozen=True, eq=False)
class ResultStore:
    """One table per result type, with a common write path for services, loads, analyses and purges.

    ``location`` is a folder for file formats, or the table name prefix for a connector.
    """

    spark: SparkSession
    location: str
    storage: Storage = Storage()

    def path(self, name: str) -> str:
        """Return the path of the ``sentiment``, ``entities`` or ``summary`` table."""
        return f"{self.location}{'/' if self.storage.is_files else '_'}{name}"

    def table(self, name: str) -> AppendTable:
        """Return the result table with the given name."""
        return AppendTable(
            self.spark, self.path(name), RESULT_SCHEMAS[name], self.storage
        )

    def generation(self) -> int:
        """Return a version that increases whenever a table is replaced; its consumers must then start over."""
        return sum(self.table(name).generation() for name in RESULT_SCHEMAS)

    def create(self) -> None:
        """Create the three tables if they do not exist."""
        for name in RESULT_SCHEMAS:
            self.table(name).create()

    def append(self, results: ResultTables, load_id: str) -> None:
        """Append a load idempotently. A retry, even after a partial failure, writes only what is missing."""
        tasks = (
            partial(self.table(name).append, df, load_id)
            for name, df in results._asdict().items()
        )
        run_concurrently(self.spark, *tasks)

    def replace(self, results: ResultTables) -> None:
        """Overwrite all three tables. Services can continue appending afterwards."""
        tasks = (
            partial(self.table(name).replace, df)
            for name, df in results._asdict().items()
        )
        run_concurrently(self.spark, *tasks)

    def read(self) -> ResultTables:
        """Read all three tables."""
        return ResultTables(*(self.table(name).read() for name in RESULT_SCHEMAS))

    def stream(self, name: str) -> DataFrame:
        """Read one table as a stream, from the start of its current generation."""
        return self.table(name).stream()

    def register_views(self) -> ResultTables:
        """Register and return the ``sentiment``, ``entities`` and ``summary`` temporary views."""
        for name, df in self.read()._asdict().items():
            df.createOrReplaceTempView(name)
        return ResultTables(*map(self.spark.table, RESULT_SCHEMAS))

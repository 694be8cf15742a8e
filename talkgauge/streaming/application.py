"""The end-to-end pipeline: intake, topics, the three services, result tables and a report."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from talkgauge.models.summarizers import Summarizer
from talkgauge.operators import panels, reports
from talkgauge.operators.events import ENTITIES_TOPIC, SENTIMENT_TOPIC, SUMMARY_TOPIC
from talkgauge.sources.result_store import ResultStore
from talkgauge.sources.stores import AppendTable, Storage
from talkgauge.sources.topics import FolderTopics, Topics
from talkgauge.streaming import services
from talkgauge.streaming.runs import Run, Sink

_POLL_INTERVAL_SECONDS = 1

# Takes a topic name and returns a streaming DataFrame containing its records.
SubscribeFn = Callable[[str], DataFrame]


class Models(NamedTuple):
    """The models used by the three services."""

    sentiment_annotator: PipelineModel
    entity_annotator: PipelineModel
    summarizer: Summarizer


@contextmanager
def _supervise_queries() -> Iterator[list[StreamingQuery]]:
    """Collect streaming queries and await their termination. If one fails, stop all and raise."""
    queries: list[StreamingQuery] = []
    try:
        yield queries
        active = queries
        while active:
            active = [
                query
                for query in active
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def _start_services(
    subscribe: SubscribeFn, models: Models, store: ResultStore, run: Run
) -> Iterator[StreamingQuery]:
    services_by_topic = {
        SUMMARY_TOPIC: (services.start_summary_service, models.summarizer),
        ENTITIES_TOPIC: (services.start_entity_service, models.entity_annotator),
        SENTIMENT_TOPIC: (services.start_sentiment_service, models.sentiment_annotator),
    }
    for topic, (start_service, model) in services_by_topic.items():
        yield start_service(
            subscribe(topic),
            model,
            Sink(store.path(topic), store.storage),
            run.part(topic),
        )


def compute_dashboard_from_topics(
    subscribe: SubscribeFn,
    models: Models,
    store: ResultStore,
    checkpoint_dir: str,
    start: datetime = panels.DASHBOARD_START,
    end: datetime | None = None,
) -> DataFrame:
    """Process all available topic records into a store of any format, then compute its dashboard panels."""
    with _supervise_queries() as queries:
        queries.extend(_start_services(subscribe, models, store, Run(checkpoint_dir)))
    return panels.build_dashboard(*store.register_views(), start, end)


@dataclass(frozen=True)
class Application:
    """The streaming pipeline, with its ``topics``, ``results`` and checkpoints (``progress``) in one folder.

    Topics and results can be stored elsewhere, and ``storage`` sets the format of the results.
    """

    spark: SparkSession
    folder: str
    sentiment_annotator: PipelineModel
    entity_annotator: PipelineModel
    summarizer: Summarizer
    topics: Topics | None = None
    results: str | None = None
    storage: Storage = Storage()

    @property
    def store(self) -> ResultStore:
        """The store that holds the result tables."""
        return ResultStore(
            self.spark, self.results or f"{self.folder}/results", self.storage
        )

    def run(self, calls: DataFrame, trigger_interval: str | None = None) -> None:
        """Process the available intake calls, or run until stopped if ``trigger_interval`` is set.

        If one service fails, all are stopped. A rerun resumes each from its checkpoint.
        """
        run = Run(f"{self.folder}/progress", trigger_interval)
        topics = self.topics or FolderTopics(f"{self.folder}/topics")
        models = Models(
            self.sentiment_annotator, self.entity_annotator, self.summarizer
        )
        with _supervise_queries() as queries:
            queries.append(services.start_intake(calls, topics, run.part("intake")))
            if not trigger_interval:
                queries[0].awaitTermination()
            queries.extend(
                _start_services(
                    partial(topics.stream, self.spark), models, self.store, run
                )
            )

    def report(self) -> DataFrame:
        """Return each video's chunk counts by label, mention counts and longest transcript's summary."""
        results = self.store.read()
        summaries = AppendTable(
            self.spark,
            self.store.path("summary"),
            services.SUMMARY_OUTPUT_SCHEMA,
            self.storage,
        )
        n_chars = F.coalesce("transcript_chars", F.lit(0))
        longest = F.min(
            F.struct((-n_chars).alias("minus_chars"), "log_offset", "summary")
        )
        return reports.outer_join_by_video(
            reports.sentiment_counts(results.sentiment),
            reports.mention_counts(results.entities),
            summaries.read()
            .groupBy("doc_id")
            .agg(
                F.count("*").alias("n_summaries"), longest["summary"].alias("summary")
            ),
        )

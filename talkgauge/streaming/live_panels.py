"""Incrementally updated dashboards: one per video, and a global one across all videos."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkgauge.operators import panel_counts
from talkgauge.operators.frames import VIDEO_KEYS, union_by_name
from talkgauge.operators.panels import DASHBOARD_START
from talkgauge.sources.result_store import ResultTables
from talkgauge.sources.stores import UpsertTable, MergeOnReadTable, id_range_bucket
from talkgauge.sources.workspace import checkpoint
from talkgauge.streaming.live import LiveTable

PANEL_ROW_SCHEMA = (
    "panel STRING, item STRING, bucket_start BIGINT, n BIGINT, measure DOUBLE"
)

_RESULT_COLUMNS = {
    "doc_id": "BIGINT",
    "kind": "STRING",
    "ts": "TIMESTAMP",
    "chunk_no": "INT",
    "result": "ARRAY<STRING>",
    "entities": "STRING",
    "summary": "STRING",
}
_REFRESH_KIND = "refresh"


def _create_single_row_df(spark: SparkSession, **values) -> DataFrame:
    columns = (F.lit(value).alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*columns)


def _get_pending_rows(rows: DataFrame) -> DataFrame:
    """Return the latest refresh marker and all rows with a later timestamp."""
    last_refresh = (
        rows.filter(F.col("kind") == _REFRESH_KIND)
        .groupBy("kind")
        .agg(F.max("ts").alias("ts"))
    )
    return union_by_name(
        rows.filter(F.col("ts") > last_refresh.select("ts").scalar()), last_refresh
    )


class VideoPanels(LiveTable):
    """Per-video dashboard panels, covering ``since`` up to ``until`` or the current ``clock`` time.

    Each micro-batch updates running counts, from which the affected videos' panels are rebuilt without
    rescanning their history; see :mod:`~talkgauge.operators.panel_counts`. Future-dated rows are
    buffered in a separate table and counted from the first refresh after their timestamp.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        since: datetime = DASHBOARD_START,
        until: datetime | None = None,
        clock: Callable[[], datetime] = partial(datetime.now, UTC),
    ):
        video_bucket = id_range_bucket("doc_id")
        counter_group = F.struct(*panel_counts.COUNTER_GROUP_KEYS[1:])
        results_schema = ", ".join(map(" ".join, _RESULT_COLUMNS.items()))
        panels_schema = f"doc_id BIGINT, panel_rows ARRAY<STRUCT<{PANEL_ROW_SCHEMA}>>"
        self.table = UpsertTable(
            spark, f"{folder}/panels", panels_schema, VIDEO_KEYS, [video_bucket]
        )
        self.counts = MergeOnReadTable(
            spark,
            f"{folder}/counts",
            panel_counts.COUNTER_SCHEMA,
            panel_counts.add_up,
            [video_bucket, counter_group],
            panel_counts.SECTION_KEYS,
        )
        self.waiting = MergeOnReadTable(
            spark, f"{folder}/waiting", results_schema, _get_pending_rows
        )
        self.since = since
        self.until = until
        self.clock = clock

    def prepare(
        self, sentiment: DataFrame, mentions: DataFrame, summaries: DataFrame
    ) -> DataFrame:
        """Union the streams and filter to the time range, keeping future-dated rows within it.

        Summaries are always included, so they are assigned the earliest timestamp, ``since``.
        """
        streams = ResultTables(
            sentiment, mentions, summaries.withColumn("ts", F.lit(self.since))
        )
        rows = union_by_name(
            *(
                stream.withColumn("kind", F.lit(kind))
                for kind, stream in streams._asdict().items()
            )
        )
        in_range = F.col("ts").between(self.since, self.until or F.col("ts"))
        return rows.filter(F.col("doc_id").isNotNull() & in_range).select(
            *_RESULT_COLUMNS
        )

    def update(self, batch_df: DataFrame, load_id: str) -> None:
        if self.table.has_load(load_id):
            return
        self.counts.add(
            panel_counts.build_counters(self._due(batch_df, load_id)), load_id
        )
        deltas = self.counts.read_latest()
        read_counts = self.counts.read_matching
        old_panels = self._unnested(
            self.table.read_matching(panel_counts.counter_video_ids(deltas), VIDEO_KEYS)
        )
        rows = panel_counts.refresh_panels(
            deltas, old_panels, read_counts, partial(read_counts, with_latest=False)
        )
        panel_rows = F.collect_list(F.struct(*rows.drop("doc_id").columns)).alias(
            "panel_rows"
        )
        self.table.add(rows.groupBy("doc_id").agg(panel_rows), load_id)

    def read(self) -> DataFrame:
        return self._unnested(self.table.read())

    def _due(self, batch_df: DataFrame, load_id: str) -> DataFrame:
        """Return the rows that become due in this refresh, persisting its time so replays are deterministic."""
        ts = F.col("ts")
        is_marker = F.col("kind") == _REFRESH_KIND
        now = self.clock()
        marker = _create_single_row_df(
            batch_df.sparkSession, kind=_REFRESH_KIND, ts=now
        )
        # This table's reduce function scans its input twice, so checkpoint the few future-dated rows first.
        self.waiting.add(
            union_by_name(checkpoint(batch_df.filter(ts > now)), marker), load_id
        )
        pending = self.waiting.read(with_latest=False)
        markers = union_by_name(
            pending.withColumn("earlier", ts), self.waiting.read_latest()
        ).filter(is_marker)
        refresh_times = markers.agg(
            F.unix_micros(F.max("earlier")), F.unix_micros(F.max(ts))
        ).first()
        previous_ts, current_ts = (
            F.timestamp_micros(F.lit(micros).cast("long")) for micros in refresh_times
        )
        return union_by_name(
            batch_df, pending.filter(~is_marker & (ts > previous_ts))
        ).filter(ts <= current_ts)

    @staticmethod
    def _unnested(df: DataFrame) -> DataFrame:
        return df.select("doc_id", F.inline("panel_rows"))


class PooledPanels(VideoPanels):
    """A single dashboard over all results, ignoring ``doc_id``. Its panels exist even with no results."""

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return super().prepare(
            *(stream.withColumn("doc_id", F.lit(0).cast("long")) for stream in streams)
        )

    def read(self) -> DataFrame:
        return super().read().drop("doc_id")

    def _due(self, batch_df: DataFrame, load_id: str) -> DataFrame:
        placeholder = _create_single_row_df(
            batch_df.sparkSession, kind=_REFRESH_KIND, doc_id=0
        )
        return union_by_name(super()._due(batch_df, load_id), placeholder)

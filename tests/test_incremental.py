"""Tests that live table update cost scales with batch size, not with accumulated history."""

import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from talkgauge import schemas
from talkgauge.operators import panels
from talkgauge.sources.result_store import RESULT_SCHEMAS, ResultTables
from talkgauge.sources.stores import MergeOnReadTable
from talkgauge.streaming import live_panels, log_tables, result_tables
from tests.support import assert_same_rows, make_timestamp, table

CHUNKS_PER_BATCH = 2000
N_BATCHES = 20
SMALL_JOB_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}


def broadcast_results(spark, batch_no: int) -> ResultTables:
    """Build one batch of results for a long-running live video, with batches two days apart."""
    chunk_nos = range(batch_no * CHUNKS_PER_BATCH, (batch_no + 1) * CHUNKS_PER_BATCH)
    ts = make_timestamp(days=2 * batch_no)
    return ResultTables(
        table(
            spark,
            schemas.SENTIMENT_RESULTS,
            [(11, ts, chunk_no, "", ["negative"]) for chunk_no in chunk_nos],
        ),
        table(
            spark,
            schemas.ENTITY_RESULTS,
            [(11, ts, chunk_no, "", f"tag {chunk_no % 7}") for chunk_no in chunk_nos],
        ),
        table(spark, schemas.SUMMARY_RESULTS, [(11, ts, f"summary {batch_no}")]),
    )


def broadcast_records(spark, batch_no: int) -> list:
    chunk_nos = range(batch_no * CHUNKS_PER_BATCH, (batch_no + 1) * CHUNKS_PER_BATCH)
    ts = make_timestamp(days=2 * batch_no)
    payloads = {
        chunk_no: json.dumps(
            {"@timestamp": ts.isoformat(), "id": chunk_no, "message": "m"}
        )
        for chunk_no in chunk_nos
    }
    return [
        table(
            spark,
            schemas.TOPIC_RECORDS,
            [
                (chunk_no, 11, ts, payload.encode(), "sentiment")
                for chunk_no, payload in payloads.items()
            ],
        )
    ]


@pytest.mark.parametrize(
    ("kind", "inputs"),
    [
        (live_panels.VideoPanels, broadcast_results),
        (result_tables.TrendingTags, lambda *args: broadcast_results(*args)[1:2]),
        (result_tables.NegativeMentions, lambda *args: broadcast_results(*args)[1::-1]),
        (log_tables.FirstDeliveries, broadcast_records),
        (log_tables.VideoCompletion, broadcast_records),
    ],
    ids=["panels", "trending", "negative", "deliveries", "completion"],
)
def test_batch_io_and_retained_parts_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch, configure, kind, inputs
):
    configure(SMALL_JOB_SPARK_CONF)
    live_table = kind(spark, str(tmp_path))
    lookup_dfs = []
    monkeypatch.setattr(
        MergeOnReadTable,
        "_in_cells",
        lambda *args, original=MergeOnReadTable._in_cells: lookup_dfs.append(
            original(*args)
        )
        or lookup_dfs[-1],
    )

    def list_data_files() -> set[Path]:
        return set(tmp_path.rglob("*.parquet"))

    io_costs = {}
    for batch_no in range(N_BATCHES):
        files_before = list_data_files()
        lookup_dfs.clear()
        live_table.update(live_table.prepare(*inputs(spark, batch_no)), str(batch_no))
        # At 10x the history, timeline buckets are 10x wider, so the bucket count is the same.
        if batch_no + 1 in (N_BATCHES // 10, N_BATCHES):
            rows_written = sum(
                pq.read_metadata(path).num_rows
                for path in list_data_files() - files_before
            )
            io_costs[batch_no] = sum(df.count() for df in lookup_dfs), rows_written
    assert all(
        late <= 1.5 * early + 64 for early, late in zip(*io_costs.values(), strict=True)
    ), io_costs
    assert (
        max(len(list(table_dir.glob("loads-*"))) for table_dir in tmp_path.iterdir())
        <= 12
    )


@pytest.mark.parametrize(
    ("kind", "by"),
    [(live_panels.VideoPanels, ["doc_id"]), (live_panels.PooledPanels, [])],
)
def test_live_panels_match_batch_dashboard_as_rows_enter_time_range(
    spark, tmp_path, configure, kind, by
):
    configure(SMALL_JOB_SPARK_CONF)
    rng = Random(2)
    clock_times = [make_timestamp(seconds=seconds) for seconds in (10, 20, 15, 40, 50)]
    live_table = kind(
        spark, str(tmp_path), since=make_timestamp(), clock=iter(clock_times).__next__
    )

    def make_random_chunk(batch_no: int) -> tuple:
        max_position = rng.choice([5, 1500, 3_000_000][: batch_no + 1])
        position = rng.choice(
            [None, *(rng.randint(-max_position // 3, max_position) for _ in range(9))]
        )
        return (
            rng.choice([None, 0, batch_no]),
            make_timestamp(seconds=rng.randint(-3, 55)),
            position,
            "",
        )

    history = ResultTables([], [], [])
    for i in range(len(clock_times)):
        batch = ResultTables(
            [
                (
                    *make_random_chunk(i),
                    rng.sample(["positive", "negative", "other"], 2),
                )
                for _ in range(60)
            ],
            [
                (
                    *make_random_chunk(i),
                    rng.choice([None, "x" * 300, *"abcdefghijklmnop"[i:]]),
                )
                for _ in range(200)
            ],
            [
                (rng.choice([0, i, 9]), None, rng.choice([None, "a", "b", str(i)]))
                for _ in range(6)
            ],
        )
        history = ResultTables(
            *(old + new for old, new in zip(history, batch, strict=True))
        )
        live_table.update(
            live_table.prepare(
                *map(table, [spark] * 3, RESULT_SCHEMAS.values(), batch)
            ),
            str(i),
        )
        history_dfs = map(table, [spark] * 3, RESULT_SCHEMAS.values(), history)
        assert_same_rows(
            live_table.read(),
            panels.build_dashboard(
                *history_dfs, make_timestamp(), max(clock_times[: i + 1]), by
            ),
        )


def make_short_video_batch(spark, batch_no: int) -> ResultTables:
    """Build the next ten chunks for each of 600 videos, with too many distinct tags for an IN filter."""
    chunks = [
        (doc_id, make_timestamp(), 10 * batch_no + i, "")
        for doc_id in range(600)
        for i in range(10)
    ]
    return ResultTables(
        table(
            spark,
            schemas.SENTIMENT_RESULTS,
            [(*chunk, ["neutral"]) for chunk in chunks],
        ),
        table(
            spark,
            schemas.ENTITY_RESULTS,
            [(*chunk, f"tag {i}") for i, chunk in enumerate(chunks)],
        ),
        table(
            spark,
            schemas.SUMMARY_RESULTS,
            [(doc_id, make_timestamp(), "summary") for doc_id in range(600)],
        ),
    )


def rows_scanned(rows) -> int:
    """Return the number of rows read after Parquet data skipping.

    Assumes the query has a single scan and that adaptive query execution is disabled.
    """
    rows.toArrow()
    scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_refresh_lookups_total_less_than_one_full_scan_of_counters(
    spark, tmp_path, monkeypatch, configure
):
    configure(SMALL_JOB_SPARK_CONF)
    live_table = live_panels.VideoPanels(spark, str(tmp_path))
    lookup_dfs = []
    live_table.update(live_table.prepare(*make_short_video_batch(spark, 0)), "0")
    monkeypatch.setattr(
        live_table.counts,
        "_in_cells",
        lambda *args, original=live_table.counts._in_cells: lookup_dfs.append(
            original(*args)
        )
        or lookup_dfs[-1],
    )
    live_table.update(live_table.prepare(*make_short_video_batch(spark, 1)), "1")
    rows_stored = sum(
        pq.read_metadata(path).num_rows for path in tmp_path.glob("counts/*/*.parquet")
    )
    assert 0 < sum(map(rows_scanned, lookup_dfs)) < rows_stored


def test_refresh_reads_batch_twice_and_current_panels_once(
    spark, tmp_path, monkeypatch, configure
):
    configure(SMALL_JOB_SPARK_CONF)
    live_table = live_panels.VideoPanels(spark, str(tmp_path))
    live_table.update(live_table.prepare(*broadcast_results(spark, 0)), "0")
    batch_df = live_table.prepare(*broadcast_results(spark, 1))
    read_matching = live_table.table.read_matching
    n_results = spark.sparkContext.accumulator(0)
    n_videos = spark.sparkContext.accumulator(0)

    def track_rows_read(rows, accumulator):
        return rows.mapInArrow(
            lambda batches: (accumulator.add(len(batch)) or batch for batch in batches),
            rows.schema,
        )

    monkeypatch.setattr(
        live_table.table,
        "read_matching",
        lambda *args: track_rows_read(read_matching(*args), n_videos),
    )
    live_table.update(track_rows_read(batch_df, n_results), "1")
    assert (n_results.value, n_videos.value) == (2 * batch_df.count(), 1)


def test_edge_case_repeated_and_empty_batches_update_counters_stored_without_sections(
    spark, tmp_path, configure
):
    configure(SMALL_JOB_SPARK_CONF)
    chunks = [
        (doc_id, make_timestamp(), chunk_no, None)
        for doc_id in (None, 1)
        for chunk_no in (None, -1, 0, 0, 1500)
    ]
    edge_case_batch = ResultTables(
        [
            (*chunk, labels)
            for chunk in chunks
            for labels in (None, [], [None, "positive"])
        ],
        [(*chunk, tag) for chunk in chunks for tag in (None, "", "n_positions")],
        [
            (doc_id, None, text)
            for doc_id in (None, 1, 2)
            for text in (None, "", "a", "a")
        ]
        + [(3, None, None)],
    )
    batches = [
        edge_case_batch,
        ResultTables([], [], []),
        edge_case_batch,
        ResultTables([], [], [(1, None, "")] * 3),
    ]
    for batch_no, batch in enumerate(batches):
        live_table = live_panels.VideoPanels(spark, str(tmp_path))
        if batch_no == 0:
            live_table.counts._sections = []
        live_table.update(
            live_table.prepare(
                *map(table, [spark] * 3, RESULT_SCHEMAS.values(), batch)
            ),
            str(batch_no),
        )
    history_dfs = map(
        table,
        [spark] * 3,
        RESULT_SCHEMAS.values(),
        (sum(rows, []) for rows in zip(*batches)),
    )
    assert_same_rows(
        live_table.read(), panels.build_dashboard(*history_dfs, by=["doc_id"])
    )

"""Tests for table storage, the shared folder, and batch jobs that write output."""

import hashlib
import json
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from talkgauge import schemas
from talkgauge.jobs import analysis, submission, upkeep
from talkgauge.operators.enrichment import sentiment_rows
from talkgauge.operators.events import decode_topic
from talkgauge.plans import inputs, store_sql
from talkgauge.plans.events_sql import DECODED_CALLS
from talkgauge.sources import files, media, stores, workspace
from talkgauge.sources.result_store import ResultStore, read_indexes
from talkgauge.sources.stores import (
    AppendTable,
    UpsertTable,
    MergeOnReadTable,
    Storage,
    id_range_bucket,
)
from talkgauge.sources.tables import read_table
from talkgauge.streaming import services
from talkgauge.streaming.replay import split_into_batches
from talkgauge.streaming.runs import Run, Sink
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    run_sql,
    table,
)

ID_VALUE_SCHEMA = "id BIGINT, value STRING"


def inject_failure(rows):
    return rows.withColumn(rows.columns[0], F.raise_error("interrupted").cast("long"))


def test_list_names_returns_folder_entries(spark, tmp_path):
    assert (
        files.list_names(spark, str(tmp_path))
        == files.list_names(spark, f"{tmp_path}/absent")
        == []
    )
    names = ["[x]", "a, b", "load=1%2F"]
    for name in names:
        (tmp_path / name).mkdir()
    assert files.list_names(spark, str(tmp_path)) == names


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    target = AppendTable(spark, str(tmp_path), ID_VALUE_SCHEMA)
    df = table(spark, ID_VALUE_SCHEMA, [(1, "a"), (1, "a")])
    with pytest.raises(PySparkException):
        target.append(inject_failure(df), "day 1/a")
    assert target.read().count() == 0
    assert [target.append(df, load_id) for load_id in ("day 1/a", "day 1/a", "2")] == [
        True,
        False,
        True,
    ]
    assert target.read().count() == spark.read.parquet(str(tmp_path)).count() == 4


def least(rows):
    return rows.groupBy("id").agg(F.min("value").alias("value"))


def test_merge_on_read_load_writes_only_incoming_rows(spark, tmp_path):
    target = MergeOnReadTable(
        spark, str(tmp_path), ID_VALUE_SCHEMA, least, [id_range_bucket("id", 10)]
    )
    target.add(
        table(
            spark, ID_VALUE_SCHEMA, [(1, "old"), (2, "old"), (11, "old"), (None, "old")]
        ),
        "first",
    )
    for value in ("new", "ignored"):
        target.add(
            table(spark, ID_VALUE_SCHEMA, [(1, value), (21, value), (None, value)]),
            "second",
        )
    new_rows = [(1, "new"), (21, "new"), (None, "new")]
    assert_same_rows(target.read_latest(), new_rows)
    assert_same_rows(target.read(), [*new_rows, (2, "old"), (11, "old")])
    previous_df = target.read_matching(target.read_latest(), ["id"], with_latest=False)
    assert_same_rows(previous_df, [(1, "old"), (None, "old")])


def test_compaction_deletes_only_parts_written_by_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "PARTS_PER_MERGE", 2)
    MergeOnReadTable(spark, str(tmp_path), ID_VALUE_SCHEMA).add(
        table(spark, ID_VALUE_SCHEMA, [(0, "a")]), "earlier run"
    )
    (previous_run_part,) = tmp_path.iterdir()
    target = MergeOnReadTable(spark, str(tmp_path), ID_VALUE_SCHEMA)
    for i in range(1, 12):
        target.add(table(spark, ID_VALUE_SCHEMA, [(i, "a")]), str(i))
    assert_same_rows(target.read(), [(i, "a") for i in range(12)])
    part_ranges = sorted(
        tuple(map(int, path.name.split("-")[1:3])) for path in tmp_path.iterdir()
    )
    assert part_ranges == [
        (1, 1),
        (1, 8),
        (9, 9),
        (9, 10),
        (10, 10),
        (11, 11),
        (12, 12),
    ]
    assert str(previous_run_part) in target.superseded()


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"])
    df = table(spark, ID_VALUE_SCHEMA, [(1, "a")])
    target.add(df, "first")
    with pytest.raises(PySparkException):
        target.add(inject_failure(df), "second")
    assert_same_rows(target.read(), df)
    target.add(table(spark, ID_VALUE_SCHEMA, [(1, "b")]), "second")
    assert_same_rows(target.read(), [(1, "b")])


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_streaming_writes_backfills_and_purges_share_one_store(
    spark, odd_dir, tmp_path, file_format
):
    store = ResultStore(spark, f"{tmp_path}/store", Storage(file_format))
    annotator = inputs.lexicon_annotator(spark, odd_dir)
    backfill = read_indexes(spark, odd_dir)
    source_table = AppendTable(spark, f"{tmp_path}/topic", schemas.TOPIC_RECORDS)

    def process_batch(records, load_id):
        source_table.append(records, load_id)
        sink = Sink(store.path("sentiment"), store.storage)
        run = Run(f"{tmp_path}/progress")
        services.start_sentiment_service(
            source_table.stream(), annotator, sink, run
        ).awaitTermination()
        return sentiment_rows(decode_topic(records, "sentiment"), annotator).select(
            backfill.sentiment.columns
        )

    first_batch, second_batch = split_into_batches(
        read_table(spark, odd_dir, "topic_records")
    )
    expected = process_batch(first_batch, "early").union(backfill.sentiment)
    store.append(backfill, "backfill")
    assert_same_rows(store.read().sentiment, expected)

    purge_requests = table(
        spark, "doc_id BIGINT, requested_at TIMESTAMP", [(4, make_timestamp(days=-1))]
    )
    assert (
        upkeep.purge_videos(store.read(), purge_requests, make_timestamp(), store)
        .first()
        .n_removed
        > 0
    )
    expected = expected.filter("NOT doc_id <=> 4").union(
        process_batch(second_batch, "late")
    )
    store.append(backfill, "backfill")
    assert_same_rows(store.register_views().sentiment, expected)

    replica = Sink(f"{tmp_path}/followed")
    replica.append(
        store.stream("sentiment"), lambda rows: rows, Run(f"{tmp_path}/follower")
    ).awaitTermination()
    assert_same_rows(
        AppendTable(spark, replica.target, schemas.SENTIMENT_RESULTS).read(), expected
    )


def test_read_rejects_incompatible_folder_layout(spark, tmp_path):
    table(spark, ID_VALUE_SCHEMA, [(1, "a")]).write.parquet(f"{tmp_path}/plain")
    with pytest.raises(ValueError, match="another layout"):
        AppendTable(spark, f"{tmp_path}/plain", ID_VALUE_SCHEMA).read()


def test_retry_completes_interrupted_result_load(spark, odd_dir, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    results = read_indexes(spark, odd_dir)
    store.create()
    assert [df.count() for df in store.read()] == [0, 0, 0]
    with pytest.raises(PySparkException):
        store.append(
            results._replace(entities=inject_failure(results.entities)), "load"
        )
    store.append(results, "load")
    store.register_views()
    for view, df in results._asdict().items():
        assert_same_rows(spark.table(view), df)


def test_work_folders_are_under_configured_checkpoint_dir(spark):
    assert workspace.new_work_folder_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_materialize_resets_join_size_estimate(spark):
    df = spark.range(1000)
    for _ in range(3):
        df = workspace.materialize(df.join(df, "id").join(df, "id"), "joined")
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_read_table_repartitions_only_tables_with_few_row_groups(
    spark, small_dir, tmp_path
):
    parallelism = spark.sparkContext.defaultParallelism
    events_df = read_table(spark, small_dir, "ingest_events")
    events_df.repartition(parallelism).write.parquet(
        f"{tmp_path}/ingest_events.parquet"
    )
    multi_file_df = read_table(spark, str(tmp_path), "ingest_events")
    assert read_table(spark, str(tmp_path), "ingest_events", "event_id").sameSemantics(
        multi_file_df
    )
    assert (
        read_table(spark, small_dir, "ingest_events", "event_id").rdd.getNumPartitions()
        == parallelism
    )


def test_rerunning_analysis_overwrites_results(spark, small_dir, tmp_path):
    transcripts = inputs.read_transcripts(spark, small_dir)
    models = inputs.lexicon_annotator(spark, small_dir), inputs.gazetteer_annotator(
        spark, small_dir
    )
    initial_rows = analysis.analyze_corpus(
        transcripts, str(tmp_path), *models
    ).collect()
    rerun_df = analysis.analyze_corpus(
        transcripts.filter(f"doc_id <> {initial_rows[0].doc_id}"),
        str(tmp_path),
        *models,
    )
    assert_same_rows(rerun_df, initial_rows[1:])


@pytest.mark.parametrize(
    "merge, source, statement",
    [
        (upkeep.merge_sentiment, "sentiment_index", store_sql.UPSERT_SENTIMENT_RESULTS),
        (upkeep.merge_mentions, "entity_index", store_sql.REPLACE_REANALYSED_MENTIONS),
    ],
    ids=["sentiment", "mentions"],
)
def test_merge_is_idempotent_and_order_independent(
    spark, odd_dir, tmp_path, merge, source, statement
):
    batches = split_into_batches(read_table(spark, odd_dir, source), 3)
    for batch_id in (2, 0, 2, 1):
        merged_df = merge(batches[batch_id], str(tmp_path), str(batch_id))
    assert_matches_sql(merged_df, odd_dir, statement)


def test_dropped_events_are_quarantined_with_their_body(spark, odd_dir, tmp_path):
    upkeep.audit_intake(
        read_table(spark, odd_dir, "ingest_events"), str(tmp_path), "audit"
    )
    quarantined_df = spark.read.parquet(str(tmp_path))
    expected = run_sql(
        odd_dir,
        f"SELECT event_id, body FROM {DECODED_CALLS} WHERE coalesce(text, '') = ''",
    )
    assert_same_rows(quarantined_df.select("event_id", "body"), expected)
    assert {row.reason for row in quarantined_df.collect()} == {
        "no_body",
        "not_object",
        "no_message",
    }


def test_audio_checksums_cover_only_complete_nonempty_files(spark, tmp_path):
    rows = [
        ("1.mp3", b"\x00\xff"),
        ("2.mp3", b""),
        ("3.part", b"x"),
        ("../talk.mp3", b"y"),
        ("4.mp3", None),
    ]
    media.write_audio(
        table(spark, "file_name STRING, audio BINARY", rows), f"{tmp_path}/media"
    )
    expected = [(1, "1.mp3", b"\x00\xff"), (None, "talk.mp3", b"y")]
    assert_same_rows(
        media.compute_audio_checksums(spark, f"{tmp_path}/media"),
        [
            (doc_id, name, len(audio), hashlib.sha256(audio).hexdigest())
            for doc_id, name, audio in expected
        ],
    )


def test_task_retries_do_not_duplicate_rows_or_files(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    df = spark.range(20, numPartitions=4).selectExpr("id", "string(id) AS value")
    flaky_df = df.mapInArrow(fail_first_attempt, ID_VALUE_SCHEMA)
    target = AppendTable(spark, f"{tmp_path}/table", ID_VALUE_SCHEMA)
    target.append(flaky_df, "load")
    assert_same_rows(target.read(), df)
    audio_df = flaky_df.selectExpr(
        "value || '.mp3' AS file_name", "binary(value) AS audio"
    )
    media.write_audio(audio_df, f"{tmp_path}/media")
    assert_same_rows(
        media.scan_audio(spark, f"{tmp_path}/media").selectExpr(
            "doc_id", "string(audio)"
        ),
        df,
    )


def test_submit_reports_failures_and_writes_events_exactly_once(spark, tmp_path):
    rows = [
        (1, "tiny", "a/Talk.mp4"),
        (2, "tiny", "a/Noise.mp4"),
        (3, "tiny", None),
        (4, "big", "a/b"),
    ]
    requests = table(spark, "doc_id BIGINT, model_size STRING, audio_path STRING", rows)
    audio_df = table(
        spark,
        "doc_id BIGINT, audio BINARY",
        [(1, b"hello  there"), (2, b"\xff"), (3, b"x")],
    )

    def load_without_weights(size):
        raise FileNotFoundError("no weights")

    with pytest.raises(PySparkException, match="Cannot load the tiny recogniser"):
        submission.submit(
            requests, audio_df, load_without_weights, str(tmp_path), "one"
        )
    for _ in range(2):
        responses = submission.submit(
            requests, audio_df, lambda size: bytes.decode, str(tmp_path), "one"
        )
    statuses = {2: "failed", 3: "no_audio", 4: "bad_size"}
    failures = [
        (doc_id, status, None, None, None) for doc_id, status in statuses.items()
    ]
    assert_same_rows(responses, [(1, "done", "Talk.mp3", 12, 2), *failures])
    lines = [
        line
        for path in tmp_path.glob("landing/*/*.json")
        for line in path.read_text().splitlines()
    ]
    assert list(map(json.loads, lines)) == [
        {"doc_id": 1, "message": "hello  there", "isFullText": 1},
        {"doc_id": 1, "id": 0, "message": "hello there", "isFullText": 0},
    ]

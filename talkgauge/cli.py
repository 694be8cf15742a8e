"""The command line: ``python -m talkgauge <command> ...``, or the same through ``spark-submit``."""

import argparse
from collections.abc import Sequence
from datetime import UTC, datetime
from pkgutil import resolve_name

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from talkgauge import schemas
from talkgauge.jobs import analysis, submission, upkeep
from talkgauge.models import annotators, entities, pretrained, summarizers
from talkgauge.models.annotators import load_or_build_annotator
from talkgauge.models.chat_services import ChatEndpoint, LiveService
from talkgauge.models.sentiment import fit_sentiment_annotator
from talkgauge.operators import evaluation, events, panels, passages
from talkgauge.operators.frames import VIDEO_KEYS
from talkgauge.plans.catalog import named_queries
from talkgauge.session import build_session
from talkgauge.sources import files, landing, media
from talkgauge.sources.result_store import ResultStore
from talkgauge.sources.stores import Storage
from talkgauge.sources.topics import FolderTopics, open_topics
from talkgauge.streaming import live_panels, log_tables, result_tables, services
from talkgauge.streaming.application import Application
from talkgauge.streaming.runs import Run, Sink

Arguments = argparse.Namespace

_TABLE_ANNOTATORS = {
    "lexicon": annotators.sentiment_annotator,
    "gazetteer": annotators.entity_annotator,
    "sentiment-results": lambda rows: fit_sentiment_annotator(
        evaluation.filter_single_label_rows(rows)
    ),
    "annotated-chunks": entities.fit_entity_annotator,
}
_NETWORK_ANNOTATORS = {
    "sentiment-network": pretrained.pretrained_sentiment_annotator,
    "entity-network": pretrained.pretrained_entity_annotator,
}
_RESULT_CONSUMERS = {
    "panels": (live_panels.VideoPanels, ("sentiment", "entities", "summary")),
    "pooled-panels": (live_panels.PooledPanels, ("sentiment", "entities", "summary")),
    "hourly-sentiment": (result_tables.HourlySentiment, ("sentiment",)),
    "trending-tags": (result_tables.TrendingTags, ("entities",)),
    "latest-summaries": (result_tables.LatestSummaries, ("summary",)),
    "negative-mentions": (result_tables.NegativeMentions, ("entities", "sentiment")),
}
_TOPIC_CONSUMERS = {
    "completion": log_tables.VideoCompletion,
    "first-deliveries": log_tables.FirstDeliveries,
}


def _time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_summarizer(args: Arguments) -> summarizers.Summarizer:
    if args.summarizer == "extractive":
        return summarizers.ExtractiveSummarizer()
    if not (args.summary_model and args.key_variable):
        raise SystemExit(
            "A hosted summarizer needs --summary-model and --key-variable."
        )
    endpoint = ChatEndpoint(args.summarizer, args.summary_model, args.key_variable)
    return summarizers.HostedSummarizer(LiveService(endpoint))


def _load_annotators(spark: SparkSession, args: Arguments) -> list[PipelineModel]:
    return [
        load_or_build_annotator(spark, path)
        for path in (args.sentiment_model, args.entity_model)
    ]


def _build_storage(args: Arguments) -> Storage:
    return Storage(args.format, dict(option.split("=", 1) for option in args.option))


def _open_result_store(
    spark: SparkSession, args: Arguments, location: str | None = None
) -> ResultStore:
    return ResultStore(spark, location or args.results, _build_storage(args))


def _run_streaming_service(
    spark: SparkSession, args: Arguments, topic: str, start, model
) -> None:
    records = open_topics(args.topics).stream(spark, topic)
    sink = Sink(args.target, _build_storage(args))
    start(records, model, sink, Run(args.progress, args.every)).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query over a data folder."""
    return named_queries()[args.name](spark, args.data)


def build_annotator(spark: SparkSession, args: Arguments) -> None:
    """Build or train a sentiment or entity annotator, and save it to a new folder."""
    if files.exists(spark, args.model):
        raise SystemExit(f"{args.model} already exists.")

    def build() -> PipelineModel:
        if args.kind in _NETWORK_ANNOTATORS:
            return _NETWORK_ANNOTATORS[args.kind](
                files.qualify_path(spark, args.source)
            )
        return _TABLE_ANNOTATORS[args.kind](spark.read.parquet(args.source))

    load_or_build_annotator(spark, args.model, build)


def submit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Transcribe the requests' audio files, and write their events to <folder>/landing."""
    requests = spark.read.parquet(args.requests)
    audio = media.scan_audio(spark, args.media)
    return submission.submit(
        requests, audio, resolve_name(args.recogniser), args.folder, args.id
    )


def analyze(spark: SparkSession, args: Arguments) -> DataFrame:
    """Analyse a table of transcripts in one batch, store the results and report per video."""
    transcripts = spark.read.schema(schemas.TRANSCRIPTS).parquet(args.transcripts)
    models = *_load_annotators(spark, args), _build_summarizer(args)
    return analysis.analyze_corpus(transcripts, args.results, *models)


def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the intake and the three services on a landing folder, and report per video."""
    topics = open_topics(args.topics) if args.topics else None
    models = *_load_annotators(spark, args), _build_summarizer(args)
    application = Application(
        spark, args.folder, *models, topics, args.results, _build_storage(args)
    )
    application.run(landing.stream_intake_calls(spark, args.landing), args.every)
    return application.report()


def intake(spark: SparkSession, args: Arguments) -> None:
    """Publish the events of a landing folder to their topics."""
    calls = landing.stream_intake_calls(spark, args.landing)
    topics = open_topics(args.topics)
    services.start_intake(
        calls, topics, Run(args.progress, args.every)
    ).awaitTermination()


def sentiment_service(spark: SparkSession, args: Arguments) -> None:
    """Label the chunks of the sentiment topic."""
    model = load_or_build_annotator(spark, args.model)
    _run_streaming_service(
        spark, args, events.SENTIMENT_TOPIC, services.start_sentiment_service, model
    )


def entity_service(spark: SparkSession, args: Arguments) -> None:
    """Find the mentions in the chunks of the entities topic."""
    model = load_or_build_annotator(spark, args.model)
    _run_streaming_service(
        spark, args, events.ENTITIES_TOPIC, services.start_entity_service, model
    )


def summary_service(spark: SparkSession, args: Arguments) -> None:
    """Summarise the transcripts of the summary topic."""
    _run_streaming_service(
        spark,
        args,
        events.SUMMARY_TOPIC,
        services.start_summary_service,
        _build_summarizer(args),
    )


def archive(spark: SparkSession, args: Arguments) -> None:
    """Copy all topics to folders that outlive the message log."""
    records = open_topics(args.topics).stream(spark, *events.TOPICS)
    schedule = Run(args.progress, args.every)
    log_tables.start_archive(
        records, FolderTopics(args.target), schedule
    ).awaitTermination()


def follow(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep a live table current from a result store, the topics or the landing folder."""
    generation = 0
    if args.table in _RESULT_CONSUMERS:
        kind, names = _RESULT_CONSUMERS[args.table]
        store = _open_result_store(spark, args, args.source)
        generation = store.generation()
        streams = map(store.stream, names)
    elif args.table in _TOPIC_CONSUMERS:
        kind = _TOPIC_CONSUMERS[args.table]
        streams = [open_topics(args.source).stream(spark, *events.TOPICS)]
    else:
        kind = log_tables.IngestSessions
        streams = [landing.stream_intake_calls(spark, args.source)]
    # What a purge has removed must leave the live table too, so that is built anew.
    table = kind(spark, f"{args.target}/{generation}")
    table.start(
        Run(args.progress, args.every).part(str(generation)), *streams
    ).awaitTermination()
    return table.read()


def dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute the eight panels of a result store."""
    by = VIDEO_KEYS if args.per_video else ()
    return panels.build_dashboard(
        *_open_result_store(spark, args).read(), args.start, args.end, by
    )


def search(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find the stored passages that best match some words."""
    return passages.search_passages(
        _open_result_store(spark, args).read().sentiment, args.words
    )


def export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write one JSON report per video of a result store to a new folder."""
    return upkeep.export_reports(_open_result_store(spark, args).read(), args.target)


def purge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clear the videos requested before a time out of a result store, or copy it without them."""
    results = _open_result_store(spark, args).read()
    requests = spark.read.parquet(args.requests)
    return upkeep.purge_videos(
        results, requests, args.before, _open_result_store(spark, args, args.target)
    )


_STORAGE_COMMANDS = (
    run,
    sentiment_service,
    entity_service,
    summary_service,
    follow,
    dashboard,
    search,
    export,
    purge,
)
_OPTIONS = {
    "--data": "a folder of <table>.parquet",
    "--results": "the folder of a result store, or a connector's prefix for its tables",
    "--landing": "a folder of JSON events",
    "--topics": "a folder of topics, or kafka://host:port",
    "--source": "what to read",
    "--target": "where to write",
    "--folder": "the folder under which the job keeps everything",
    "--progress": "the folder from which a restart resumes",
    "--model": "the folder of a saved annotator",
    "--sentiment-model": "the folder of a saved sentiment annotator",
    "--entity-model": "the folder of a saved entity annotator",
    "--summarizer": "'extractive', or the URL of a chat-completions service",
    "--transcripts": "a Parquet table of doc_id, transcribed_at and text",
    "--requests": "a Parquet table of video requests",
    "--media": "a folder of <doc_id>.mp3",
    "--recogniser": "module:function that takes a model size and returns a bytes-to-text function",
    "--id": "a name for this submission; repeating it does no work twice",
}


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(
        "talkgauge", description="Transcript analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *required: str) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        own = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        own.set_defaults(action=action)
        for option in required:
            own.add_argument(option, required=True, help=_OPTIONS[option])
        if "--progress" in required or action is run:
            own.add_argument(
                "--every", help="keep running at this interval, as in '10 seconds'"
            )
        if action in _STORAGE_COMMANDS:
            own.add_argument(
                "--format",
                default="parquet",
                help="the format or connector of the results",
            )
            own.add_argument(
                "--option", action="append", default=[], help="key=value for it"
            )
        if "--summarizer" in required:
            own.add_argument("--summary-model", help="the hosted model's name")
            own.add_argument(
                "--key-variable", help="the environment variable that holds its key"
            )
        return own

    command(query, "--data").add_argument("name", choices=sorted(named_queries()))
    command(build_annotator, "--source", "--model").add_argument(
        "kind", choices=[*_TABLE_ANNOTATORS, *_NETWORK_ANNOTATORS]
    )
    command(submit, "--requests", "--media", "--recogniser", "--folder", "--id")
    models = "--sentiment-model", "--entity-model", "--summarizer"
    command(analyze, "--transcripts", "--results", *models)
    run_options = command(run, "--landing", "--folder", *models)
    for option in ("--topics", "--results"):
        run_options.add_argument(option, help=_OPTIONS[option])
    command(intake, "--landing", "--topics", "--progress")
    needs = {
        sentiment_service: "--model",
        entity_service: "--model",
        summary_service: "--summarizer",
    }
    for action, model in needs.items():
        command(action, "--topics", "--target", "--progress", model)
    command(archive, "--topics", "--target", "--progress")
    command(follow, "--source", "--target", "--progress").add_argument(
        "table", choices=[*_RESULT_CONSUMERS, *_TOPIC_CONSUMERS, "sessions"]
    )
    panel_options = command(dashboard, "--results")
    panel_options.add_argument("--start", type=_time, default=panels.DASHBOARD_START)
    panel_options.add_argument("--end", type=_time)
    panel_options.add_argument("--per-video", action="store_true")
    command(search, "--results").add_argument("words", nargs="+")
    command(export, "--results", "--target")
    purge_options = command(purge, "--results", "--requests")
    purge_options.add_argument("--before", type=_time, required=True)
    purge_options.add_argument(
        "--target", help="another store to fill, leaving this one as it is"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Its result, if it has one, is written to ``--output`` or else previewed."""
    args = build_parser().parse_args(argv)
    result = args.action(spark or build_session(master=args.master), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)

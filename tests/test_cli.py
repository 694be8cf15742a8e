"""CLI tests, including an end-to-end run from audio files to the dashboard."""

import shlex

import pytest

from talkgauge.cli import main
from talkgauge.plans import dashboard_sql
from tests.support import assert_matches_sql, assert_same_rows, make_timestamp, table


@pytest.fixture
def command(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``@`` to the test's temporary directory."""
    return lambda command_line: main(
        shlex.split(command_line.replace("@", f"{tmp_path}/")), spark
    )


def load_recogniser(size: str):
    return bytes.decode


def test_query_command_writes_output_or_prints_preview(
    spark, command, odd_dir, tmp_path, capsys
):
    command(f"--output @out query top_tags --data {odd_dir}")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), odd_dir, dashboard_sql.TOP_TAGS
    )
    command(f"query top_tags --data {odd_dir}")
    assert "Rome" in capsys.readouterr().out


def test_end_to_end_from_audio_files_to_dashboard(spark, command, odd_dir, tmp_path):
    (tmp_path / "media").mkdir()
    (tmp_path / "media" / "7.mp3").write_text(
        "Ada saw Rome. It was good." + " so" * 9 + " Bad Rome!"
    )
    schema = (
        "doc_id BIGINT, requested_at TIMESTAMP, model_size STRING, audio_path STRING"
    )
    table(spark, schema, [(7, make_timestamp(), "tiny", "Trip.mp4")]).write.parquet(
        f"{tmp_path}/requests"
    )

    command(
        f"build-annotator lexicon --source {odd_dir}/sentiment_lexicon.parquet --model @moods"
    )
    command(
        f"build-annotator gazetteer --source {odd_dir}/entity_gazetteer.parquet --model @names"
    )
    recogniser_option = f"--recogniser {__name__}:load_recogniser"
    command(
        f"submit --requests @requests --media @media {recogniser_option} --folder @in --id first"
    )
    command("intake --landing @in/landing --topics @topics --progress @p/intake")
    for service, name, model_option in [
        ("sentiment", "sentiment", "--model @moods"),
        ("entity", "entities", "--model @names"),
        ("summary", "summary", "--summarizer extractive"),
    ]:
        command(
            f"{service}-service --topics @topics --target @results/{name} --progress @p/{name} {model_option}"
        )
    command(
        "--output @status follow completion --source @topics --target @live/c --progress @p/c"
    )
    command(
        "--output @alerts follow negative-mentions --source @results --target @live/n --progress @p/n"
    )
    command("--output @panels dashboard --results @results")
    command("export --results @results --target @reports")
    retention_options = "--requests @requests --before 2025-01-01"
    command(
        f"--output @purged purge --results @results {retention_options} --target @kept"
    )

    def read_output(name: str):
        return spark.read.parquet(f"{tmp_path}/{name}")

    assert_same_rows(read_output("status"), [(7, 2, 2, 2, "complete")])
    assert_same_rows(read_output("alerts").drop("ts"), [(7, 1, "Rome")])
    medians_df = (
        read_output("panels")
        .filter("panel = 'tag_median_position'")
        .select("item", "n", "measure")
    )
    assert_same_rows(medians_df, [("Rome", 2, 0.5), ("Ada", 1, 0.0)])
    assert spark.read.json(f"{tmp_path}/reports").first().top_tags == ["Rome", "Ada"]
    assert_same_rows(
        read_output("purged").select("n_removed", "n_kept"), [(2, 0), (3, 0), (1, 0)]
    )


def test_hosted_summarizer_exits_when_required_options_are_missing(command):
    with pytest.raises(SystemExit, match="--key-variable"):
        command(
            "summary-service --topics @t --target @r --progress @p --summarizer https://writer.example"
        )

"""Live tables maintained incrementally from the sentiment, entity and summary results."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkgauge import schemas
from talkgauge.functions import results as R
from talkgauge.functions.times import to_microseconds, period_start
from talkgauge.operators import panels
from talkgauge.operators.frames import union_by_name, filter_valid_tags
from talkgauge.operators.summaries import latest_summaries
from talkgauge.sources.stores import (
    AppendTable,
    UpsertTable,
    MergeOnReadTable,
    id_range_bucket,
    time_range_bucket,
)
from talkgauge.streaming.live import LiveTable


class HourlySentiment(LiveTable):
    """Label counts per UTC hour of ingest time."""

    SCHEMA = "hour_start TIMESTAMP, n_rows BIGINT, n_positive BIGINT, n_neutral BIGINT, n_negative BIGINT"

    def __init__(self, spark: SparkSession, folder: str):
        def sum_counts(df: DataFrame) -> DataFrame:
            return panels.sum_by_group(
                df, ["hour_start"], ["n_rows", *R.LABEL_COUNT_COLUMNS]
            )

        self.table = MergeOnReadTable(spark, folder, self.SCHEMA, sum_counts)

    def prepare(self, sentiment: DataFrame) -> DataFrame:
        hour_start = period_start(F.col("ts"), timedelta(hours=1)).alias("hour_start")
        timestamped_df = sentiment.filter(F.col("ts").isNotNull())
        return timestamped_df.select(
            hour_start, F.lit(1).alias("n_rows"), *R.label_flags()
        )


class TrendingTags(LiveTable):
    """The top ``k`` tags per sliding period, with each tag's count in the previous period as ``n_before``.

    Periods overlap, so counts are stored once per step. Each batch re-ranks only the periods it affects.
    """

    LISTED = "tag STRING, tag_rank INT, n BIGINT, n_before BIGINT"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        step: timedelta = timedelta(hours=6),
        steps_per_period: int = 4,
        k: int = panels.TOP_TAGS,
    ):
        def sum_counts(df: DataFrame) -> DataFrame:
            return panels.sum_by_group(df, ["step_start", "tag"], ["n"])

        counts_schema = "step_start TIMESTAMP, tag STRING, n BIGINT"
        ranks_schema = f"period_start TIMESTAMP, listed ARRAY<STRUCT<{self.LISTED}>>"
        self.counts = MergeOnReadTable(
            spark, f"{folder}/counts", counts_schema, sum_counts, [F.col("step_start")]
        )
        self.table = UpsertTable(
            spark, f"{folder}/ranks", ranks_schema, ["period_start"]
        )
        self.step = step
        self.steps_per_period = steps_per_period
        self.k = k

    def prepare(self, mentions: DataFrame) -> DataFrame:
        step_start = period_start(F.col("ts"), self.step).alias("step_start")
        return filter_valid_tags(mentions, "ts").select(
            step_start, "tag", F.lit(1).alias("n")
        )

    def update(self, batch: DataFrame, load_id: str) -> None:
        self.counts.add(batch, load_id)
        updated_steps = self.counts.read_latest().select("step_start").distinct()
        periods = (
            self._reach(updated_steps, "step_start", "period_start", -1)
            .select("period_start")
            .distinct()
        )
        period_steps = self._reach(periods, "period_start", "step_start", 1)
        in_current_period = F.col("steps_in") >= 0
        counts = (
            self.counts.read_matching(period_steps, ["step_start"])
            .join(period_steps, "step_start")
            .groupBy("period_start", "tag")
            .agg(
                F.sum(F.when(in_current_period, F.col("n"))).alias("n"),
                F.sum(F.when(in_current_period, 0).otherwise(F.col("n"))).alias(
                    "n_before"
                ),
            )
        )
        ranked_df = panels.top_k_by_count(
            counts.filter(F.col("n") > 0), ["period_start"], self.k
        )
        top_tags = F.collect_list(F.struct("tag", "tag_rank", "n", "n_before")).alias(
            "listed"
        )
        self.table.add(ranked_df.groupBy("period_start").agg(top_tags), load_id)

    def read(self) -> DataFrame:
        return self.table.read().select("period_start", F.inline("listed"))

    def _reach(
        self, df: DataFrame, input_col: str, output_col: str, sign: int
    ) -> DataFrame:
        """Explode rows into (period, step) pairs. A period uses its own steps and the previous period's."""
        step_offset = F.explode(
            F.sequence(F.lit(-self.steps_per_period), F.lit(self.steps_per_period - 1))
        )
        shifted_ts = F.timestamp_micros(
            F.unix_micros(input_col)
            + F.col("steps_in").cast("long") * sign * to_microseconds(self.step)
        )
        return df.withColumn("steps_in", step_offset).withColumn(output_col, shifted_ts)


class LatestSummaries(LiveTable):
    """The latest non-empty summary per video. A late-arriving older summary does not overwrite it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = MergeOnReadTable(
            spark, folder, schemas.SUMMARY_RESULTS, latest_summaries
        )

    def prepare(self, summaries: DataFrame) -> DataFrame:
        return summaries.select("doc_id", "ts", "summary")


class NegativeMentions(LiveTable):
    """One alert per tag mentioned in a negative chunk, regardless of which result arrives first.

    An event's entity and sentiment results share the same ``ts``. Join state is bucketed by that time
    and by video, so a batch is joined only against the few minutes of history that its events fall in.
    """

    SCHEMA = "doc_id BIGINT, chunk_no INT, ts TIMESTAMP, tag STRING"
    EVENT = ("doc_id", "chunk_no", "ts")

    def __init__(self, spark: SparkSession, folder: str):
        buckets = time_range_bucket("ts"), id_range_bucket("doc_id")
        self.table = AppendTable(spark, f"{folder}/alerts", self.SCHEMA)
        self.seen = MergeOnReadTable(
            spark, f"{folder}/seen", self.SCHEMA, lambda df: df.distinct(), buckets
        )

    def prepare(self, mentions: DataFrame, sentiment: DataFrame) -> DataFrame:
        """Union the tagged mentions with the negative chunks, which get a null tag."""
        negatives = (
            panels.filter_by_label(sentiment, R.NEGATIVE).select(*self.EVENT).dropna()
        )
        return union_by_name(
            filter_valid_tags(mentions, *self.EVENT).select(*self.EVENT, "tag"),
            negatives,
        )

    def update(self, batch: DataFrame, load_id: str) -> None:
        self.seen.add(batch, load_id)
        new_df = self.seen.read_latest()
        tag = F.col("tag")
        history_df = self.seen.read_matching(new_df, self.EVENT, with_latest=False)
        all_df = union_by_name(new_df, history_df.withColumn("is_old", F.lit(True)))
        is_new = F.count("is_old") == 0
        mentions = (
            all_df.filter(tag.isNotNull())
            .groupBy(*self.EVENT, tag)
            .agg(is_new.alias("new_mention"))
        )
        negatives = (
            all_df.filter(tag.isNull())
            .groupBy(*self.EVENT)
            .agg(is_new.alias("new_label"))
        )
        matches = mentions.join(negatives, list(self.EVENT))
        self.table.append(
            matches.filter(F.col("new_mention") | F.col("new_label")), load_id
        )

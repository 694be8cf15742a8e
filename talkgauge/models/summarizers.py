"""Transcript summarizers: one extractive and one backed by a hosted language model."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkgauge.functions.chat import SUMMARY_INSTRUCTION, build_summary_request
from talkgauge.functions.extracts import MAX_SUMMARY_CHARS, extractive_summary
from talkgauge.models.chat_services import ChatService
from talkgauge.operators.summaries import parse_replies


class Summarizer(Protocol):
    """Interface used by the summary jobs."""

    def summarize(self, transcripts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``summary``, which is null if unavailable. All rows are preserved."""


@dataclass(frozen=True)
class ExtractiveSummarizer:
    """Selects the top-ranked sentences from each transcript. Requires no model or network access."""

    max_chars: int = MAX_SUMMARY_CHARS

    def summarize(self, transcripts: DataFrame) -> DataFrame:
        summary = extractive_summary(F.col("text"), self.max_chars)
        return transcripts.withColumn("summary", summary).drop("text")


@dataclass(frozen=True)
class HostedSummarizer:
    """Sends each transcript with the instruction to a chat service and records the call's ``outcome``.

    A failed call produces a null summary without failing the job. Null or empty text is not sent.
    """

    service: ChatService
    instruction: str = SUMMARY_INSTRUCTION

    def summarize(self, transcripts: DataFrame) -> DataFrame:
        text, has_text = F.col("text"), F.col("has_text")
        requests_df = transcripts.withColumn("has_text", text != "").withColumn(
            "request_json",
            F.when(has_text, build_summary_request(text, self.instruction)),
        )
        responses_df = self.service.answer(requests_df.drop("text")).drop(
            "request_json"
        )
        outcome = F.when(has_text, F.col("outcome")).otherwise("no_text")
        return (
            parse_replies(responses_df).withColumn("outcome", outcome).drop("has_text")
        )

"""Build requests and parse responses for a hosted LLM, in the chat-completions JSON format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from talkgauge.functions.extracts import MAX_SUMMARY_CHARS, MIN_SUMMARY_CHARS
from talkgauge.functions.payloads import (
    json_at,
    json_integer,
    parse_json_object,
    json_string,
    to_json_object,
)

SUMMARY_INSTRUCTION = (
    "The next message is what was said in a video. Describe that video for someone who has not "
    "watched it: give its main points and a few telling details, and call it a video, never a text "
    f"or a transcript. Keep the summary between {MIN_SUMMARY_CHARS} and {MAX_SUMMARY_CHARS} "
    "characters."
)


def build_summary_request(
    transcript: Column, instruction: str = SUMMARY_INSTRUCTION
) -> Column:
    """Build a JSON request with the instruction as system message and the full transcript as user message."""

    def build_message(role: str, content: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), content.alias("content"))

    messages = F.array(
        build_message("system", F.lit(instruction)), build_message("user", transcript)
    )
    return to_json_object(messages.alias("messages"))


def parse_response(body: Column) -> Column:
    """Parse a response body for the accessors below. Return null unless it is a valid JSON object."""
    return parse_json_object(body, "model VARIANT, choices VARIANT, usage VARIANT")


def response_content(response: Column) -> Column:
    """Return the first choice's message content, or null unless it is a non-empty string."""
    content = json_string(json_at(response["choices"], "$[0].message.content"))
    return F.when(content != "", content)


def response_finish_reason(response: Column) -> Column:
    """Return the first choice's ``finish_reason``."""
    return json_string(json_at(response["choices"], "$[0].finish_reason"))


def response_model(response: Column) -> Column:
    """Return the name of the model that generated the response."""
    return json_string(response["model"])


def token_usage(response: Column, usage_field: str) -> Column:
    """Return the ``prompt_tokens`` or ``completion_tokens`` count, or 0 if it is missing or not an integer."""
    return F.coalesce(
        json_integer(json_at(response["usage"], f"$.{usage_field}"), "bigint"), F.lit(0)
    )


def call_succeeded(http_status: Column) -> Column:
    """Return whether the HTTP status is 200. A null status, as after a timeout, returns false."""
    return http_status.eqNullSafe(200)

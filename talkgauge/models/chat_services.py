"""Services that answer chat requests: a live one over HTTP, and one that replays logged replies."""

import json
import os
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkgauge.functions import chat
from talkgauge.models.hooks import ModelHook, error_text
from talkgauge.operators.frames import with_pushdown_barrier, drop_nulls
from talkgauge.operators.groups import lookup_join
from talkgauge.workers import register_modules_by_value

# The HTTP status of an answer, or None if there was none, and its body.
ChatResponse = tuple[int | None, str | None]


class ChatService(Protocol):
    """Answers requests. A row-wise service can run inside a streaming query."""

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add ``http_status`` and ``body``: the reply to ``request_json``, if that is not null."""


@dataclass(frozen=True)
class ChatEndpoint:
    """Posts requests to a chat-completions URL, and tries again if it is busy or unreachable.

    The key is read on each executor from the environment variable ``key_variable``, so it never
    appears in a plan, a log or a stored row.
    """

    url: str
    model: str
    key_variable: str
    timeout_seconds: float = 120
    retry_pauses: tuple[float, ...] = (1, 4, 16)

    def __post_init__(self):
        self._key()

    def __call__(self) -> Callable[[str], ChatResponse]:
        """A function that posts one request. Fails at once if this process has no key."""
        self._key()
        return self._post

    def _key(self) -> str:
        key = os.environ.get(self.key_variable, "").strip()
        if not key:
            raise ValueError(
                f"Set {self.key_variable} to the key of the summary service."
            )
        return key

    def _post(self, request_json: str) -> ChatResponse:
        body = json.dumps({"model": self.model, **json.loads(request_json)}).encode()
        request = Request(self.url, body, {"Content-Type": "application/json"})
        request.add_unredirected_header("Authorization", f"Bearer {self._key()}")
        for pause in self.retry_pauses:
            status, text = self._post_once(request)
            if (
                status is not None
                and status < 500
                and status != HTTPStatus.TOO_MANY_REQUESTS
            ):
                return status, text
            time.sleep(pause)
        return self._post_once(request)

    def _post_once(self, request: Request) -> ChatResponse:
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None


def _post_requests(
    post: Callable[[str], ChatResponse], at_once: int, requests: pa.Array
) -> dict:
    def call(request: str | None) -> tuple:
        # Raising would make the hook repeat the paid calls of the other rows in the batch.
        try:
            return (None, None, None) if request is None else (*post(request), None)
        except Exception as error:
            return None, None, error_text(error)

    with ThreadPoolExecutor(at_once) as pool:
        statuses, bodies, errors = zip(
            *pool.map(call, requests.to_pylist()), strict=True
        )
    return {"http_status": statuses, "body": bodies, "error_text": errors}


@dataclass(frozen=True)
class LiveService:
    """Posts the requests from the executors, and adds ``error_text`` where that raised.

    ``connect`` runs once per task and returns a function from a JSON request to a :data:`Reply`;
    a :class:`ChatEndpoint` is one. Store the result before using it twice: each action calls again.
    """

    connect: Callable[[], Callable[[str], ChatResponse]]
    calls_per_task: int = 8

    def answer(self, requests: DataFrame) -> DataFrame:
        register_modules_by_value(__name__)
        connect = self.connect
        at_once = self.calls_per_task
        hook = ModelHook(
            lambda: partial(_post_requests, connect(), at_once),
            "http_status INT, body STRING",
            16 * at_once,
        )
        answered = requests.withColumn("answer", hook(F.col("request_json")))
        return answered.select(*requests.columns, "answer.*")


@dataclass(frozen=True, eq=False)
class ReplayService:
    """Answers a video's requests with its earliest usable logged reply, so a rerun costs no calls."""

    replies: DataFrame

    def answer(self, requests: DataFrame) -> DataFrame:
        """Only the replies for the requested videos are parsed."""
        succeeded = self.replies.filter(chat.call_succeeded(F.col("http_status")))
        asked = lookup_join(
            drop_nulls(succeeded, "doc_id"),
            requests.select("doc_id").distinct(),
            ["doc_id"],
        )
        has_content = chat.response_content(
            chat.parse_response(F.col("body"))
        ).isNotNull()
        usable = with_pushdown_barrier(asked, "has_content", has_content).filter(
            "has_content"
        )
        earliest = F.min(
            F.struct("received_at", "reply_id", "http_status", "body")
        ).alias("earliest")
        recorded = usable.groupBy(F.col("doc_id").alias("sent_for")).agg(earliest)
        sent = requests.withColumn(
            "sent_for", F.when(F.col("request_json").isNotNull(), F.col("doc_id"))
        )
        answered = lookup_join(sent, recorded, ["sent_for"], "left")
        return answered.select(
            *requests.columns, "earliest.http_status", "earliest.body"
        )

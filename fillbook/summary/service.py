"""An LLM client for chat-completions endpoints, and a helper to send a DataFrame of prompts."""

import json
import os
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib import error, request

import pandas as pd
from pyspark.sql import DataFrame

from fillbook.session import ship_module_to_executors

ship_module_to_executors(__name__)

# Too many requests, bad gateway, service unavailable, gateway timeout.
_RETRYABLE_STATUS_CODES = (429, 502, 503, 504)
_MAX_BACKOFF_SECONDS = 120


class Reply(NamedTuple):
    """A model's reply and its reported token usage."""

    reply_text: str | None
    model: str
    prompt_tokens: int | None = None
    completion_tokens: int | None = None


# Any callable that maps a prompt to a reply. It must raise ConnectionError if the service is unreachable.
LanguageModel = Callable[[str], Reply]


@dataclass(frozen=True)
class ChatService:
    """A :data:`LanguageModel` served over HTTP.

    Timeouts and retryable HTTP errors are retried up to ``retries`` times, using the Retry-After header or
    exponential backoff. Once retries are exhausted, the service is treated as unreachable.
    """

    url: str
    model: str
    api_key: str | None = field(default=None, repr=False)
    timeout_seconds: float = 120
    temperature: float = 0.3
    max_tokens: int = 600
    retries: int = 5
    first_pause_seconds: float = 2

    @classmethod
    def from_environment(cls) -> "ChatService | None":
        """Create a client from FILLBOOK_MODEL_URL, FILLBOOK_MODEL and FILLBOOK_MODEL_KEY; None if no URL is set."""
        url = os.environ.get("FILLBOOK_MODEL_URL")
        return (
            cls(url, os.environ["FILLBOOK_MODEL"], os.environ.get("FILLBOOK_MODEL_KEY"))
            if url
            else None
        )

    def __call__(self, prompt: str) -> Reply:
        body = {
            "model": self.model,
            "temperature": self.temperature,
            "max_tokens": self.max_tokens,
            "response_format": {"type": "json_object"},
            "messages": [{"role": "user", "content": prompt}],
        }
        http_request = request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if self.api_key:
            http_request.add_unredirected_header(
                "Authorization", f"Bearer {self.api_key}"
            )
        response = self._send(http_request)
        usage = response.get("usage") or {}
        text = response["choices"][0]["message"]["content"]
        return Reply(
            text,
            response.get("model", self.model),
            usage.get("prompt_tokens"),
            usage.get("completion_tokens"),
        )

    def _send(self, http_request: request.Request) -> dict:
        backoff_seconds = 0.0
        for attempt in range(self.retries + 1):
            time.sleep(min(backoff_seconds, _MAX_BACKOFF_SECONDS))
            backoff_seconds = self.first_pause_seconds * 2**attempt
            try:
                with request.urlopen(
                    http_request, timeout=self.timeout_seconds
                ) as response:
                    return json.load(response)
            except error.HTTPError as exc:
                if exc.code not in _RETRYABLE_STATUS_CODES:
                    raise
                retry_after = exc.headers.get("Retry-After", "")
                backoff_seconds = (
                    float(retry_after) if retry_after.isdigit() else backoff_seconds
                )
            except error.URLError as exc:
                raise ConnectionError(f"cannot reach {self.url}: {exc.reason}") from exc
            except TimeoutError:
                continue
        raise ConnectionError(f"{self.url} was still busy after {self.retries} retries")


def send_prompts(
    prompts: DataFrame, model: LanguageModel, concurrency: int
) -> DataFrame:
    """Send the prompt in each ``(page, prompt)`` row using at most ``concurrency`` tasks, and return the replies.

    After a connection error, a task skips its remaining requests and records the error in those rows'
    ``unreachable`` column instead of waiting for each to fail. Any other error fails the task.
    """

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        connection_error = None
        for batch in batches:
            rows = []
            for page, prompt in zip(batch["page"], batch["prompt"]):
                reply = Reply(None, None)
                try:
                    reply = reply if connection_error else model(prompt)
                except ConnectionError as exc:
                    connection_error = repr(exc)
                rows.append((page, *reply, connection_error))
            yield pd.DataFrame(
                rows, columns=["page", *Reply._fields, "unreachable"], dtype=object
            )

    reply_schema = "reply_text string, model string, prompt_tokens bigint, completion_tokens bigint"
    return prompts.repartition(concurrency).mapInPandas(
        process_partition, f"page bigint, {reply_schema}, unreachable string"
    )

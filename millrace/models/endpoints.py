"""Streaming and non-streaming HTTP endpoints for chat requests."""

import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple


class Response(NamedTuple):
    """An HTTP status code and response body."""

    status: int
    body: str


# Takes a JSON request body. It is copied to each task, where it is called from multiple threads.
# Any exception it raises counts as an attempt with no response.
Endpoint = Callable[[str], Response]


@dataclass(frozen=True)
class HttpEndpoint:
    """A chat-completions endpoint. The bearer token is read on the executors, so it never appears in plans or logs."""

    url: str
    token_variable: str = "MILLRACE_MODEL_TOKEN"
    timeout_seconds: float = 60
    headers: dict[str, str] = field(default_factory=dict)

    def __call__(self, body: str) -> Response:
        try:
            with self._post(body) as response:
                return Response(
                    response.status, response.read().decode(errors="replace")
                )
        except urllib.error.HTTPError as error:
            return _http_error_to_response(error)

    def events(self, body: str) -> Iterator[str]:
        """Yield each server-sent event's data as it arrives. Wrap in ``StreamingEndpoint`` to use as an endpoint."""
        with self._post(body) as response:
            data_lines = []
            for line in response:
                if line.startswith(b"data:"):
                    data_lines.append(
                        line.removeprefix(b"data:").strip().decode(errors="replace")
                    )
                elif data_lines and not line.strip():
                    yield "\n".join(data_lines)
                    data_lines.clear()
            if data_lines:
                yield "\n".join(data_lines)

    def _post(self, body: str):
        request = urllib.request.Request(
            self.url,
            body.encode(),
            {"Content-Type": "application/json", **self.headers},
        )
        if token := os.environ.get(self.token_variable):
            request.add_unredirected_header("Authorization", f"Bearer {token.strip()}")
        return urllib.request.urlopen(request, timeout=self.timeout_seconds)


def _http_error_to_response(error: urllib.error.HTTPError) -> Response:
    with error:
        return Response(error.code, error.read().decode(errors="replace"))


class IncompleteReplyError(ConnectionError):
    """A retryable error for an interrupted response. If no retries remain, the partial ``received`` is kept."""

    def __init__(self, received: Response):
        super().__init__("The reply broke off.")
        self.received = received


@dataclass(frozen=True)
class StreamingEndpoint:
    """Adapts a stream of chunks to an endpoint. The response body is a JSON array of the chunks received."""

    events: Callable[[str], Iterable[str]]

    def __call__(self, body: str) -> Response:
        chunks, finished = [], False
        try:
            for event in self.events(body):
                if event == "[DONE]":
                    break
                chunk = json.loads(event)
                finished |= any(
                    choice.get("finish_reason") for choice in chunk.get("choices") or []
                )
                chunks.append(chunk)
        except urllib.error.HTTPError as error:
            return _http_error_to_response(error)
        except Exception:
            if not chunks:
                raise
        if not finished:
            raise IncompleteReplyError(Response(200, json.dumps(chunks)))
        return Response(200, json.dumps(chunks))


@dataclass(frozen=True)
class ChatModel:
    """A model's endpoint, concurrency limit and retry settings. ``max_concurrent_calls`` applies cluster-wide."""

    endpoint: Endpoint
    name: str
    max_concurrent_calls: int = 64
    tries: int = 3
    first_wait_seconds: float = 1.0

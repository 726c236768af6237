"""Stub endpoints that run inside tasks to test a job's requests and error handling. None simulates a real model."""

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from millrace.models.endpoints import ChatModel, Endpoint, Response, StreamingEndpoint

MAX_CHARACTERS = 2000

# Text containing this character triggers a simulated failure.
FAILURE_TRIGGER = "$"


def offline_model(name: str, endpoint: Endpoint) -> ChatModel:
    """Wrap a stub endpoint in a ``ChatModel`` with effectively unlimited concurrency and no retry backoff."""
    return ChatModel(
        endpoint,
        f"offline-{name}",
        max_concurrent_calls=1_000_000,
        first_wait_seconds=0,
    )


def completion(model: str, content: str, finish_reason: str = "stop") -> Response:
    """Build a successful response with a single choice."""
    choice = {
        "index": 0,
        "message": {"role": "assistant", "content": content},
        "finish_reason": finish_reason,
    }
    return Response(200, json.dumps({"model": model, "choices": [choice]}))


def _model_and_text(body: str) -> tuple[str, str]:
    request = json.loads(body)
    return request["model"], request["messages"][-1]["content"]


@dataclass(frozen=True)
class RuleEndpoint:
    """Responds by applying the ``answer`` function to the last message."""

    answer: Callable[[str], str]

    def __call__(self, body: str) -> Response:
        model, text = _model_and_text(body)
        return completion(model, self.answer(text))


@dataclass
class EchoEndpoint:
    """Echoes the user's text prefixed with ``Re:``. Rejects oversized text and fails once on ``FAILURE_TRIGGER``."""

    _failed_once: set[str] = field(default_factory=set, repr=False)

    def __call__(self, body: str) -> Response:
        model, text = _model_and_text(body)
        if len(text) > MAX_CHARACTERS:
            return Response(
                400,
                json.dumps(
                    {"error": f"The text has more than {MAX_CHARACTERS} characters."}
                ),
            )
        if FAILURE_TRIGGER in text and body not in self._failed_once:
            self._failed_once.add(body)
            return Response(503, json.dumps({"error": "Busy, try again."}))
        self._failed_once.discard(body)
        return completion(model, f"Re: {text}")


def echo_in_chunks(
    body: str, piece_length: int = 16, max_pieces: int = 100
) -> Iterator[str]:
    """Stream ``Re:`` and the user's text. Long replies are truncated; others disconnect on ``FAILURE_TRIGGER``."""

    def build_chunk(content: str | None, finish_reason: str | None = None) -> str:
        return json.dumps(
            {
                "choices": [
                    {
                        "index": 0,
                        "delta": {"content": content},
                        "finish_reason": finish_reason,
                    }
                ]
            }
        )

    reply = f"Re: {_model_and_text(body)[1]}"
    deltas = [
        reply[start : start + piece_length]
        for start in range(0, len(reply), piece_length)
    ]
    yield from (json.dumps({"choices": []}), build_chunk(None), build_chunk(deltas[0]))
    if len(deltas) <= max_pieces and FAILURE_TRIGGER in reply:
        raise ConnectionResetError("The stream broke off.")
    yield from map(build_chunk, deltas[1:max_pieces])
    yield build_chunk(None, "length" if len(deltas) > max_pieces else "stop")


def echo_as_result(body: str) -> Response:
    """Echo text using a custom schema. Reject oversized text and return invalid JSON on ``FAILURE_TRIGGER``."""
    _, text = _model_and_text(body)
    if len(text) > MAX_CHARACTERS:
        return Response(413, "The request is too large.")
    return Response(
        200,
        (
            "<html>"
            if FAILURE_TRIGGER in text
            else json.dumps({"result": {"text": text, "chars": len(text)}})
        ),
    )


def digest(text: str) -> str:
    """Return the text's SHA-256 digest, so callers can verify the exact prompt that was sent."""
    return hashlib.sha256(text.encode()).hexdigest()


ECHO_MODEL = offline_model("echo", EchoEndpoint())
STREAMING_ECHO_MODEL = offline_model(
    "streaming-echo", StreamingEndpoint(echo_in_chunks)
)
RESULT_ECHO_MODEL = offline_model("result-echo", echo_as_result)
DIGEST_MODEL = offline_model("digest", RuleEndpoint(digest))

"""Send a task's model requests and log each response to shared storage as soon as it arrives."""

import json
import random
import threading
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import closing

from pyspark import TaskContext

from millrace.models.endpoints import IncompleteReplyError, ChatModel
from millrace.sources.stores import Location

RAW_RESPONSE_SCHEMA = "request_id string, http_status int, body string, tries int"

# Retryable statuses in addition to server errors: Request Timeout and Too Many Requests.
RETRY_STATUSES = (408, 429)

# Log rotation interval. Files in an object store become visible only once they are closed.
SECONDS_PER_FILE = 5


class _ResponseLog:
    """A JSON Lines response log shared by all attempts of a task."""

    def __init__(self, location: Location):
        self._store = location.open()
        self._folder = f"task-{TaskContext.get().partitionId()}"
        self._store.files.create_dir(self._store.path(self._folder))
        self._lock = threading.Lock()
        self._file = None
        self._opened_at = 0.0

    def request_ids(self) -> set[str]:
        """Return the logged request ids, ignoring unterminated lines left by a crash."""
        keys = (entry.key for entry in self._store.walk(self._folder))
        lines = (
            line
            for key in keys
            for line in b"".join(self._store.read(key)).split(b"\n")[:-1]
        )
        return {json.loads(line)["request_id"] for line in lines}

    def note(self, record: dict) -> None:
        with self._lock:
            if self._file is None:
                path = self._store.path(f"{self._folder}/{uuid.uuid4().hex}.json")
                self._file, self._opened_at = (
                    self._store.files.open_output_stream(path),
                    time.monotonic(),
                )
            self._file.write(json.dumps(record).encode() + b"\n")
            self._file.flush()
            if time.monotonic() - self._opened_at >= SECONDS_PER_FILE:
                self.close()

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
            self._file = None


def call_all(
    model: ChatModel, threads: int, folder: Location, requests: Iterator[dict]
) -> Iterator[tuple[str]]:
    """Send each ``request`` not already logged by an earlier task attempt, keeping the thread pool saturated."""
    with closing(_ResponseLog(folder)) as response_log, ThreadPoolExecutor(
        threads
    ) as pool:

        def send_request(request: dict) -> tuple[str]:
            response_log.note(
                {"request_id": request["request_id"]}
                | _outcome(model, request["request"])
            )
            return (request["request_id"],)

        logged_ids, in_flight = response_log.request_ids(), set()
        try:
            for request in requests:
                if request["request_id"] not in logged_ids:
                    in_flight.add(pool.submit(send_request, request))
                if len(in_flight) >= 16 * threads:
                    finished, in_flight = wait(in_flight, return_when=FIRST_COMPLETED)
                    yield from (future.result() for future in finished)
            yield from (future.result() for future in in_flight)
        finally:
            pool.shutdown(cancel_futures=True)


def _outcome(model: ChatModel, request: str) -> dict:
    """Send a request, retrying with exponential backoff. Errors are returned so they do not fail other rows."""
    for attempt in range(1, model.tries + 1):
        try:
            status, body = model.endpoint(request)
            is_final = status < 500 and status not in RETRY_STATUSES
        except IncompleteReplyError as error:
            (status, body), is_final = error.received, False
        except Exception as error:
            status, body, is_final = None, f"{type(error).__name__}: {error}", False
        if is_final or attempt == model.tries:
            return {"http_status": status, "body": body, "tries": attempt}
        time.sleep(
            model.first_wait_seconds * 2 ** (attempt - 1) * random.uniform(1, 1.5)
        )
    raise ValueError("A model needs at least one try.")

"""Builders for synthetic test data: flow records, payment messages and model responses."""

import json
from datetime import datetime, timedelta

import pyarrow as pa

from millrace.jobs.flows.layout import FIELD_NAMES

FLOW_HEADER = ",".join(f"h{position}" for position in range(20))


def timestamp_at(seconds: float = 0, days: int = 0) -> datetime:
    """Return a timestamp offset from 2025-03-09 02:00, which is in a DST gap in the test session's time zone."""
    return datetime(2025, 3, 9, 2) + timedelta(days=days, seconds=seconds)


def flow_line(**overrides: str) -> str:
    """Build a CSV flow record from valid defaults and the given field overrides."""
    defaults = {
        "timestamp": "20250309023000",
        "ip_string1": "10.0.0.1",
        "ip_string2": "10.0.0.2",
    }
    return ",".join((dict.fromkeys(FIELD_NAMES, "1") | defaults | overrides).values())


def flow_file(num_records: int) -> str:
    """Build CSV content with a header and the given number of valid flow records."""
    return "\n".join([FLOW_HEADER, *[flow_line()] * num_records, ""])


def lz4(content: str | bytes) -> bytes:
    """Compress the content into a single LZ4 frame."""
    return pa.compress(
        content.encode() if isinstance(content, str) else content, "lz4", asbytes=True
    )


def payment(**overrides: object) -> bytes:
    """Build a JSON payment message from valid defaults and the given field overrides."""
    return json.dumps(
        {"id": 1, "name": "Test Payer", "address": "1 Test Way", "amount": 10}
        | overrides
    ).encode()


def response(content: str | None, **overrides: object) -> str:
    """Build the JSON body of a chat completion response."""
    return json.dumps(
        {
            "model": "test",
            "choices": [{"message": {"content": content}, "finish_reason": "stop"}],
        }
        | overrides
    )


def chunk(content: str | None, finish_reason: str | None = None) -> str:
    """Build the JSON body of a single streaming response chunk."""
    return json.dumps(
        {"choices": [{"delta": {"content": content}, "finish_reason": finish_reason}]}
    )

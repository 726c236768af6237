"""Small tables of edge-case and malformed rows. All data, including chat turns, is synthetic."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.samples import FLOW_HEADER, timestamp_at, chunk, flow_line, payment, response

NAN, INFINITY = float("nan"), float("inf")

FLOW_LINES = [
    " ",
    FLOW_HEADER,
    flow_line(),
    flow_line(),
    "\t",
    flow_line(
        port_uint16_2="-5", data_length_bytes_uint16="65536", ip_string2="10.0.0.1"
    ),
    flow_line(
        port_uint16_2="-5",
        ip_string2="10.0.0.256",
        data_string1='"a,""b"""',
        data_string2='""',
    ),
    flow_line(
        ip_string1="10.0.0.10",
        ip_string2="10.0.0.9",
        port_uint16_2="",
        timestamp="20250309025959",
    ),
    flow_line(
        ip_string1="9.9.9.9",
        ip_string2="9.9.9.9",
        id_uint16='"7"',
        timestamp_uint64=str(2**63),
    ),
    flow_line(
        timestamp="20250230000000",
        timestamp_uint64=str(2**64),
        time_usec_uint64="1" * 21,
    ),
    flow_line(one_or_zero_uint8="2", numeric_uint8="2147483648", flag_uint16=" 1"),
    flow_line(data_string3='"' + "long, " * 20_000 + '"'),
    flow_line() + ",",
    "," * 26,
    FLOW_HEADER,
]

INDEX_LINES = [
    "",
    "a,b,c,d,e,f,g,h",
    "1,2147483648,1.5,n/a",
    ",,,,,,,",
    " ",
    "-1,2,3,4,,6,7,8,9",
]

MESSAGE_VALUES = [
    *(
        payment(amount=amount)
        for amount in (
            400_000,
            400_001,
            2**31 - 1,
            2**31,
            -(2**31),
            "5",
            5.0,
            None,
            True,
            [1],
        )
    ),
    *(
        payment(name=name)
        for name in ("🙂" * 100, "🙂" * 101, "x" * 100 + " ", "", " ", None, "é", "é")
    ),
    payment(address="x" * 501),
    payment(address=None, id={"id": 1}),
    payment(),
    payment(),
    payment() + b" ",
    payment() + b"}",
    payment()[:-1],
    payment().replace(b"Test", b"\xff"),
    b"[" + payment() + b"]",
    *(b"{}", b"null", b"", b" ", None, None),
]

READINGS = [
    ("2025-03-09 01:30:00", "1", "1", "2", "3", "4"),
    ("2025-03-09 01:30:00", "1", "1", "2", "3", "4"),
    ("2025-03-09 01:30:00", "1", "1.0", "2", "3", "4"),
    ("2025-03-09 02:30:00", "1", "9", "2", "3", "-4"),
    ("2025-03-09 02:30:00", "1", "10", "2", "3", "-4"),
    ("2025-03-09 03:30:01", "1", "1", "2", "3", "4"),
    ("1500-03-01 00:00:00", "1", "1", "2", "3", "4"),
    ("2025-03-09 03:00:00", "1", "NaN", "2", "3", "4"),
    ("2025-03-09 03:00:00", " 1", "1", "2", "3", "4"),
    ("2025-03-09 03:00:00", " ", "1", "2", "3", "4"),
    ("2025-03-09 03:00:00\n", "1", "1", "2", "3", "4"),
    (None,) * 6,
    (None,) * 6,
    ("",) * 6,
]

LOG_LINES = [
    "  in the middle of a trace",
    "ERROR a: 12 of 345",
    None,
    "",
    "ERRORS",
    "error x",
    "FATAL a: 6 of 7",
    "INFO ERROR ",
]

CONTENTS = {
    "chat": ["", " a\n"],
    "topic": ["another roaming OTHER", "Billing  Issue"],
    "risk": ["reason: x\r\n **RISK:** low ", "Risk: very high\nRisk: High\nReason:"],
    "triage": [
        "## 2. Error classification: misconfiguration, application\nSummary of Incident:\n\nSummary of Incident: x"
    ],
    "sql": [
        "```\nSELECT ';x'; -- y\n```\n```",
        "```sql\n```",
        "select 1 /* never closed ; drop",
        '"a" with x; y',
    ],
    "agent": [],
}
AGENT_OUTPUTS = [
    [{"text": ""}],
    [{"text": None}, {"text": "SELECT 1"}],
    [{"text": "a"}, {"text": "SELECT 1"}],
    [],
]
STREAMS = [
    {0: chunk("a"), 1: chunk(None, "length"), 2: chunk(" b "), 3: "[DONE]"},
    {
        0: chunk("a", "stop"),
        70_000: chunk("c", "length"),
        9: chunk("b"),
        70_001: "[DONE]",
    },
    {0: "[DONE]"},
    {0: "[DONE]", 1: "[DONE]"},
    {0: '{"choices": []}', 1: None},
    {1: chunk("a")[:-1], 2: "[DONE]"},
]


def _model_replies() -> list[tuple]:
    invalid_responses = [
        (None, None),
        (500, response("x")),
        (200, None),
        (200, response("x") + "x"),
        (200, response(None)),
        (200, "{}"),
    ]
    calls = [
        (kind, *outcome)
        for kind, contents in CONTENTS.items()
        for outcome in [
            *invalid_responses,
            *(
                (200, response(content, usage={"prompt_tokens": 3}))
                for content in contents
            ),
        ]
    ]
    for messages in AGENT_OUTPUTS:
        outputs = [{"results": {"message": message}} for message in messages]
        calls.append(("agent", 200, json.dumps({"outputs": [{"outputs": outputs}]})))
    non_streaming_rows = [
        (call_id, 0, kind, timestamp_at(), status, body)
        for call_id, (kind, status, body) in enumerate(calls)
    ]
    streaming_rows = [
        (call_id, seq_no, "stream", timestamp_at(), None, body)
        for call_id, chunks in enumerate(STREAMS, start=1000)
        for seq_no, body in chunks.items()
    ]
    return 2 * (non_streaming_rows + streaming_rows)


INVOICE = (
    "Note: see Invoice number: 22222\r\n INVOICE NUMBER:  11111 \r\nShipping method: {}\r\nShipping method: other\r\n"
    "A | a b | 007 | | 1,234.5 | 5% | 1.234\r\nB|b|x|m|1|2|3\n|| 1 ||||\nC|c|1|m|1|2|3|4\nD|d|1234567890|m|1|2|3"
)
INVOICE_WITH_TOTAL = (
    "INVOICE NUMBER:\t4 \r\nSupplier:\r\nSupplier: second\nbill to: A: B\nDate: 2024-02-29\r\nTotal: 1,001.5\n"
    "|||||| 1,000 \r\n||||||1.50\n||||||-3\n|||||||9\n|||||9"
)

TABLES = {
    "flow_lines": [
        ("a.csv", line_no, line) for line_no, line in enumerate(FLOW_LINES, 1)
    ]
    + [(".b/_ü [1].csv", 1, FLOW_HEADER)],
    "index_lines": [
        ("_x/b: 1%.csv", line_no, line) for line_no, line in enumerate(INDEX_LINES, 1)
    ]
    + [("z.csv", 1, "h")],
    "telemetry": [
        (*reading, f"file{index % 2}", timestamp_at(days=7 * (index % 3 - 1)))
        for index, reading in enumerate(READINGS)
    ],
    "payment_messages": [
        *(
            (
                "payments",
                index % 2,
                index * 50_000,
                timestamp_at(30 - index // 4),
                value,
            )
            for index, value in enumerate(MESSAGE_VALUES)
        ),
        ("payments", 7, 2**61, timestamp_at(days=-3), payment(name="x" * 101)),
        ("payments_test", 0, 0, timestamp_at(), payment()),
    ],
    "payments": [
        (None,) * 5,
        (None,) * 5,
        (2**40, '"a\\",\r\n ', "", 400_001, timestamp_at(days=-5)),
        (1, "🙂" * 100, " x ", 2**31 - 1, None),
        (1, "x" * 100 + " ", None, 500_000, timestamp_at(days=9)),
        (1, "id", "\n", 2**31, timestamp_at()),
        (1, "é", "#", 400_000, timestamp_at()),
        (1, "z", "#", -1, timestamp_at()),
    ],
    "service_logs": 2
    * [
        (
            run_id,
            index * step,
            "service",
            timestamp_at(300 * run_id + run_id // 3),
            line,
            None,
        )
        for run_id, step in ((1, 1), (2, 40_000), (3, 2**33))
        for index, line in enumerate(LOG_LINES * 6)
    ],
    "model_replies": _model_replies(),
    "conversations": 2
    * [
        (conv_id, turn, role, text)
        for conv_id in (1, 2)
        for turn in (None, -1, 0, 5000, 2**40)
        for role, text in (
            ("user", "b"),
            ("user", ""),
            ("User", "é"),
            ("assistant", "a\nb"),
            (None, "x"),
            ("user", None),
        )
    ],
    "stored_objects": [
        ("invoices", "old", timestamp_at(), INVOICE.format("Van").encode(), [1.0, 0.0]),
        (
            "invoices",
            "new a",
            timestamp_at(1),
            INVOICE.format("Rail").encode(),
            [1.0, 0.0],
        ),
        (
            "invoices",
            "new b",
            timestamp_at(1),
            INVOICE.format("Barge").encode(),
            [-1.0, 0.5],
        ),
        (
            "invoices",
            "not text",
            timestamp_at(2),
            INVOICE.format("Air").encode() + b"\xff",
            [0.0, 0.0],
        ),
        (
            "invoices",
            "no method",
            timestamp_at(),
            "﻿Invoice number: 33333\nShipping method:".encode(),
            [NAN, 1.0],
        ),
        (
            "backup",
            "new b",
            timestamp_at(3),
            INVOICE.format("Ship").encode(),
            [1.0, 0.0],
        ),
        (
            "invoices",
            "sum a",
            timestamp_at(),
            b"Invoice number: 4\nDate: 2025-3-1\nTotal: 1.234",
            None,
        ),
        ("invoices", "sum b", timestamp_at(), INVOICE_WITH_TOTAL.encode(), None),
        (
            "invoices",
            "bare",
            timestamp_at(),
            b"Invoice number:5\nDate: 2025-02-30\nTotal: 1.234\n Supplier: indented",
            None,
        ),
        ("invoices", "lost", timestamp_at(), None, [1.0]),
    ],
    "questions": [
        (1, "invoices", "In 2025, how did 11111 or 33333 ship?", [2.0, 0.0]),
        (2, "invoices", "22222?", [None, 1.0]),
        (3, "invoices", "#33333", [-3.0]),
        (4, "invoices", None, None),
    ],
    "support_messages": 2
    * [
        (
            message_id,
            None,
            timestamp_at(),
            " ",
            None,
            "{device}",
            "",
            "$1",
            text,
            None,
            None,
            None,
        )
        for message_id, text in enumerate(
            [None, "", "\r\n", '<prompt> "$1" \\', "🙂" * 2000, "$" * 2001]
        )
    ],
    "account_actions": [
        (1, None, timestamp_at(), None, None, None),
        (2, 1, timestamp_at(), {"tenure": " 2 ", "sim_swap": "\t"}, "{x}", "High"),
    ],
    "region": [(0, "north")],
    "nation": [(0, "a", 0), (1, "a", 0), (2, None, 9)],
    "customer": [
        (1, "", 0, 0.0, None),
        (2, " x ", 1, 0.0, None),
        (3, None, 2, 0.0, ""),
        (4, "y", None, None, ""),
    ],
    "part": [(1, "p", "b", None, 1, 1.0), (2, "p", "b", "t", 1, 1.0)],
    "orders": [
        (1, 1, "F", NAN, timestamp_at(days=-10_000), None),
        (2, 1, "F", 2.5, None, None),
        (3, 2, None, -INFINITY, timestamp_at(), "1"),
        (4, 3, "F", None, timestamp_at(days=-10_000), "1"),
        (5, 4, "F", 1.0, timestamp_at(), "1"),
        (6, 9, "F", 1.0, timestamp_at(), "1"),
        (7, None, "F", 1.0, timestamp_at(), "1"),
    ],
    "lineitem": [
        (order_key, part_key, 1, 1, 1.0, price, discount, 0.0, "R", "F", timestamp_at())
        for order_key in (1, 2, 3, 4, 99)
        for part_key, price, discount in (
            (1, 4.0, 0.5),
            (1, 4.0, 0.5),
            (1, NAN, 0.0),
            (2, 1.0, None),
            (2, 1.0, INFINITY),
            (None, 1.0, 0.0),
        )
    ],
}


def write_tables(
    output_dir: Path, template_dir: Path, tables: dict[str, list[tuple]]
) -> str:
    """Write ``tables`` to ``output_dir`` using the schemas in ``template_dir``, with two Parquet files per table."""
    for template in template_dir.glob("*.parquet"):
        schema = pq.read_schema(template)
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in tables.get(template.stem, [])
        ]
        (output_dir / template.name).mkdir()
        for part in range(2):
            pq.write_table(
                pa.Table.from_pylist(rows[part::2], schema),
                output_dir / template.name / f"{part}.parquet",
            )
    return str(output_dir)

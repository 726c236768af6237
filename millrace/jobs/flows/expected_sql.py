"""DuckDB SQL for the expected results of the flow queries."""

from millrace.jobs.expected_sql import select_data_lines
from millrace.jobs.flows.layout import FIELDS, NUMERIC_FIELDS, Field


def _parse_field(position: int, field: Field) -> str:
    cell = f"cells[{position}]"
    if field.limit is None:
        return cell
    return f"CASE WHEN regexp_full_match({cell}, '[+-]?[0-9]+') THEN try_cast({cell} AS {field.data_type}) END"


def _parse_address(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, '[0-9]{{1,3}}(\.[0-9]{{1,3}}){{3}}')
        AND list_max(try_cast(string_split({column}, '.') AS int[])) <= 255 THEN {column} END"""


_FIELD_VALUES = ", ".join(
    f'{_parse_field(position, field)} AS "{field.name}"'
    for position, field in enumerate(FIELDS, 1)
)

RECORDS = rf"""(
    SELECT *, {_parse_address("ip_string1")} AS source_address, {_parse_address("ip_string2")} AS destination,
           CASE WHEN regexp_full_match("timestamp", '[0-9]{{14}}') THEN try_strptime("timestamp", '%Y%m%d%H%M%S') END
               AS flow_time
    FROM (
        SELECT *, {_FIELD_VALUES}
        FROM (
            SELECT *, [
                nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
                FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ] AS cells
            FROM {select_data_lines("flow_lines")}
        )
    )
)"""

_LIMITS = ", ".join(
    f"('{field.name}', {FIELDS.index(field) + 1}, {field.limit}::hugeint)"
    for field in NUMERIC_FIELDS
)

QUALITY_REPORT = f"""
    SELECT field_name, field_no,
           count(*) FILTER (line IS NOT NULL AND cell IS NULL) AS empty_cells,
           count(*) FILTER (cell IS NOT NULL AND number IS NULL) AS unreadable_cells,
           count(*) FILTER (number < 0 OR number > greatest_legal) AS out_of_range_cells,
           count(*) FILTER (number BETWEEN 0 AND greatest_legal) AS good_cells,
           count(*) FILTER (number BETWEEN 9223372036854775808 AND greatest_legal) AS above_signed_cells
    FROM (
        SELECT field_name, field_no, greatest_legal, line, cells[field_no] AS cell,
               CASE WHEN NOT regexp_full_match(cell, '[+-]?[0-9]+') THEN NULL
                    WHEN field_name LIKE '%uint64' THEN try_cast(cell AS decimal(20, 0))::hugeint
                    ELSE try_cast(cell AS int) END AS number
        FROM (VALUES {_LIMITS}) fields(field_name, field_no, greatest_legal) LEFT JOIN {RECORDS} ON true
    )
    GROUP BY ALL
"""

REJECTED_RECORDS = f"""
    SELECT file_path, line_no,
           CASE WHEN len(cells) <> 27 THEN 'cell_count'
                WHEN flow_time IS NULL THEN 'bad_time'
                WHEN source_address IS NULL OR destination IS NULL THEN 'bad_address'
                WHEN ({" AND ".join(field.in_range() for field in NUMERIC_FIELDS)}) IS NOT true THEN 'bad_number'
           END AS reason,
           line
    FROM {RECORDS}
    WHERE reason IS NOT NULL
"""

HOURLY_TRAFFIC = f"""
    SELECT source_address, hour_start, count(*) AS flows,
           coalesce(sum(size) FILTER (size BETWEEN 0 AND 65535), 0)::bigint AS data_bytes,
           count(DISTINCT destination) AS destinations,
           first(port ORDER BY port_flows DESC, port) FILTER (port IS NOT NULL) AS top_port
    FROM (
        SELECT source_address, date_trunc('hour', flow_time) AS hour_start, destination, port_uint16_2 AS port,
               data_length_bytes_uint16 AS size,
               count(*) OVER (PARTITION BY source_address, hour_start, port) AS port_flows
        FROM {RECORDS}
        WHERE source_address IS NOT NULL AND flow_time IS NOT NULL
    )
    GROUP BY ALL
"""

EXACT_SOURCE_FIGURES = f"""
    SELECT source_address, count(*) AS flows, count(DISTINCT destination) AS destinations
    FROM {RECORDS}
    WHERE source_address IS NOT NULL
    GROUP BY ALL
"""

HOST_GROUPS = f"""
    WITH RECURSIVE
    pairs AS (SELECT source_address, destination FROM {RECORDS} WHERE source_address || destination IS NOT NULL),
    links(host, peer) AS MATERIALIZED (SELECT * FROM pairs UNION SELECT destination, source_address FROM pairs),
    reached(host, origin) AS (
        SELECT host, host FROM links GROUP BY host HAVING host <= min(peer)
        UNION
        SELECT peer, origin FROM reached JOIN links USING (host) WHERE origin < peer
    )
    SELECT host, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, peers
    FROM (SELECT host, min(origin) AS group_id FROM reached GROUP BY host)
    JOIN (SELECT host, count(*) FILTER (peer <> host) AS peers FROM links GROUP BY host) USING (host)
"""

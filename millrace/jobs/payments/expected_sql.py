"""Expected results of the payment queries, in DuckDB SQL."""

from millrace.jobs.expected_sql import filled, json_object_or_null


def _extract_integer(field: str) -> str:
    return f"CASE WHEN json_type(body, '$.{field}') LIKE '%BIGINT' THEN try_cast(body ->> '$.{field}' AS int) END"


def _truncate_text(column: str) -> str:
    return f"CASE WHEN length({column}) > 20 THEN left({column}, 17) || '...' ELSE {column} END AS {column}"


DECODED_MESSAGES = f"""(
    SELECT *, {_extract_integer("id")}::bigint AS id, body ->> '$.name' AS name, body ->> '$.address' AS address,
           {_extract_integer("amount")}::bigint AS amount,
           2 * offset_no <= min(offset_no) OVER same_partition + max(offset_no) OVER same_partition AS in_first_half
    FROM (
        SELECT *, {json_object_or_null("message_text")} AS body
        FROM (SELECT *, try(decode(msg_value)) AS message_text FROM payment_messages WHERE topic = 'payments')
    )
    WINDOW same_partition AS (PARTITION BY partition_no)
)"""

WITHIN_LENGTH_LIMITS = (
    "coalesce(length(name), 0) <= 100 AND coalesce(length(address), 0) <= 500"
)

END_TO_END = f"""
    SELECT try_cast(id AS int)::bigint AS id, name, address, amount, 'Y' AS highval
    FROM payments
    WHERE {WITHIN_LENGTH_LIMITS} AND amount BETWEEN 400001 AND 2147483647
"""

HIGH_VALUE_LIST = """
    SELECT id::varchar AS payment_ref, name AS client, amount, received_at::date AS received_on
    FROM payments
    WHERE amount > 400000
"""

HEAD_AND_TAIL = """
    WITH numbered AS (
        SELECT row_number() OVER (
            ORDER BY received_at NULLS FIRST, id NULLS FIRST, amount NULLS FIRST, name NULLS FIRST, address NULLS FIRST
        ) AS row_no, *
        FROM payments
    )
    SELECT 'head' AS side, * FROM numbered WHERE row_no <= 300
    UNION ALL
    SELECT 'tail', * FROM numbered WHERE row_no > (SELECT count(*) FROM payments) - 5
"""

EXPORTED_PAYMENTS = "SELECT id, nullif(name, '') AS name, nullif(address, '') AS address, amount FROM payments"

MIGRATED_PAYMENTS = "SELECT id, name, address, amount, CASE WHEN amount > 400000 THEN 'Y' END AS highval FROM payments"

MIGRATION_AUDIT = """
    SELECT step_no, action,
           'id,name,address,amount'
               || CASE WHEN step_no >= 5 THEN ',highval' WHEN step_no >= 3 THEN ',selcol' ELSE '' END AS column_names,
           table_rows, CASE WHEN step_no >= 7 THEN high ELSE 0 END AS flagged_rows,
           CASE action WHEN 'preview' THEN least(table_rows, 10) WHEN 'filter' THEN high END AS exported_rows
    FROM (SELECT count(*) AS table_rows, count(*) FILTER (amount > 400000) AS high FROM payments),
         (VALUES (1, 'replace'), (2, 'preview'), (3, 'add_column'), (4, 'preview'), (5, 'rename_column'),
                 (6, 'preview'), (7, 'update'), (8, 'preview'), (9, 'filter')) steps(step_no, action)
"""

HIGH_WATER_MARKS = """
    SELECT topic, partition_no, count(*) AS messages, min(offset_no) AS low_offset, max(offset_no) AS high_offset,
           high_offset - low_offset + 1 - messages AS unused_offsets,
           count(*) FILTER (sent_at < newest_before) AS late_messages, arg_max(sent_at, offset_no) AS high_sent_at
    FROM (
        SELECT *, max(sent_at) OVER (
            PARTITION BY topic, partition_no ORDER BY offset_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before
        FROM payment_messages
    )
    GROUP BY topic, partition_no
"""

MESSAGE_VERDICTS = f"""
    SELECT partition_no, offset_no,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
                WHEN body IS NULL THEN 'malformed'
                WHEN id IS NULL AND json_type(body, '$.id') <> 'NULL' THEN 'bad_number'
                WHEN amount IS NULL AND json_type(body, '$.amount') <> 'NULL' THEN 'bad_number'
                WHEN id IS NULL OR name IS NULL OR address IS NULL OR amount IS NULL THEN 'incomplete'
                WHEN NOT ({WITHIN_LENGTH_LIMITS}) THEN 'too_long'
                ELSE 'good' END AS verdict,
           id::int AS id, name, address, amount::int AS amount
    FROM {DECODED_MESSAGES}
"""

INGEST_CHECK = f"""
    SELECT partition_no, count(*) AS topic_messages, count(*) FILTER (kept) AS table_rows,
           count(*) FILTER (NOT kept) AS missing_rows, max(offset_no) AS topic_last_offset,
           max(offset_no) FILTER (kept) AS table_last_offset,
           last(id ORDER BY offset_no) FILTER (kept) AS last_id,
           last(name ORDER BY offset_no) FILTER (kept) AS last_name,
           last(amount ORDER BY offset_no) FILTER (kept) AS last_amount,
           last(kept ORDER BY offset_no) AS newest_arrived
    FROM (SELECT *, {WITHIN_LENGTH_LIMITS} AS kept FROM {DECODED_MESSAGES})
    GROUP BY partition_no
"""

CONSUMER_RUNS = f"""
    SELECT run_no, partition_no, count(*) FILTER (landed_in = run_no) AS new_messages,
           coalesce(sum(amount) FILTER (landed_in = run_no), 0)::bigint AS new_amount,
           count(*) FILTER (landed_in < run_no) AS skipped_messages, max(offset_no) AS stored_offset
    FROM (SELECT *, CASE WHEN in_first_half THEN 1 ELSE 2 END AS landed_in FROM {DECODED_MESSAGES})
    JOIN (VALUES (1), (2), (3)) runs(run_no) ON landed_in <= run_no
    GROUP BY ALL
"""

DAILY_LANDINGS = f"""
    SELECT strftime(max(sent_at), '%Y-%m-%d-%H-%M') AS landing_label,
           strftime(max(sent_at), '%Y%m%d_%H%M%S') AS run_stamp,
           count(*) AS row_count, coalesce(sum(amount), 0)::bigint AS total_amount
    FROM {DECODED_MESSAGES}
    GROUP BY sent_at::date
"""

EXACT_DISTINCT_PAYERS = f"""
    SELECT DISTINCT sent_at::date AS sent_date, count(*) OVER same_day AS num_records,
           count(DISTINCT name) OVER same_day AS payers,
           count(DISTINCT name) OVER (ORDER BY sent_at::date) AS payers_to_date
    FROM {DECODED_MESSAGES}
    WINDOW same_day AS (PARTITION BY sent_at::date)
"""

INGESTED_PAYMENTS = f"SELECT id, name, address, amount FROM {DECODED_MESSAGES} WHERE {WITHIN_LENGTH_LIMITS}"

PAYMENTS_WITHOUT_RETRIES = f"SELECT DISTINCT ON (sent_at, msg_value) sent_at, id, name, address, amount FROM {DECODED_MESSAGES}"

PAYER_TOTALS = f"""
    SELECT name, count(*) AS payment_count, coalesce(sum(amount), 0)::bigint AS total_amount,
           CASE WHEN max(amount) > 400000 THEN 'Y' END AS highval, max(sent_at) AS last_sent_at,
           last(address ORDER BY sent_at, partition_no, offset_no) AS last_address
    FROM {DECODED_MESSAGES}
    WHERE {filled("name")}
    GROUP BY name
"""

HEADLINE_FIGURES = f"""
    SELECT count(*) AS num_records, count(amount) AS with_amount, coalesce(sum(amount), 0)::bigint AS total_amount,
           avg(amount) AS avg_amount, max(amount) AS max_amount,
           count(*) FILTER (amount > 400000) AS high_value_records,
           max(sent_at) AS newest_sent_at
    FROM {DECODED_MESSAGES}
"""

WINDOW_FIGURES = f"""
    SELECT time_bucket(INTERVAL 30 SECONDS, sent_at) AS window_start, count(*) AS num_records,
           coalesce(sum(amount), 0)::bigint AS total_amount, max(amount) AS max_amount,
           count(*) FILTER (amount > 400000) AS high_value_records
    FROM {DECODED_MESSAGES}
    GROUP BY ALL
"""

NEWEST_MESSAGES = f"""
    SELECT (row_number() OVER (ORDER BY sent_at DESC, partition_no DESC, offset_no DESC))::int AS row_no,
           partition_no, offset_no, id::int AS id, {_truncate_text("name")}, {_truncate_text("address")}, amount::int AS amount
    FROM {DECODED_MESSAGES}
    QUALIFY row_no <= 20
"""

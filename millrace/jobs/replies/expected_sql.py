"""Expected results of the reply queries, in DuckDB SQL."""

from millrace.jobs.expected_sql import WHITESPACE, json_object_or_null, trim_or_null

_REPLIES = f"""(
    SELECT *, response ->> '$.choices[0].message.content' AS content
    FROM (
        SELECT DISTINCT *, CASE WHEN http_status = 200 THEN {json_object_or_null("body")} END AS response
        FROM model_replies
        WHERE seq_no = 0 AND call_kind <> 'stream'
    )
)"""

CHAT_ANSWERS = f"""
    SELECT call_id,
           CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status <> 200 THEN 'http_error'
                WHEN response IS NULL THEN 'invalid_json'
                WHEN content IS NULL THEN 'no_content' ELSE 'ok' END AS status,
           content AS answer, CASE WHEN status = 'ok' THEN response ->> '$.model' END AS model_name,
           CASE WHEN status = 'ok' THEN response ->> '$.choices[0].finish_reason' END AS finish_reason
    FROM {_REPLIES}
    WHERE call_kind = 'chat'
"""

STREAMED_REPLIES = f"""
    SELECT call_id, count(*) AS chunks, coalesce(string_agg(piece, '' ORDER BY seq_no), '') AS reply_text,
           last(reason ORDER BY seq_no) FILTER (reason IS NOT NULL) AS finish_reason,
           bool_and(seq_no = place AND CASE WHEN is_last THEN coalesce(body = '[DONE]', false)
                                            ELSE chunk IS NOT NULL END) AS is_complete
    FROM (
        SELECT *, chunk ->> '$.choices[0].delta.content' AS piece, chunk ->> '$.choices[0].finish_reason' AS reason,
               row_number() OVER (PARTITION BY call_id ORDER BY seq_no) - 1 AS place,
               seq_no = max(seq_no) OVER (PARTITION BY call_id) AS is_last
        FROM (SELECT DISTINCT *, {json_object_or_null("body")} AS chunk FROM model_replies WHERE call_kind = 'stream')
    )
    GROUP BY call_id
"""

NORMALISED_TOPICS = f"""
    SELECT call_id, arg_min(label, length(lead_in)) FILTER (lead_in <> '') AS topic,
           (count(*) FILTER (lead_in <> ''))::int AS labels_mentioned
    FROM (
        SELECT call_id, label,
               regexp_extract(' ' || content || ' ', '(?is)^(.*?[^a-z])' || label || '[^a-z]', 1) AS lead_in
        FROM {_REPLIES},
             unnest(['Billing Issue', 'Network Coverage', 'Data Speed', 'Roaming', 'Device Issue',
                     'Plan Change', 'Other']) topics(label)
        WHERE call_kind = 'topic'
    )
    GROUP BY call_id
"""

RISK_RATINGS = f"""
    SELECT call_id,
           CASE lower({trim_or_null("[line[6:] FOR line IN lines IF line ILIKE 'risk:%'][1]")})
               WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'high' THEN 'High' END AS risk,
           {trim_or_null("[line[8:] FOR line IN lines IF line ILIKE 'reason:%'][1]")} AS reason,
           risk IS NOT NULL AND reason IS NOT NULL AS well_formed
    FROM (
        SELECT call_id,
               [trim(line, {WHITESPACE}) FOR line IN string_split(replace(content, '*', ''), chr(10))] AS lines
        FROM {_REPLIES}
        WHERE call_kind = 'risk'
    )
"""


def _section(heading: str) -> str:
    return trim_or_null(
        f"[part[{len(heading) + 2}:] FOR part IN parts[2:] IF part ILIKE '{heading}:%'][1]"
    )


TRIAGE_SECTIONS = rf"""
    SELECT call_id, {_section("Summary of Incident")} AS summary,
           CASE regexp_extract(lower({_section("Error Classification")}), 'infrastructure|application|configuration')
               WHEN 'infrastructure' THEN 'Infrastructure' WHEN 'application' THEN 'Application'
               WHEN 'configuration' THEN 'Configuration' END AS error_class,
           {_section("Root Cause Analysis (RCA)")} AS root_cause, {_section("Actionable Remediation")} AS remediation
    FROM (
        SELECT call_id, string_split(regexp_replace(
            replace(content, '*', ''),
            '(?im)^[0-9.# ]*((Summary of Incident|Error Classification|'
                || 'Root Cause Analysis \(RCA\)|Actionable Remediation):)',
            '*\1', 'g'), '*') AS parts
        FROM {_REPLIES}
        WHERE call_kind = 'triage'
    )
"""

SCREENED_STATEMENTS = rf"""
    WITH split AS (
        SELECT call_id, string_split(trim(content, {WHITESPACE}), chr(10)) AS lines,
               [place FOR place IN range(1, len(lines) + 1) IF starts_with(lines[place], '```')] AS fences,
               CASE WHEN len(fences) > 1 THEN lines[fences[1] + 1:fences[2] - 1] ELSE lines END AS kept
        FROM {_REPLIES}
        WHERE call_kind = 'sql'
    ),
    scanned AS (
        SELECT call_id, {trim_or_null("array_to_string(kept, chr(10))")} AS statement,
               regexp_replace(statement, '(?s)--[^\n]*|/\*.*?(\*/|$)|''(\\.?|[^''\\])*(''|$)|"(\\.?|[^"\\])*("|$)',
                              ' ', 'g') AS code,
               [upper(word) FOR word IN regexp_extract_all(code, '\w+')] AS words
        FROM split
    )
    SELECT call_id, statement,
           CASE WHEN words[1] IS NULL THEN 'empty'
                WHEN regexp_matches(code, '(?s);.*\w') THEN 'several'
                WHEN words[1] NOT IN ('SELECT', 'WITH') THEN 'not_query'
                WHEN list_has_any(words, ['INSERT', 'UPDATE', 'DELETE', 'MERGE', 'DROP', 'ALTER', 'CREATE', 'TRUNCATE',
                                          'REFLECT', 'JAVA_METHOD']) THEN 'forbidden'
                ELSE 'ok' END AS verdict
    FROM scanned
"""

AGENT_ANSWERS = f"""
    SELECT call_id,
           CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status <> 200 THEN 'http_error'
                WHEN worded IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
           CASE status WHEN 'ok' THEN worded WHEN 'timeout' THEN 'Query timed out after 60 seconds'
                WHEN 'http_error' THEN 'Query failed with status ' || http_status
                ELSE 'Sorry, I couldn''t process that query. Please try again.' END AS answer,
           CASE WHEN status = 'ok' THEN response ->> '$.outputs[0].outputs[1].results.message.text' END AS sql_text
    FROM (SELECT *, response ->> '$.outputs[0].outputs[0].results.message.text' AS worded FROM {_REPLIES})
    WHERE call_kind = 'agent'
"""

USAGE_REPORT = f"""
    SELECT received_at::date AS call_date, call_kind, coalesce(response ->> '$.model', 'unknown') AS model_name,
           count(*) AS calls, count(*) FILTER (http_status IS NULL) AS timeouts,
           count(*) FILTER (http_status <> 200) AS http_errors, count(content) AS answered,
           coalesce(sum((response ->> '$.usage.prompt_tokens')::bigint), 0)::bigint AS prompt_tokens,
           coalesce(sum((response ->> '$.usage.completion_tokens')::bigint), 0)::bigint AS completion_tokens
    FROM {_REPLIES}
    WHERE call_kind <> 'agent'
    GROUP BY ALL
"""

CHAT_HISTORIES = """
    WITH turns AS (SELECT DISTINCT * FROM conversations WHERE COLUMNS(*) IS NOT NULL)
    SELECT conv_id, turn, query_text, coalesce(len(history), 0)::int AS history_turns,
           coalesce(array_to_string(history, chr(10)), '') AS chat_history
    FROM (
        SELECT conv_id, turn, text AS query_text, (
            SELECT list(role || ': ' || text ORDER BY turn, role, text)
            FROM turns earlier
            WHERE earlier.conv_id = asking.conv_id AND earlier.turn < asking.turn
        )[-6:] AS history
        FROM turns asking
        WHERE role = 'user'
    )
"""

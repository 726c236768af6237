"""Expected results of the log queries in DuckDB SQL."""

_LINES = """(
    SELECT DISTINCT *, regexp_matches(line, '^(ERROR|FATAL) ') AS is_error FROM service_logs WHERE line IS NOT NULL
)"""

ENTRIES = f"""
    SELECT run_id, min(line_no) AS first_line_no, arg_min(logged_at, line_no) AS logged_at, max(level) AS level,
           count(*) AS line_count, string_agg(line, chr(10) ORDER BY line_no) AS entry_text
    FROM (
        SELECT *, nullif(regexp_extract(line, '^(DEBUG|INFO|WARN|ERROR|FATAL) ', 1), '') AS level,
               count(level) OVER (PARTITION BY run_id ORDER BY line_no) AS entry_no
        FROM {_LINES}
    )
    GROUP BY run_id, entry_no
"""

ERROR_PATTERNS = f"""
    SELECT service, regexp_replace(line, '[0-9]+', '#', 'g') AS pattern,
           row_number() OVER (PARTITION BY service ORDER BY count(*) DESC, pattern) AS rank_no,
           count(*) AS occurrences, count(DISTINCT run_id) AS runs, min(logged_at) AS first_seen,
           max(logged_at) AS last_seen, first(line ORDER BY run_id, line_no) AS example_line
    FROM {_LINES}
    WHERE is_error
    GROUP BY service, pattern
"""

FIRST_ERROR_CONTEXTS = f"""
    WITH placed AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY line_no) AS place FROM {_LINES}),
    failed AS (
        SELECT run_id, arg_min(service, place) AS service, count(*) AS error_lines, min(line_no) AS first_error_line_no,
               arg_min(logged_at, place) AS first_error_at, min(place) AS error_place
        FROM placed
        WHERE is_error
        GROUP BY run_id
    )
    SELECT run_id, failed.service, error_lines, first_error_line_no, first_error_at, count(*)::int AS context_lines,
           string_agg(line, chr(10) ORDER BY line_no) AS log_context
    FROM failed JOIN placed USING (run_id)
    WHERE abs(place - error_place) <= 20
    GROUP BY ALL
"""

INCIDENTS = f"""
    SELECT service, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS error_lines,
           count(*) FILTER (starts_with(line, 'FATAL ')) AS fatal_lines
    FROM (
        SELECT *, count(*) FILTER (pause > INTERVAL 300 SECONDS)
                  OVER (PARTITION BY service ORDER BY logged_at) AS incident
        FROM (
            SELECT *, logged_at - lag(logged_at) OVER (PARTITION BY service ORDER BY logged_at) AS pause
            FROM {_LINES}
            WHERE is_error
        )
    )
    GROUP BY service, incident
"""

FOLLOWUP_CHATS = f"""
    WITH RECURSIVE contexts AS (
        SELECT run_id, string_agg(occurrences || ' ' || pattern, chr(10) ORDER BY first_line_no) AS context
        FROM (
            SELECT run_id, regexp_replace(line, '[0-9]+', '#', 'g') AS pattern, count(*) AS occurrences,
                   min(line_no) AS first_line_no
            FROM {_LINES} WHERE is_error GROUP BY ALL
        )
        GROUP BY run_id
    ),
    turns(run_id, context, turn_no, query_text, prompt, history) AS (
        SELECT run_id, context, 0, '', '', '' FROM contexts
        UNION ALL
        SELECT run_id, context, turn_no + 1,
               ['What failed first?', 'Why did that happen?', 'How do I fix it?'][turn_no + 1] AS question,
               concat_ws(chr(10), 'Context:', context, '', 'Chat_Conversations:', history, '', 'Query:', question)
                   AS sent,
               concat_ws(chr(10), nullif(history, ''), 'user: ' || question, 'assistant: ' || sha256(sent))
        FROM turns WHERE turn_no < 3
    )
    SELECT run_id, turn_no, query_text, prompt, sha256(prompt) AS answer FROM turns WHERE turn_no > 0
"""

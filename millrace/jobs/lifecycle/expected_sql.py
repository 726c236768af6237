"""Expected table-maintenance results in DuckDB SQL, excluding nondeterministic snapshot IDs and commit times."""

from millrace.jobs.payments.expected_sql import WITHIN_LENGTH_LIMITS

IS_EARLY = "coalesce(received_at < '2025-03-08', false)"

_LOAD_SIZES = f"""(
    SELECT count(*) FILTER ({IS_EARLY}) AS one_week, count(*) FILTER (received_at < '2025-03-15') AS two_weeks,
           count(*) AS everything, count(*) FILTER (amount < 0) AS negative, count(*) FILTER (amount > 400000) AS high
    FROM payments
)"""

CREATED_AND_APPENDED = (
    f"SELECT id, name, address, amount FROM payments WHERE {WITHIN_LENGTH_LIMITS}"
)

WITH_ADDED_COLUMN = f"""
    SELECT id, name, address, amount, CASE WHEN NOT {IS_EARLY} THEN received_at END AS received_at FROM payments
"""

WITH_RENAMED_COLUMN = f"SELECT id, name AS payer, amount, CASE WHEN NOT {IS_EARLY} THEN name END AS name FROM payments"

SNAPSHOT_FIGURES = f"""
    SELECT unnest([1, 2, 3, 4]) AS commit_no, unnest([NULL, 1, 2, 3]) AS parent_commit_no,
           unnest(['append', 'append', 'append', 'overwrite']) AS operation,
           unnest([one_week, two_weeks - one_week, everything - two_weeks, negative]) AS changed_records,
           unnest([one_week, two_weeks, everything, everything]) AS total_records
    FROM {_LOAD_SIZES}
"""

HISTORY_FIGURES = f"""
    SELECT unnest([1, 2, 3, 4, 5]) AS commit_no, unnest([NULL, 1, 2, NULL, 4]) AS parent_commit_no,
           unnest([false, false, false, true, true]) AS is_current_ancestor,
           unnest([one_week, two_weeks, everything, high, everything]) AS total_records,
           unnest([5, 5, 5, 2, 2]) AS column_count
    FROM {_LOAD_SIZES}
"""

SNAPSHOT_CHANGES = f"""
    WITH earlier AS (SELECT id, name, address, amount, NULL::varchar AS highval FROM payments WHERE {IS_EARLY}),
    later AS (SELECT id, name, address, amount, CASE WHEN amount > 400000 THEN 'Y' END AS highval FROM payments)
    SELECT *, 'added' AS change_kind, count(*) AS copies FROM (FROM later EXCEPT ALL FROM earlier) GROUP BY ALL
    UNION ALL
    SELECT *, 'removed', count(*) FROM (FROM earlier EXCEPT ALL FROM later) GROUP BY ALL
"""

COMPACTED_AND_EXPIRED = """
    SELECT 3 AS commit_no, * FROM payments WHERE received_at < '2025-03-15' UNION ALL SELECT 4, * FROM payments
"""

"""Shared DuckDB SQL fragments for the job packages' expected results."""

WHITESPACE = "' ' || chr(9) || chr(13) || chr(10)"


def filled(expr: str) -> str:
    """Build a predicate that checks that ``expr`` is not blank. It never evaluates to null."""
    return f"coalesce(trim({expr}, {WHITESPACE}) <> '', false)"


def trim_or_null(expr: str) -> str:
    """Build SQL that trims ``expr`` and converts blank strings to null."""
    return f"nullif(trim({expr}, {WHITESPACE}), '')"


def json_object_or_null(expr: str) -> str:
    """Build SQL that returns ``expr`` if it is a single valid JSON object, and null otherwise."""
    return f"CASE WHEN json_valid({expr}) AND starts_with(ltrim({expr}, {WHITESPACE}), '{{') THEN {expr} END"


def select_data_lines(table: str) -> str:
    """Build a subquery over a table of CSV lines that excludes blank lines and each file's header."""
    return f"""(
        SELECT * FROM {table} WHERE {filled("line")}
        QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) > 1
    )"""

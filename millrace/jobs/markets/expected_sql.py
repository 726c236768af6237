"""Expected index closing prices in DuckDB SQL."""

from millrace.jobs.expected_sql import select_data_lines
from millrace.jobs.markets.closes import INDEX_COLUMNS

_CLOSES = ", ".join(
    f"CASE WHEN isfinite(numbers[{position}]) THEN numbers[{position}] END AS {name}"
    for position, name in enumerate(INDEX_COLUMNS, start=1)
)

DAILY_CLOSES = f"""
    SELECT file_path, line_no, {_CLOSES}
    FROM (SELECT *, try_cast(string_split(line, ',') AS double[]) AS numbers FROM {select_data_lines("index_lines")})
"""

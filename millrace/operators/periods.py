"""Split a table into time-based batches for backfills that commit one period at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions.times import is_before


def split_at_days(
    df: DataFrame, time_col: str, cutoff_dates: Sequence[str]
) -> list[DataFrame]:
    """Return one batch before each ascending cutoff date, plus a final batch of the rest, including null timestamps."""
    batches = []
    for cutoff_date in cutoff_dates:
        batches.append(df.filter(is_before(time_col, cutoff_date)))
        df = df.filter(~is_before(time_col, cutoff_date))
    return [*batches, df]

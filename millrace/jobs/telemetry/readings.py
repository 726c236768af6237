"""Parse raw telemetry strings into typed readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.cells import to_plain_decimal, to_spaced_time
from millrace.functions.structs import evaluate_once
from millrace.functions.text import is_blank
from millrace.operators.quarantine import QuarantineResult, write_with_quarantine

MEASURES = ("volt", "rotate", "pressure", "vibration")
TEXT_COLUMNS = ("datetime", "machineid", *MEASURES)
READING_COLUMNS = ("machineid", "reading_at", *MEASURES)


def _typed_columns() -> dict:
    """Return parsing expressions by column name. Each evaluates to null for invalid input."""
    return {
        "machineid": F.when(~is_blank("machineid"), F.col("machineid")),
        "reading_at": to_spaced_time(F.col("datetime")),
        **{name: to_plain_decimal(F.col(name)) for name in MEASURES},
    }


def valid_readings(raw_df: DataFrame) -> DataFrame:
    """Return typed rows with a machine ID, a valid timestamp and four plain decimals. Other columns pass through."""
    passthrough_columns = (name for name in raw_df.columns if name not in TEXT_COLUMNS)
    return raw_df.select(
        evaluate_once(**_typed_columns()), *passthrough_columns
    ).dropna(subset=list(READING_COLUMNS))


def load_typed(raw_df: DataFrame, output_dir: str) -> QuarantineResult:
    """Write valid readings as typed rows, and quarantine invalid rows unchanged with their first ``failing_column``."""
    typed = raw_df.select(
        evaluate_once(**_typed_columns()),
        "landed_at",
        F.struct(*raw_df.columns).alias("landed_row"),
    )
    source_columns = {"reading_at": "datetime"}
    failing_column = F.coalesce(
        *(
            F.when(F.isnull(name), source_columns.get(name, name))
            for name in READING_COLUMNS
        )
    )
    rejected_row = F.when(failing_column.isNotNull(), F.col("landed_row"))
    validated = typed.withColumns(
        {"failing_column": failing_column, "landed_row": rejected_row}
    )
    accepted, quarantined = write_with_quarantine(
        validated, F.isnull("failing_column"), output_dir
    )
    return QuarantineResult(
        accepted.select(*READING_COLUMNS, "landed_at"),
        quarantined.select("landed_row.*", "failing_column"),
    )

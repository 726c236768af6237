"""Data quality checks for flow values that an unvalidated conversion would silently drop or accept."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.cells import to_address, to_compact_time
from millrace.functions.structs import evaluate_once
from millrace.jobs.flows.layout import (
    FIELDS,
    NUMERIC_FIELDS,
    Field,
    parse_flow_lines,
    cast_fields,
)
from millrace.operators.quarantine import QuarantineResult, write_with_quarantine
from millrace.sources.lines import cell_count

SIGNED_64_BIT_MAX = 2**63 - 1


def build_quality_report(raw_df: DataFrame) -> DataFrame:
    """Count the empty, unparseable, out-of-range and valid raw values of each numeric field in a single scan.

    ``above_signed_cells`` counts the valid values that would overflow a signed 64-bit column.
    """
    not_null_flags = (
        F.isnotnull(field.name).alias(f"{field.name}_filled")
        for field in NUMERIC_FIELDS
    )
    parsed_df = raw_df.select(
        *not_null_flags, *(field.from_cell() for field in NUMERIC_FIELDS)
    )
    counts_sql = ", ".join(_build_field_counts_sql(field) for field in NUMERIC_FIELDS)
    return (
        parsed_df.selectExpr("count(*) AS records", f"array({counts_sql}) AS fields")
        .select("records", F.inline("fields"))
        .selectExpr(
            "field_name",
            "field_no",
            "records - filled AS empty_cells",
            "filled - readable AS unreadable_cells",
            "readable - good AS out_of_range_cells",
            "good AS good_cells",
            "above_signed AS above_signed_cells",
        )
    )


def _build_field_counts_sql(field: Field) -> str:
    overflow_count_sql = (
        f"count_if({field.in_range()} AND {field.name} > {SIGNED_64_BIT_MAX})"
    )
    return f"""struct(
        '{field.name}' AS field_name,
        {FIELDS.index(field) + 1} AS field_no,
        count_if({field.name}_filled) AS filled,
        count({field.name}) AS readable,
        count_if({field.in_range()}) AS good,
        {overflow_count_sql if field.limit > SIGNED_64_BIT_MAX else "0L"} AS above_signed
    )"""


def load_validated(lines: DataFrame, output_folder: str) -> QuarantineResult:
    """Write the valid records from a table of CSV lines and quarantine the rest with their ``line`` and ``reason``.

    The reason is the first failed check, in order: ``cell_count``, ``bad_time``, ``bad_address``, ``bad_number``.
    Every record keeps its ``file_path`` and ``line_no``.
    """
    numbers_in_range = F.expr(
        " AND ".join(field.in_range() for field in NUMERIC_FIELDS)
    )
    reason = (
        F.when(cell_count(F.col("line")) != len(FIELDS), "cell_count")
        .when(to_compact_time(F.col("timestamp")).isNull(), "bad_time")
        .when(
            to_address(F.col("ip_string1")).isNull()
            | to_address(F.col("ip_string2")).isNull(),
            "bad_address",
        )
        .when(~numbers_in_range.eqNullSafe(True), "bad_number")
    )
    validated_df = cast_fields(
        parse_flow_lines(lines), "file_path", "line_no", "line"
    ).select("*", evaluate_once(reason=reason))
    records = validated_df.withColumn(
        "line", F.when(F.isnotnull("reason"), F.col("line"))
    )
    return write_with_quarantine(records, F.isnull("reason"), output_folder)

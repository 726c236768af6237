"""Identify and flag high-value payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.jobs.payments.messages import (
    FIELD_NAMES,
    HIGH_VALUE_THRESHOLD,
    IS_HIGH_VALUE,
)
from millrace.plans import migration
from millrace.plans.migration import Step
from millrace.tables.base import Table

HIGH_VALUE_FLAG = ("highval", "Y")
IS_FLAGGED = "highval = 'Y'"


def build_client_report(
    payments: DataFrame, threshold: int = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return the payments strictly above ``threshold``, projected to the report schema."""
    return payments.filter(F.col("amount") > threshold).select(
        F.col("id").cast("string").alias("payment_ref"),
        F.col("name").alias("client"),
        "amount",
        F.col("received_at").cast("date").alias("received_on"),
    )


def build_migration_steps(payments: DataFrame) -> list[Step]:
    """Build the steps that copy payments to a working table and flag high-value rows, previewing each change."""
    return [
        Step(
            migration.replace_with(payments.select(*FIELD_NAMES)),
            "Copy the payments to the working table",
        ),
        Step(migration.preview(), "Check the copy", export=True),
        Step(
            migration.add_column("selcol", "varchar(10)"), "Add a column for the flag"
        ),
        Step(migration.preview(), "Check that the new column is empty", export=True),
        Step(
            migration.rename_column("selcol", "highval"),
            "Give the column its final name",
        ),
        Step(migration.preview(), "Check the new name", export=True),
        Step(
            migration.update({"highval": "'Y'"}, IS_HIGH_VALUE),
            "Flag the payments of high value",
        ),
        Step(migration.preview(), "Check the flags", export=True),
        Step(
            migration.select_where(IS_FLAGGED), "List the flagged payments", export=True
        ),
    ]


def migrate(payments: DataFrame, working_table: Table) -> DataFrame:
    """Run the high-value flag migration and return the working table. The source is not modified."""
    return migration.apply_steps(working_table, build_migration_steps(payments))


def migrate_with_audit(
    payments: DataFrame, working_table: Table, audit_folder: str
) -> DataFrame:
    """Run the high-value flag migration with a run log and CSV exports, and return one row per step."""
    return migration.run_with_audit(
        working_table, build_migration_steps(payments), audit_folder, HIGH_VALUE_FLAG
    )

"""Table-maintenance queries over weekly batches of the ``payments`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.payments.messages import (
    FIELD_NAMES,
    IS_HIGH_VALUE,
    TABLE_SCHEMA,
    UNBOUNDED_SCHEMA,
)
from millrace.operators.periods import split_at_days
from millrace.sources.folders import read_table
from millrace.tables.loading import ValidatedTable
from millrace.tables.lookback import changes_between, read_all_snapshots
from millrace.tables.maintenance import TARGET_FILE_BYTES, compact
from millrace.tables.versioned import VersionedTable
from millrace.tables.warehouse import Warehouse, scratch_table

SECOND_WEEK = "2025-03-08"
THIRD_WEEK = "2025-03-15"


def split_payment_batches(
    spark: SparkSession, data_dir: str, *cutoff_dates: str
) -> list[DataFrame]:
    """Split payments by ``received_at`` into one batch before each cutoff date and a final batch of remaining rows."""
    return split_at_days(
        read_table(spark, data_dir, "payments"), "received_at", cutoff_dates
    )


def _load_weekly_batches(spark: SparkSession, data_dir: str) -> VersionedTable:
    table = scratch_table(spark, "payments")
    table.create_if_missing(f"{UNBOUNDED_SCHEMA}, received_at timestamp_ntz")
    for batch_df in split_payment_batches(spark, data_dir, SECOND_WEEK, THIRD_WEEK):
        table.append(batch_df)
    return table


def created_and_appended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after two loads, each creating it if missing and quarantining rows that exceed length limits."""
    warehouse = Warehouse.scratch(spark)
    target = ValidatedTable(
        warehouse.table("sales.payments"),
        warehouse.table("sales.quarantine"),
        TABLE_SCHEMA,
    )
    for batch_df in split_payment_batches(spark, data_dir, SECOND_WEEK):
        target.create_if_missing(batch_df.schema)
        target.append(batch_df)
    return warehouse.table("sales.payments").read()


def with_added_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after adding ``received_at`` between two loads, without rewriting existing data files."""
    first_batch, second_batch = split_payment_batches(spark, data_dir, SECOND_WEEK)
    table = scratch_table(spark, "payments")
    table.replace(first_batch.select(*FIELD_NAMES))
    table.add_column("received_at", "timestamp_ntz")
    table.append(second_batch)
    return table.read()


def with_renamed_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after renaming ``name`` to ``payer`` and adding a new ``name``, null for existing rows."""
    first_batch, second_batch = split_payment_batches(spark, data_dir, SECOND_WEEK)
    table = scratch_table(spark, "payments")
    table.replace(first_batch.select("id", "name", "amount"))
    table.rename_column("name", "payer")
    table.add_column("name", "string")
    table.append(
        second_batch.select("id", F.col("name").alias("payer"), "amount", "name")
    )
    return table.read()


def snapshot_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshots from three weekly loads and an update that sets negative amounts to null."""
    table = _load_weekly_batches(spark, data_dir)
    table.update({"amount": "NULL"}, "amount < 0")
    return table.snapshots().drop("column_count", "first_ancestor_id")


def replacement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of a table that was loaded, replaced by a query on itself, and appended to."""
    table = _load_weekly_batches(spark, data_dir)
    table.replace(table.read().filter(IS_HIGH_VALUE).select("id", "amount"))
    remaining_df = read_table(spark, data_dir, "payments").filter(
        f"amount IS NULL OR NOT {IS_HIGH_VALUE}"
    )
    table.append(remaining_df.select("id", "amount"))
    return table.history().select(
        "commit_no",
        "made_current_at",
        F.col("snapshot_id").cast("string").alias("snapshot"),
        F.col("parent_id").cast("string").alias("parent"),
        "parent_commit_no",
        "is_current_ancestor",
        "total_records",
        "column_count",
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level changes since the first load, after appending a second batch and flagging high values."""
    first_batch, second_batch = split_payment_batches(spark, data_dir, SECOND_WEEK)
    table = scratch_table(spark, "payments")
    table.create_if_missing(f"{UNBOUNDED_SCHEMA}, highval string")
    table.append(first_batch.select(*FIELD_NAMES))
    first_snapshot_id = table.snapshot_id()
    table.append(second_batch.select(*FIELD_NAMES))
    table.update({"highval": "'Y'"}, IS_HIGH_VALUE)
    return changes_between(table, first_snapshot_id, table.snapshot_id())


def compacted_and_expired(
    spark: SparkSession,
    data_dir: str,
    keep_snapshots: int = 2,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Read the snapshots retained after two loads, a compaction, a third load and snapshot expiration."""
    *initial_batches, final_batch = split_payment_batches(
        spark, data_dir, SECOND_WEEK, THIRD_WEEK
    )
    table = scratch_table(spark, "payments")
    table.create_if_missing(f"{UNBOUNDED_SCHEMA}, received_at timestamp_ntz")
    for batch_df in initial_batches:
        table.append(batch_df)
    compact(table, target_file_bytes)
    table.append(final_batch)
    table.expire_snapshots(keep_snapshots)
    return read_all_snapshots(table)

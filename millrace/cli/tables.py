"""CLI commands for tables. ``--warehouse`` is a directory, or ``iceberg://catalog`` for a configured Spark catalog."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace import jobs
from millrace.cli.locations import open_table
from millrace.jobs.invoices.register import load_register
from millrace.jobs.payments import high_value
from millrace.operators import inspection
from millrace.sources.folders import read_folder
from millrace.tables import maintenance
from millrace.tables.lookback import changes_between
from millrace.tables.warehouse import Warehouse


def migrate_payments(
    spark: SparkSession,
    warehouse: str,
    source_table: str,
    working_table: str,
    audit_folder: str | None = None,
    trial_rows: int | None = None,
) -> DataFrame:
    """Copy a payments table and flag high-value payments.

    With --audit-folder, log and export every step. With --trial-rows, limit the migration to that many rows.
    """
    if source_table == working_table:
        raise SystemExit(
            "--working-table must differ from --source-table, which is left unchanged"
        )
    source_df = open_table(spark, warehouse, source_table).read()
    target = open_table(spark, warehouse, working_table)
    if trial_rows is not None:
        source_df = source_df.limit(trial_rows)
    if audit_folder:
        return high_value.migrate_with_audit(source_df, target, audit_folder)
    return high_value.migrate(source_df, target)


def register_invoices(
    spark: SparkSession, documents: str, warehouse: str, table: str, quarantine: str
) -> DataFrame:
    """Load the current record for each stored invoice into a table and quarantine rejected documents."""
    register_table = open_table(spark, warehouse, table)
    load_register(
        spark.read.parquet(documents),
        register_table,
        open_table(spark, warehouse, quarantine),
    )
    return register_table.read()


def read_table(
    spark: SparkSession, warehouse: str, table: str, snapshot_id: int | None = None
) -> DataFrame:
    """Read a table at the given snapshot, defaulting to the current one."""
    return open_table(spark, warehouse, table).read(snapshot_id)


def show_snapshots(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """List a table's snapshots."""
    return open_table(spark, warehouse, table).snapshots().orderBy("committed_at")


def show_history(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """List when each snapshot became current and whether it is an ancestor of the current snapshot."""
    return open_table(spark, warehouse, table).history().orderBy("made_current_at")


def show_changes(
    spark: SparkSession, warehouse: str, table: str, earlier_id: int, later_id: int
) -> DataFrame:
    """List the rows added and removed between two snapshots of a table in a warehouse directory."""
    return changes_between(
        Warehouse(spark, warehouse).table(table), earlier_id, later_id
    )


def compact_table(spark: SparkSession, warehouse: str, table: str) -> None:
    """Compact the small files of a table in a warehouse directory."""
    maintenance.compact(Warehouse(spark, warehouse).table(table))


def maintain_table(
    spark: SparkSession,
    warehouse: str,
    table: str,
    keep_snapshots: int,
    target_file_bytes: int = maintenance.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a table and expire its old snapshots; report file and byte counts before and after."""
    return maintenance.run_maintenance(
        Warehouse(spark, warehouse).table(table), target_file_bytes, keep_snapshots
    ).storage


def show_unused(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """List directories referenced only by a table's expired snapshots. They are safe to delete."""
    return Warehouse(spark, warehouse).table(table).unused_folders()


def profile(spark: SparkSession, path: str) -> DataFrame:
    """Profile the columns of a Parquet dataset."""
    return inspection.profile(read_folder(spark, path))


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in query, such as telemetry.reporting_gaps, on a directory of Parquet tables."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name}. The command list-queries shows those there are."
        )
    return queries[name](spark, data_dir)


def list_queries(spark: SparkSession) -> str:
    """List the built-in queries with a summary of each."""
    summaries = {
        name: inspect.getdoc(function).partition("\n")[0]
        for name, function in discover_queries().items()
    }
    return "\n".join(f"{name}\n    {summary}" for name, summary in summaries.items())


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions from all job packages, keyed by ``package.function``."""
    queries = {}
    for module in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        *_, package, module_basename = module.name.split(".")
        if module_basename == "queries":
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                returns_dataframe = (
                    inspect.signature(function).return_annotation is DataFrame
                )
                if (
                    function.__module__ == module.name
                    and returns_dataframe
                    and not name.startswith("_")
                ):
                    queries[f"{package}.{name}"] = function
    return queries


COMMANDS = (
    migrate_payments,
    register_invoices,
    read_table,
    show_snapshots,
    show_history,
    show_changes,
    compact_table,
    maintain_table,
    show_unused,
    profile,
    query,
    list_queries,
)

"""Migration scripts: ordered steps applied to a table, with a run log and CSV exports for auditing."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.reports import create_report_df
from millrace.sources import delimited, paths
from millrace.tables.base import Table

AUDIT_COLUMNS = "step_no int, action string, column_names string, table_rows bigint, flagged_rows bigint, exported_rows bigint"


@dataclass(frozen=True)
class Action:
    """An operation on a table. ``apply`` either modifies the table or returns rows from it.

    Schema-only actions list the ``columns`` that they add, drop or rename.
    """

    name: str
    detail: str
    apply: Callable[[Table], DataFrame | None]
    columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class Step:
    """An action with a comment for the log. If ``export`` is set, the resulting rows are saved as CSV."""

    action: Action
    comment: str
    export: bool = False


def replace_with(df: DataFrame) -> Action:
    """Create the table from ``df``, or overwrite its schema and data."""
    return Action("replace", ", ".join(df.columns), lambda table: table.replace(df))


def add_column(name: str, data_type: str) -> Action:
    """Append a column to the schema."""
    return Action(
        "add_column",
        f"{name} {data_type}",
        lambda table: table.add_column(name, data_type),
        (name,),
    )


def rename_column(name: str, new_name: str) -> Action:
    """Rename a column."""
    names = name, new_name
    return Action(
        "rename_column",
        " to ".join(names),
        lambda table: table.rename_column(*names),
        names,
    )


def update(assignments: Mapping[str, str], condition: str) -> Action:
    """Update columns in the rows that match ``condition``."""
    set_clause = ", ".join(f"{name} = {value}" for name, value in assignments.items())
    return Action(
        "update",
        f"{set_clause} where {condition}",
        lambda table: table.update(assignments, condition),
    )


def preview(num_rows: int = 10) -> Action:
    """Return up to ``num_rows`` arbitrary rows."""
    return Action(
        "preview", f"{num_rows} rows", lambda table: table.read().limit(num_rows)
    )


def select_where(condition: str) -> Action:
    """Return all rows that match ``condition``."""
    return Action("filter", condition, lambda table: table.read().filter(condition))


def apply_steps(table: Table, steps: Sequence[Step]) -> DataFrame:
    """Apply the migration steps without auditing and return the table's rows."""
    for step in steps:
        step.action.apply(table)
    return table.read()


def run_with_audit(
    table: Table, steps: Sequence[Step], audit_dir: str, flag: tuple[str, str]
) -> DataFrame:
    """Run a migration and return one audit row per step, describing the table after that step.

    ``flag`` is a (column, value) pair; matching rows are counted once that column exists. The run writes
    ``migration_<yyyyMMdd_HHmmss>.log``, even on failure, and a directory of that name with a subdirectory per export.
    """
    run_path = _reserve_run_name(table, audit_dir)
    log_lines, audit_records, stats = [], [], None
    try:
        for step_no, step in enumerate(steps, start=1):
            log_lines.append(
                f"step {step_no}: {step.comment}\n  {step.action.name} {step.action.detail}"
            )
            result_df = step.action.apply(table)
            if stats and step.action.columns and flag[0] not in step.action.columns:
                stats = ",".join(table.read().columns), *stats[1:]
            elif result_df is None or stats is None:
                stats = _get_table_stats(table.read(), flag)
            exported_count = None
            if step.export:
                exported_count = _export_and_count(
                    table.read() if result_df is None else result_df,
                    f"{run_path}/step_{step_no:02d}",
                )
            audit_records.append((step_no, step.action.name, *stats, exported_count))
            log_lines.append(
                "  columns {}; {} rows, {} flagged, {} exported".format(
                    *stats, exported_count or 0
                )
            )
    except Exception as error:
        log_lines.append(f"  failed: {error}")
        raise
    finally:
        paths.write_new_file(
            table.spark, f"{run_path}.log", "\n".join([*log_lines, ""]).encode()
        )
    return create_report_df(table.spark, audit_records, AUDIT_COLUMNS)


def _reserve_run_name(table: Table, audit_dir: str) -> str:
    """Create a timestamped run directory and return its path. Later runs within the same second get a suffix."""
    base_path = f"{audit_dir.rstrip('/')}/migration_{datetime.now(UTC):%Y%m%d_%H%M%S}"
    candidates = (
        base_path if suffix == 1 else f"{base_path}_{suffix}" for suffix in count(1)
    )
    run_path = next(path for path in candidates if not paths.exists(table.spark, path))
    paths.make_folder(table.spark, run_path)
    return run_path


def _get_table_stats(df: DataFrame, flag: tuple[str, str]) -> tuple[str, int, int]:
    column, value = flag
    is_flagged = F.col(column) == value if column in df.columns else F.lit(False)
    return ",".join(df.columns), *df.agg(F.count("*"), F.count_if(is_flagged)).first()


def _export_and_count(df: DataFrame, output_dir: str) -> int:
    delimited.export_csv(df, output_dir)
    return delimited.read_export(df.sparkSession, output_dir, df.schema).count()

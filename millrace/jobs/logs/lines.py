"""Parse and aggregate log lines. Rows are deduplicated, and a single run may far exceed one task's memory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import concat_ordered
from millrace.functions.text import mask_numbers
from millrace.operators.joins import join_before_grouping
from millrace.operators.ordered import aggregate_sessions, top_n_per_key, with_rank
from millrace.workspace import materialize

_LOG_LEVEL_PATTERN = r"\A(?:DEBUG|INFO|WARN|ERROR|FATAL)(?= )"


def is_fatal() -> Column:
    """Return a predicate matching lines at level FATAL."""
    return F.col("line").startswith("FATAL ")


def is_error() -> Column:
    """Return a predicate matching lines at level ERROR or FATAL."""
    return F.col("line").startswith("ERROR ") | is_fatal()


def error_lines(logs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated error lines with ``run_id``, ``line_no`` and ``extra_columns``."""
    return (
        logs.filter(is_error()).select("run_id", "line_no", *extra_columns).distinct()
    )


def assemble_entries(logs: DataFrame) -> DataFrame:
    """Return one row per entry: a line starting with a log level plus its continuation lines, such as a stack trace."""
    lines = logs.filter("line IS NOT NULL").select(
        "run_id", "line_no", "logged_at", "line"
    )
    aggregations = [
        F.min("line_no").alias("first_line_no"),
        F.min_by("logged_at", "line_no").alias("logged_at"),
        F.count("*").alias("line_count"),
        concat_ordered("line", "line_no", "\n").alias("entry_text"),
    ]
    entries = aggregate_sessions(
        lines,
        ["run_id"],
        "line_no",
        F.col("line").rlike(_LOG_LEVEL_PATTERN),
        aggregations,
    )
    level = F.regexp_substr("entry_text", F.lit(_LOG_LEVEL_PATTERN))
    return entries.select(
        "run_id",
        "first_line_no",
        "logged_at",
        level.alias("level"),
        "line_count",
        "entry_text",
    )


def rank_error_patterns(logs: DataFrame) -> DataFrame:
    """Rank each service's error patterns (line text with numbers masked) by frequency."""
    errors = error_lines(logs, "service", "logged_at", "line")
    patterns = errors.groupBy("service", mask_numbers("line").alias("pattern")).agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("run_id").alias("runs"),
        F.min("logged_at").alias("first_seen"),
        F.max("logged_at").alias("last_seen"),
        F.min(F.struct("run_id", "line_no", "line"))["line"].alias("example_line"),
    )
    ranked = with_rank(
        patterns, ["service"], [F.desc("occurrences"), "pattern"], "rank_no"
    )
    return ranked.select("service", "pattern", "rank_no", *patterns.columns[2:])


def aggregate_run_patterns(logs: DataFrame) -> DataFrame:
    """Group errors by run and number-masked text, returning ``occurrences`` and the ``first`` and ``last`` lines."""
    errors = error_lines(logs, "service", "logged_at", "line")
    line_struct = F.struct("line_no", "service", "logged_at", "line")
    return errors.groupBy("run_id", mask_numbers("line").alias("pattern")).agg(
        F.count("*").alias("occurrences"),
        F.min(line_struct).alias("first"),
        F.max(line_struct).alias("last"),
    )


def format_pattern_list() -> Column:
    """Aggregate ``aggregate_run_patterns`` rows into lines of count and pattern, ordered by first occurrence."""
    entries = F.collect_list(
        F.struct(
            "first.line_no", F.concat_ws(" ", "occurrences", "pattern").alias("entry")
        )
    )
    return F.array_join(F.sort_array(entries)["entry"], "\n")


def extract_first_error_context(logs: DataFrame, lines_around: int = 20) -> DataFrame:
    """Return each failed run's first error and up to ``lines_around`` lines on each side as ``log_context``."""
    first_error = F.min(F.struct("line_no", "service", "logged_at"))
    failed_runs = materialize(
        error_lines(logs, "service", "logged_at")
        .groupBy("run_id")
        .agg(
            first_error["service"].alias("service"),
            F.count("*").alias("error_lines"),
            first_error["line_no"].alias("first_error_line_no"),
            first_error["logged_at"].alias("first_error_at"),
        ),
        "failed_runs",
    )
    offset = F.col("line_no") - F.col("first_error_line_no")
    lines = (
        join_before_grouping(
            logs, failed_runs.select("run_id", "first_error_line_no"), ["run_id"]
        )
        .filter("line IS NOT NULL")
        .select(
            "run_id",
            "line_no",
            "line",
            F.sign(offset).cast("int").alias("side"),
            F.abs(offset).alias("distance"),
        )
        .distinct()
    )
    nearest_lines = top_n_per_key(
        lines, ["run_id", "side"], ["distance"], max(lines_around, 1)
    )
    contexts = (
        nearest_lines.filter((F.col("side") == 0) | (F.col("rank_no") <= lines_around))
        .groupBy("run_id")
        .agg(
            F.count("*").cast("int").alias("context_lines"),
            concat_ordered("line", "line_no", "\n").alias("log_context"),
        )
    )
    return failed_runs.join(contexts, "run_id")

"""Error classification, root cause analysis and remediation steps for failed runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.labels import (
    extract_first_label,
    extract_section,
    strip_emphasis,
)
from millrace.functions.prompts import Prompt, render_template
from millrace.jobs.logs.lines import (
    error_lines,
    format_pattern_list,
    aggregate_run_patterns,
)
from millrace.models.chat import ChatClient, call_status
from millrace.models.classifier import Classifier, is_held_out, word_terms

ERROR_CLASSES = ("Infrastructure", "Application", "Configuration")

# Triage report section headings, keyed by output column.
HEADINGS = {
    "summary": "Summary of Incident",
    "error_class": "Error Classification",
    "root_cause": "Root Cause Analysis (RCA)",
    "remediation": "Actionable Remediation",
}

TRIAGE_PROMPT = Prompt(
    system=(
        "You are the on-call engineer for a data platform. Work only from the errors you are shown, and reply in four "
        "sections, each starting on a new line with its heading.\n"
        f"{HEADINGS['summary']}: what failed, in one sentence.\n"
        f"{HEADINGS['error_class']}: one of {', '.join(ERROR_CLASSES)}.\n"
        f"{HEADINGS['root_cause']}: the chain of events behind the failure.\n"
        f"{HEADINGS['remediation']}: numbered steps that fix it."
    ),
    user=(
        "Service: {service}\nFirst error: {first_error}\nLast fatal error: {last_fatal}\n"
        "Similar past errors were classed as: {likely_class}\n\nAll errors of the run, after their counts:\n{patterns}"
    ),
)

# The first two on-call remediation steps for each error class.
RUNBOOKS = {
    "Infrastructure": (
        "Check the nodes, disks and links that the error names.",
        "Restore or replace what is faulty.",
    ),
    "Application": (
        "Reproduce the failing step with the same input.",
        "Fix the code and add a test for this input.",
    ),
    "Configuration": (
        "Compare the settings and rights with those of a good run.",
        "Correct the one the error names.",
    ),
}

_RUN_SUMMARY_COLUMNS = (
    "run_id",
    "service",
    "first_error_at",
    "error_lines",
    "fatal_lines",
    "decisive_line_no",
)


def train_error_classifier(logs: DataFrame) -> Classifier:
    """Train a text classifier on the manually labelled error lines, excluding the holdout set."""
    training_df = error_lines(
        logs.filter(~is_held_out("line_no")), "line", "cause_label"
    )
    return Classifier.train(
        training_df, word_terms("line"), "cause_label", ERROR_CLASSES
    )


def classify_errors(logs: DataFrame, classifier: Classifier) -> DataFrame:
    """Predict the ``error_class`` of each error line."""
    classified = classifier.classify(
        error_lines(logs, "line"), word_terms("line"), "error_class"
    )
    return classified.select(
        "run_id", "line_no", is_held_out("line_no").alias("held_out"), "error_class"
    )


def parse_triage_report(response: Column) -> dict[str, Column]:
    """Parse a model's triage report into four sections. ``error_class`` is the first class named in its section."""
    text = strip_emphasis(response)
    sections = {
        name: extract_section(text, heading, list(HEADINGS.values()))
        for name, heading in HEADINGS.items()
    }
    return sections | {
        "error_class": extract_first_label(
            sections["error_class"], ERROR_CLASSES, whole_words=False
        )
    }


def failed_runs(logs: DataFrame, classifier: Classifier) -> DataFrame:
    """Aggregate error lines into one summary row per failed run.

    ``decisive_error`` is the last fatal error or, if there is none, the last occurrence of the most frequent pattern.
    Its predicted class is the run's ``likely_class``.
    """
    patterns = classifier.classify(
        aggregate_run_patterns(logs), word_terms("pattern"), "error_class"
    )
    is_fatal = F.col("pattern").startswith("FATAL ")
    first_error = F.min("first")
    sort_keys = (
        F.when(is_fatal, F.col("last.line_no")).alias("fatal_line_no"),
        "occurrences",
        "last",
    )
    decisive = F.max(F.struct(*sort_keys, "error_class"))
    most_frequent = F.max(F.struct("occurrences", "last", "pattern"))

    def count_lines(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("occurrences")).otherwise(0))

    class_counts = (
        F.format_string(f"%d {name}", count_lines(F.col("error_class") == name))
        for name in ERROR_CLASSES
    )
    return patterns.groupBy("run_id").agg(
        first_error["service"].alias("service"),
        first_error["logged_at"].alias("first_error_at"),
        first_error["line"].alias("first_error"),
        F.sum("occurrences").alias("error_lines"),
        count_lines(is_fatal).alias("fatal_lines"),
        F.max(F.when(is_fatal, F.col("last")))["line"].alias("last_fatal"),
        decisive["last"]["line_no"].alias("decisive_line_no"),
        decisive["last"]["line"].alias("decisive_error"),
        decisive["error_class"].alias("likely_class"),
        most_frequent["pattern"].alias("commonest_error"),
        most_frequent["occurrences"].alias("commonest_count"),
        F.concat_ws(", ", *class_counts).alias("lines_by_class"),
        format_pattern_list().alias("patterns"),
    )


def triage_by_runbook(logs: DataFrame, classifier: Classifier) -> DataFrame:
    """Render one report per failed run from its error summary and its class's runbook, without a chat model."""
    runs = failed_runs(logs, classifier)
    fatal_summary = F.when(F.isnull("last_fatal"), "None was fatal.").otherwise(
        render_template(
            "The last fatal error, in line {decisive_line_no}, was '{last_fatal}'.",
            runs.columns,
        )
    )
    steps = (
        F.when(F.col("likely_class") == name, f"1. {step1}\n2. {step2}")
        for name, (step1, step2) in RUNBOOKS.items()
    )
    runs = runs.withColumns({"ending": fatal_summary, "steps": F.coalesce(*steps)})
    templates = {
        "summary": "{service} failed with '{decisive_error}'. Error lines: {error_lines} ({lines_by_class}).",
        "error_class": "{likely_class}",
        "root_cause": "The errors began with '{first_error}'. The most frequent, {commonest_count} of {error_lines}, "
        "was '{commonest_error}'. {ending}",
        "remediation": "{steps}\n3. Start {service} again and watch for the same error.",
    }
    sections = (
        render_template(template, runs.columns).alias(name)
        for name, template in templates.items()
    )
    return runs.select(*_RUN_SUMMARY_COLUMNS, *sections, "patterns")


def triage_runs(
    logs: DataFrame, classifier: Classifier, client: ChatClient
) -> DataFrame:
    """Generate one report per failed run by prompting a chat model with all its error patterns and predicted class."""
    responses = client.ask(failed_runs(logs, classifier), TRIAGE_PROMPT, temperature=0)
    reports = responses.withColumns(parse_triage_report(F.col("answer")))
    return reports.select(
        *_RUN_SUMMARY_COLUMNS, call_status().alias("status"), *HEADINGS, "error"
    )

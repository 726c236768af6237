"""Extract labels and labelled values from loosely formatted text. Matching is ASCII case-insensitive."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.text import trimmed_or_null


def build_label_pattern(labels: Sequence[str]) -> str:
    """Build a regex that matches any of the labels literally."""
    return "(?:" + "|".join(re.escape(label) for label in labels) + ")"


def _build_whole_word_pattern(labels: Sequence[str]) -> str:
    return f"(?i)(?<![a-z]){build_label_pattern(labels)}(?![a-z])"


def _extract_label(text: Column, pattern: str, labels: Sequence[str]) -> Column:
    canonical_labels = F.create_map(
        *(F.lit(variant) for label in labels for variant in (label.lower(), label))
    )
    return canonical_labels[F.lower(F.regexp_extract(text, pattern, 0))]


def match_exact_label(text: Column, labels: Sequence[str]) -> Column:
    """Return the label that matches the entire text, or null."""
    return _extract_label(text, rf"(?i)\A{build_label_pattern(labels)}\z", labels)


def extract_first_label(
    text: Column, labels: Sequence[str], whole_words: bool = True
) -> Column:
    """Return the first label in the text, or null. With ``whole_words``, ignore matches adjacent to a letter."""
    return _extract_label(
        text,
        (
            _build_whole_word_pattern(labels)
            if whole_words
            else f"(?i){build_label_pattern(labels)}"
        ),
        labels,
    )


def count_labels(text: Column, labels: Sequence[str]) -> Column:
    """Count the distinct labels that occur as whole words."""
    return sum(
        F.when(text.rlike(_build_whole_word_pattern([label])), 1).otherwise(0)
        for label in labels
    )


def build_labelled_line_pattern(label: str) -> str:
    """Build a regex that matches a line starting with ``label:`` and captures the rest of the line."""
    return rf"(?imd)^[ \t\r]*+{re.escape(label)}:(.*)"


def extract_labelled_value(text: Column, label: str) -> Column:
    """Extract the trimmed value from the first line starting with ``label:``, or null if empty or missing."""
    return trimmed_or_null(
        F.regexp_extract(text, build_labelled_line_pattern(label), 1)
    )


def extract_section(text: Column, heading: str, headings: Sequence[str]) -> Column:
    """Extract the trimmed text between the first ``heading:`` and the next of ``headings``; null if empty or missing.

    A heading must start a line, optionally prefixed by numbering or ``#`` characters.
    """
    prefix = "^[0-9.# ]*+"
    pattern = rf"(?imsd){prefix}{re.escape(heading)}:(.*?)(?={prefix}{build_label_pattern(headings)}:|\z)"
    return trimmed_or_null(F.regexp_extract(text, pattern, 1))


def strip_emphasis(text: Column) -> Column:
    """Remove all asterisks, which models use for Markdown bold and italics."""
    return F.replace(text, F.lit("*"))

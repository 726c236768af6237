"""Column expressions for words and arrays. All run in roughly linear time in the input length."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a run of ASCII letters, digits and non-ASCII characters. Assumes A-Z has already been lowercased.
WORD_PATTERN = r"[a-z0-9\x80-\x{10FFFF}]+"

# Matches a run of characters other than ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split text into words, lowercasing A-Z and dropping ASCII punctuation."""
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(WORD_PATTERN),
        0,
    )


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(NON_WHITESPACE_PATTERN)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and reuse it in ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)


def sliding_reduce(
    values: Column, window_size: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce the ``window_size`` elements starting at each index. Elements past the end are treated as null.

    Each window is combined from two shorter, possibly overlapping windows, so this takes log2(window_size) passes.
    """
    if window_size == 1:
        return values
    shift = window_size // 2

    def merge_windows(partials: Column) -> Column:
        return F.transform(
            partials, lambda x, i: combine(x, F.get(partials, i + shift))
        )

    return let(sliding_reduce(values, window_size - shift, combine), merge_windows)


def prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums of a non-empty array by doubling. Appending to an accumulator would take quadratic time."""

    def add_shifted(acc: Column, offset: Column) -> Column:
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - offset), F.lit(0))
        )

    def scan(values: Column) -> Column:
        powers = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))
        return F.aggregate(
            F.transform(powers, lambda power: F.pow(2, power).cast("int")),
            values,
            add_shifted,
        )

    return let(numbers, scan)

"""Expand structs into columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def expand_struct(struct: Column) -> Column:
    """Expand a struct's fields into columns for use in ``select``, evaluating the struct once per row.

    Predicate pushdown inlines a projected expression everywhere the filter references it, which would parse the same
    text repeatedly. Using a generator prevents this, because Spark cannot push the filter through it.
    """
    return F.inline_outer(F.array(struct))


def evaluate_once(**columns: Column) -> Column:
    """Wrap named columns for use in ``select`` so that downstream filters do not recompute them."""
    return expand_struct(
        F.struct(*(column.alias(name) for name, column in columns.items()))
    )

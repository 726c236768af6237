"""Regex-based SQL validation that checks statements in bulk without parsing or executing them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.labels import build_label_pattern
from millrace.functions.text import trim_whitespace, trimmed_or_null

# Keywords that modify data or call into the JVM.
FORBIDDEN_KEYWORDS = (
    "INSERT",
    "UPDATE",
    "DELETE",
    "MERGE",
    "DROP",
    "ALTER",
    "CREATE",
    "TRUNCATE",
    "REFLECT",
    "JAVA_METHOD",
)

# Matches a comment or quoted string. If unterminated, the match extends to the end of the input.
COMMENT_OR_QUOTED_PATTERN = r"""--[^\n]*+|/\*(?:[^*]++|\*(?!/))*+(?:\*/)?|'(?:[^'\\]++|\\.?)*+'?|"(?:[^"\\]++|\\.?)*+"?"""

_CODE_FENCE_PATTERN = r"(?smd)^```[^\n]*+\n(.*?)^```"


def statement_in(reply: Column) -> Column:
    """Extract SQL from a model reply: the first fenced code block if present, else the full text. Null if blank."""
    text = trim_whitespace(reply)
    return trimmed_or_null(
        F.when(
            text.rlike(_CODE_FENCE_PATTERN),
            F.regexp_extract(text, _CODE_FENCE_PATTERN, 1),
        ).otherwise(text)
    )


def validate_statements(statements_df: DataFrame) -> DataFrame:
    """Validate each ``statement``, ignoring comments and quoted strings, and add a ``verdict`` column.

    The value is ``ok`` for a single read-only query, otherwise ``empty``, ``several``, ``not_query`` or ``forbidden``.
    """
    code = F.col("_code")
    verdict = (
        F.when(code.isNull() | ~code.rlike(r"\w"), "empty")
        .when(code.rlike(r";[^\w;]*+\w"), "several")
        .when(~code.rlike(r"(?i)\A\W*+(?:SELECT|WITH)(?!\w)"), "not_query")
        .when(
            code.rlike(rf"(?i)(?<!\w){build_label_pattern(FORBIDDEN_KEYWORDS)}(?!\w)"),
            "forbidden",
        )
        .otherwise("ok")
    )
    stripped_df = statements_df.withColumn(
        "_code", F.regexp_replace("statement", f"(?s){COMMENT_OR_QUOTED_PATTERN}", " ")
    )
    return stripped_df.select(*statements_df.columns, verdict.alias("verdict"))

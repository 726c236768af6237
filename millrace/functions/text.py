"""Common string helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or only spaces, tabs and line breaks. The result is never null."""
    return ~F.coalesce(F.rlike(text, F.lit(f"[^{WHITESPACE}]")), F.lit(False))


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def trimmed_or_null(text: Column | str) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return F.regexp_substr(text, F.lit(f"(?s)[^{WHITESPACE}](?:.*[^{WHITESPACE}])?"))


def unknown_if_blank(text: Column | str) -> Column:
    """Replace blank text with ``unknown``, leaving other values unchanged."""
    return F.coalesce(F.when(is_blank(text), "unknown"), text)


def truncate_text(text: Column | str, width: int) -> Column:
    """Limit text to ``width`` characters for display, ending with ``...`` if truncated."""
    return F.coalesce(
        F.when(
            F.length(text) > width,
            F.concat(F.substring(text, 1, width - 3), F.lit("...")),
        ),
        text,
    )


def mask_numbers(text: Column | str) -> Column:
    """Replace each sequence of digits with a single ``#``."""
    return F.regexp_replace(text, "[0-9]+", "#")


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words (sequences of letters), preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)

"""Build prompts and chat messages from DataFrame columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.text import unknown_if_blank, quote_identifier


def render_template(template: str, columns: Sequence[str]) -> Column:
    """Replace each ``{placeholder}`` with the column of that name; ``{{`` and ``}}`` produce literal braces.

    Values are inserted verbatim, without recursive substitution. Nulls render as empty strings.
    Raises ``KeyError`` if a placeholder is not in ``columns``.
    """
    parts = []
    for literal_text, placeholder, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if placeholder is not None:
            if placeholder not in columns:
                raise KeyError(
                    f"The template's slot {{{placeholder}}} matches none of the columns {', '.join(columns)}."
                )
            parts.append(F.col(quote_identifier(placeholder)).cast("string"))
    return F.concat_ws("", *parts)


def format_facts(fields: Mapping[str, str]) -> Column:
    """Format one ``Label: value`` line per label and column name. Blank values render as ``unknown``."""
    return F.concat_ws(
        "\n",
        *(
            F.concat(F.lit(f"{label}: "), unknown_if_blank(col))
            for label, col in fields.items()
        ),
    )


@dataclass(frozen=True)
class Prompt:
    """Templates for a user message and an optional preceding system message."""

    user: str
    system: str | None = None

    def messages(self, columns: Sequence[str]) -> Column:
        """Render the messages as an array of structs with ``role`` and ``content`` fields."""
        templates = {"system": self.system, "user": self.user}
        return F.array(
            *(
                F.struct(
                    F.lit(role).alias("role"),
                    render_template(template, columns).alias("content"),
                )
                for role, template in templates.items()
                if template is not None
            )
        )


def escape_template(text: str) -> str:
    """Escape braces so that the text renders verbatim when used as a template."""
    return text.replace("{", "{{").replace("}", "}}")

"""Prompt templates for support messages, and functions to render them over a DataFrame."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_text import escape_json_string, with_parsed_json
from millrace.functions.prompts import Prompt, format_facts
from millrace.functions.text import is_blank
from millrace.jobs.support.labelling import TEXT

# Maps prompt labels to customer context columns.
CONTEXT_LABELS = {
    "Plan": "plan_name",
    "Location": "town",
    "Device Type": "device",
    "Network Status": "network_status",
    "Recent Complaints": "recent_complaints",
    "Message": TEXT,
}

PROMPT_PLACEHOLDER = "<prompt>"


class PromptStyle(NamedTuple):
    """A prompt template and its input column."""

    subject: str
    prompt: Prompt


STYLES = {
    "zero_shot": PromptStyle(
        TEXT,
        Prompt(
            "Say in one sentence what this phone customer needs.\n\n{customer_message}"
        ),
    ),
    "few_shot": PromptStyle(
        TEXT,
        Prompt(
            "Rate the risk that the customer leaves as Low, Medium or High.\n\n"
            "Customer: Thanks for sorting out my voicemail so quickly.\nRisk: Low\n\n"
            "Customer: Third outage this week. How do I take my number with me?\nRisk: High\n\n"
            "Customer: {customer_message}\nRisk:"
        ),
    ),
    "system": PromptStyle(
        TEXT,
        Prompt(
            "{customer_message}",
            system="Put the user's English text into French. Reply with the French text and nothing else.",
        ),
    ),
    "contextual": PromptStyle(
        "context",
        Prompt(
            "Going only by these facts, name the likeliest cause of the customer's problem.\n\n{context}"
        ),
    ),
    "role": PromptStyle(
        "context",
        Prompt(
            "You work at a mobile operator's help desk. Write a kind reply in everyday words. Do not guess, blame "
            "anyone or offer money.\nUse three parts, each on a line that starts with its heading: 'Acknowledgement:', "
            "'Explanation:' and 'Next Step:'.\n\n{context}"
        ),
    ),
    "step_by_step": PromptStyle(
        "context",
        Prompt(
            "Work out step by step what is happening to this customer. Explain it calmly in three or four short "
            "sentences without jargon after 'Explanation:', then give your steps on a new line after 'Reasoning:'."
            "\n\n{context}"
        ),
    ),
}


def with_context(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add ``context``: the customer context and message text as labelled lines."""
    deduplicated = messages.select("message_id", *CONTEXT_LABELS.values()).distinct()
    return deduplicated.withColumn("context", format_facts(CONTEXT_LABELS))


def render_prompts(
    messages: DataFrame, styles: Mapping[str, PromptStyle] = STYLES
) -> DataFrame:
    """Return one row per non-blank message and style, with the request's ``roles``, ``filled_text`` and ``prompt``."""
    context_df = with_context(messages.filter(~is_blank(TEXT)))
    rendered = []
    for name, style in styles.items():
        chat_messages = style.prompt.messages(context_df.columns)
        rendered.append(
            F.struct(
                F.lit(name).alias("style"),
                F.array_join(chat_messages["role"], ",").alias("roles"),
                F.col(style.subject).alias("filled_text"),
                F.element_at(chat_messages, -1)["content"].alias("prompt"),
            )
        )
    return context_df.select("message_id", F.inline(F.array(*rendered)))


def render_requests(
    df: DataFrame, prompt_column: str, templates: Mapping[str, str]
) -> DataFrame:
    """Replace ``<prompt>`` in each named JSON template with the escaped value of ``prompt_column``.

    Adds ``template_name`` and a ``status`` of ``no_prompt``, ``invalid_json`` or ``ok``. Only ``ok`` rows have a
    ``request_body`` and ``sent_content``, the request's last message as the endpoint will parse it.
    """
    template_map = F.create_map(
        *(F.lit(text) for template in templates.items() for text in template)
    )
    body = F.when(
        F.col(prompt_column) != "",
        F.replace(
            "_template",
            F.lit(PROMPT_PLACEHOLDER),
            escape_json_string(F.col(prompt_column)),
        ),
    )
    rendered = df.select(
        "*", F.explode(template_map).alias("template_name", "_template")
    ).withColumn("_body", body)
    parsed = with_parsed_json(
        rendered, "_parsed", F.col("_body"), "messages array<struct<content string>>"
    )
    status = (
        F.when(F.isnull("_body"), "no_prompt")
        .when(F.isnull("_parsed"), "invalid_json")
        .otherwise("ok")
    )
    return parsed.select(
        *df.columns,
        "template_name",
        status.alias("status"),
        F.when(F.isnotnull("_parsed"), F.col("_body")).alias("request_body"),
        F.try_element_at("_parsed.messages", F.lit(-1))["content"].alias(
            "sent_content"
        ),
    )

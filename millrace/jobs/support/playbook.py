"""Generate draft replies and explanations from the help desk's playbook templates, without a chat model.

The topic is predicted from the full message, and its templates are filled from the customer's context. These are canned
responses for an agent to review, so they have the status ``from_playbook`` and include the topic and its confidence.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.prompts import render_template
from millrace.functions.text import is_blank, trimmed_or_null
from millrace.jobs.support.labelling import TEXT, TOPIC
from millrace.jobs.support.prompts import CONTEXT_LABELS
from millrace.models.classifier import Classifier


class PlaybookEntry(NamedTuple):
    """Response templates for a topic. They may use the placeholders ``{plan}``, ``{equipment}`` and ``{network}``."""

    subject: str
    cause: str
    next_step: str


PLAYBOOK = {
    "Billing Issue": PlaybookEntry(
        "your bill",
        "A bill usually differs from the price of {plan} because of extras, use beyond the bundle or a payment that "
        "was booked late.",
        "We will go through your latest statement line by line and correct any mistake.",
    ),
    "Network Coverage": PlaybookEntry(
        "your reception",
        "Calls and texts fail when {equipment} gets too weak a signal from the nearest mast. {network}",
        "We will check the masts around your address and tell you what we find.",
    ),
    "Data Speed": PlaybookEntry(
        "slow data",
        "Data slows down when many people share a mast, or once the allowance of {plan} is used up. {network}",
        "We will test your connection and check how much of your allowance is left.",
    ),
    "Roaming": PlaybookEntry(
        "using your phone abroad",
        "Abroad, {equipment} uses a partner's network, which needs roaming switched on and may cost more than {plan}.",
        "We will check your roaming settings and the charges for your trip.",
    ),
    "Device Issue": PlaybookEntry(
        "{equipment}",
        "What you describe points to {equipment} or its SIM card rather than to your line.",
        "Please restart and update it. If that does not help, we will arrange a check.",
    ),
    "Plan Change": PlaybookEntry(
        "changing your plan",
        "Lines, extras and allowances are part of {plan}, so changing them means amending your contract.",
        "We will send you the options and their prices before anything changes.",
    ),
    "Other": PlaybookEntry(
        "your enquiry",
        "Your message does not seem to be about a fault, a bill or a plan, so it is one for our general team.",
        "We will pass it on, and they will write to you.",
    ),
}


def _with_playbook_texts(
    messages: DataFrame, classifier: Classifier, playbook: Mapping[str, PlaybookEntry]
) -> DataFrame:
    """Return one row per message with its topic's rendered templates, which are null for blank messages."""

    def normalize(name: str) -> Column:
        return F.lower(trimmed_or_null(name))

    area = F.coalesce(trimmed_or_null("town"), F.lit("your area"))
    network = (
        F.when(
            is_blank("network_status"),
            F.format_string("We have no report on the network in %s yet.", area),
        )
        .when(
            normalize("network_status") == "normal",
            F.format_string("We know of no fault in %s.", area),
        )
        .otherwise(
            F.format_string(
                "The likely cause is the network in %s: %s.",
                area,
                normalize("network_status"),
            )
        )
    )
    rows = TOPIC.apply(
        messages.select("message_id", *CONTEXT_LABELS.values()).distinct(), classifier
    ).withColumns(
        {
            "status": F.when(is_blank(TEXT), "blank").otherwise("from_playbook"),
            "plan": F.concat_ws(
                " ", F.lit("your"), F.initcap(normalize("plan_name")), F.lit("plan")
            ),
            "equipment": F.concat(
                F.lit("your "), F.coalesce(normalize("device"), F.lit("device"))
            ),
            "network": network,
            "complaints": F.coalesce(normalize("recent_complaints"), F.lit("unknown")),
            "network_state": F.coalesce(normalize("network_status"), F.lit("unknown")),
        }
    )

    def render_field(field: str) -> Column:
        texts = {
            topic: render_template(getattr(entry, field), rows.columns)
            for topic, entry in playbook.items()
        }
        return F.coalesce(
            *(F.when(F.col("topic") == topic, text) for topic, text in texts.items())
        )

    return rows.withColumns(
        {field: render_field(field) for field in PlaybookEntry._fields}
    )


def _build_report(rows: DataFrame, **templates: str) -> DataFrame:
    texts = (
        F.when(~is_blank(TEXT), render_template(template, rows.columns)).alias(name)
        for name, template in templates.items()
    )
    return rows.select(
        "message_id",
        "status",
        "topic",
        F.round("confidence", 2).alias("confidence"),
        *texts
    )


def draft_replies(
    messages: DataFrame,
    classifier: Classifier,
    playbook: Mapping[str, PlaybookEntry] = PLAYBOOK,
) -> DataFrame:
    """Draft an ``acknowledgement``, ``explanation`` and ``next_step`` for each message, and the combined ``reply``."""
    apology = F.when(
        ~F.col("complaints").isin("none", "unknown"),
        " We are sorry that you have had to write again.",
    )
    rows = _with_playbook_texts(messages, classifier, playbook).withColumn(
        "apology", apology
    )
    sections = {
        "acknowledgement": "Thank you for writing to us about {subject}.{apology}",
        "explanation": "{cause}",
        "next_step": "{next_step}",
    }
    return _build_report(rows, **sections, reply="\n".join(sections.values()))


def explain_problems(
    messages: DataFrame,
    classifier: Classifier,
    playbook: Mapping[str, PlaybookEntry] = PLAYBOOK,
) -> DataFrame:
    """Generate a customer-facing ``explanation`` for each message, with the supporting ``reasoning`` for staff."""
    return _build_report(
        _with_playbook_texts(messages, classifier, playbook),
        explanation="You wrote to us about {subject}. {cause} {next_step}",
        reasoning="1. The message reads most like earlier ones on {topic}. 2. Network status: {network_state}. "
        "3. Recent complaints: {complaints}.",
    )

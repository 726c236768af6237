"""Rate the fraud risk of phone account requests, using a trained classifier or a chat model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.labels import (
    match_exact_label,
    extract_labelled_value,
    strip_emphasis,
)
from millrace.functions.prompts import Prompt, format_facts, render_template
from millrace.functions.text import (
    is_blank,
    mask_numbers,
    unknown_if_blank,
    truncate_text,
    trim_whitespace,
)
from millrace.models.chat import ChatClient, call_status
from millrace.models.classifier import Classifier, is_held_out, logistic_regression

RISK_LEVELS = ("Low", "Medium", "High")

# Maps the labels used in prompts and reasons to request context fields.
CONTEXT_LABELS = {
    "Customer Tenure": "context.tenure",
    "Account Type": "context.account_type",
    "Recent SIM Swap": "context.sim_swap",
    "Device Change": "context.device_change",
    "Location Change": "context.location_change",
    "Time of Activity": "context.time_of_activity",
    "Past Fraud History": "context.past_fraud",
}
REQUEST = "transaction_text"

RISK_PROMPT = (
    "Judge whether this request on a phone account may be fraud. Use only the facts given, and when they look "
    "suspicious choose the higher level.\n\n"
    "Facts:\n{context_block}\n\n"
    "Request:\n{transaction_block}\n\n"
    "Answer in exactly two lines.\nRisk: Low, Medium or High\nReason: one short sentence"
)

# The features have low cardinality, so a small hash space is enough.
_HASH_BUCKETS = 1 << 13


def render_risk_prompts(actions: DataFrame, template: str = RISK_PROMPT) -> DataFrame:
    """Return the fraud risk ``prompt`` for each request, along with its context and transaction blocks."""
    blocks = actions.select(
        "action_id",
        format_facts(CONTEXT_LABELS).alias("context_block"),
        unknown_if_blank(REQUEST).alias("transaction_block"),
    )
    return blocks.withColumn("prompt", render_template(template, blocks.columns))


def parse_risk_rating(response: Column) -> dict[str, Column]:
    """Parse ``risk`` and ``reason`` from a model response. Each is null if it does not match the expected format."""
    text = strip_emphasis(response)
    return {
        "risk": match_exact_label(extract_labelled_value(text, "Risk"), RISK_LEVELS),
        "reason": extract_labelled_value(text, "Reason"),
    }


def ask_for_risk(actions: DataFrame, client: ChatClient) -> DataFrame:
    """Query a chat model for each request's ``risk`` and ``reason``."""
    responses = client.ask(
        render_risk_prompts(actions).select("action_id", "prompt"),
        Prompt("{prompt}"),
        temperature=0,
    )
    rated = responses.withColumns(parse_risk_rating(F.col("answer")))
    return rated.select(
        "action_id", call_status().alias("status"), "risk", "reason", "error"
    )


def assess_risk(actions: DataFrame) -> DataFrame:
    """Predict each request's ``risk`` with a classifier trained on hand-labelled requests outside the holdout set.

    The ``reason`` quotes the feature with the highest weight for the predicted level.
    """
    requests = actions.withColumns(
        {
            "held_out": is_held_out("action_id"),
            "context_terms": F.array(
                *(
                    _normalize_term(label, F.col(column))
                    for label, column in CONTEXT_LABELS.items()
                )
            ),
            # Use one term per line, so that appending a note to a common request does not make it an unseen term.
            "request_terms": F.transform(
                F.split(unknown_if_blank(REQUEST), "\n"),
                lambda line: _normalize_term("Request", line),
            ),
        }
    )
    terms = F.concat("context_terms", "request_terms")
    training_data = requests.filter("NOT held_out")
    classifier = Classifier.train(
        training_data,
        terms,
        "risk_label",
        RISK_LEVELS,
        logistic_regression,
        _HASH_BUCKETS,
    )

    get_weight = classifier.weigher(F.col("risk"))
    signals = [
        _sign(get_weight(F.col("context_terms")[index]), *field)
        for index, field in enumerate(CONTEXT_LABELS.items())
    ]
    signals.append(
        _sign(F.array_max(F.transform("request_terms", get_weight)), "Request", REQUEST)
    )
    rated = classifier.classify(requests, terms, "risk").withColumn(
        "sign", F.greatest(*signals)
    )
    return rated.select(
        "action_id", "held_out", "risk", _format_reason().alias("reason")
    )


def _normalize_term(label: str, text: Column) -> Column:
    """Hash a label with its trimmed, lowercased value. Times are truncated to the hour; other numbers are masked."""
    normalized = (
        F.regexp_replace(text, ":[0-9]+", "")
        if label == "Time of Activity"
        else mask_numbers(text)
    )
    return F.hash(F.lit(label), F.trim(F.lower(normalized)))


def _sign(weight: Column, label: str, column: str) -> Column:
    signal = F.struct(
        weight.alias("weight"), F.lit(label).alias("label"), F.col(column).alias("text")
    )
    return F.when(~is_blank(column), signal)


def _format_reason() -> Column:
    excerpt = truncate_text(
        F.regexp_replace(trim_whitespace("sign.text"), r"[.!?]*+\s+", " "), 60
    )
    sentence = F.format_string(
        'The strongest sign of %s risk is %s "%s".',
        F.lower("risk"),
        "sign.label",
        excerpt,
    )
    return F.when(
        F.isnull("sign"), "The request came with no details to go by."
    ).otherwise(sentence)

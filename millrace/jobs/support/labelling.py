"""Label support messages by topic, tone and churn risk, using a trained classifier or a chat model."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.labels import extract_first_label
from millrace.functions.prompts import Prompt, escape_template
from millrace.functions.text import is_blank
from millrace.models.chat import ChatClient, call_status
from millrace.models.classifier import (
    Classifier,
    Learner,
    is_held_out,
    logistic_regression,
    naive_bayes,
    phrase_terms,
    word_terms,
)
from millrace.models.pretrained import PretrainedClassifier
from millrace.operators.joins import join_summary

TEXT = "customer_message"


@dataclass(frozen=True)
class LabellingTask:
    """A message classification task: its prompt question, allowed labels and ground-truth label column."""

    name: str
    question: str
    labels: tuple[str, ...]
    hand_label: str
    terms: Callable[[str], Column] = word_terms
    learner: Learner = naive_bayes

    def train(self, messages: DataFrame) -> Classifier:
        """Train a classifier on deduplicated hand-labelled messages, excluding the holdout set."""
        is_training_row = (
            ~is_held_out("message_id")
            & ~is_blank(TEXT)
            & F.col(self.hand_label).isin(*self.labels)
        )
        training_data = (
            messages.filter(is_training_row)
            .select("message_id", TEXT, self.hand_label)
            .distinct()
        )
        return Classifier.train(
            training_data, self.terms(TEXT), self.hand_label, self.labels, self.learner
        )

    def apply(self, messages: DataFrame, classifier: Classifier) -> DataFrame:
        """Add ``status``, ``held_out``, the predicted label and its ``confidence``. Blank messages get a null label."""
        has_text = ~is_blank(TEXT)
        return classifier.classify(messages, self.terms(TEXT), self.name).withColumns(
            {
                "status": F.when(has_text, "ok").otherwise("blank"),
                "held_out": is_held_out("message_id"),
                self.name: F.when(has_text, F.col(self.name)),
                "confidence": F.when(has_text, F.col("confidence")),
            }
        )

    def train_and_apply(
        self, messages: DataFrame, *passthrough_columns: str
    ) -> DataFrame:
        """Train a classifier and return one labelled row per message, including ``passthrough_columns``."""
        return self.apply(
            messages.select("message_id", TEXT, *passthrough_columns).distinct(),
            self.train(messages),
        )

    def ask(self, messages: DataFrame, client: ChatClient) -> DataFrame:
        """Label each distinct message with a chat model. The label is null if the response has no allowed label."""
        instruction = escape_template(
            f"{self.question} Answer with exactly one of: {', '.join(self.labels)}."
        )
        prompt = Prompt(
            f"{instruction}\n\nMessage: {{{TEXT}}}",
            system="You label messages to a phone company's help desk.",
        )
        deduplicated = messages.select("message_id", TEXT).distinct()
        responses = client.ask(
            deduplicated, prompt, only=~is_blank(TEXT), temperature=0
        )
        label = extract_first_label(F.col("answer"), self.labels)
        return responses.select(
            "message_id", call_status().alias("status"), label.alias(self.name), "error"
        )


# The help desk's allowed labels. Spelling must match the hand-labelled columns.
TOPIC = LabellingTask(
    "topic",
    "What is the message about?",
    (
        "Billing Issue",
        "Network Coverage",
        "Data Speed",
        "Roaming",
        "Device Issue",
        "Plan Change",
        "Other",
    ),
    "topic_label",
)
TONE = LabellingTask(
    "tone",
    "What is the customer's tone?",
    ("Positive", "Neutral", "Negative"),
    "sentiment_label",
    phrase_terms,
)
SENTIMENT = LabellingTask(
    "label",
    "Is the customer pleased or not?",
    ("Positive", "Negative"),
    "sentiment_label",
    phrase_terms,
    logistic_regression,
)
CHURN = LabellingTask(
    "churn_risk",
    "How likely is the customer to leave?",
    ("Low", "Medium", "High"),
    "churn_label",
)


def score_sentiment(messages: DataFrame) -> DataFrame:
    """Label each message ``POSITIVE`` or ``NEGATIVE``, with the confidence rounded to two decimals."""
    scored = SENTIMENT.train_and_apply(messages)
    return scored.select(
        "message_id",
        "status",
        F.upper("label").alias("label"),
        F.round("confidence", 2).alias("confidence"),
    )


def score_sentiment_pretrained(
    messages: DataFrame, model: PretrainedClassifier
) -> DataFrame:
    """Score sentiment with a pretrained model, needing no hand labels. Failures are reported per row in ``error``."""
    scored = model.classify(
        messages.select("message_id", TEXT).distinct(),
        F.when(~is_blank(TEXT), F.col(TEXT)),
    )
    status = (
        F.when(is_blank(TEXT), "blank")
        .when(F.isnull("error"), "ok")
        .otherwise("failed")
    )
    confidence = F.round("confidence", 2)
    return scored.select(
        "message_id",
        status.alias("status"),
        "label",
        confidence.alias("confidence"),
        "error",
    )


def rate_churn(messages: DataFrame) -> DataFrame:
    """Predict churn risk for each non-blank message. ``is_latest`` flags each customer's latest rating."""
    non_blank = messages.filter(~is_blank(TEXT))
    latest = (
        non_blank.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(_latest_message_id().alias("message_id"))
    )
    rated = CHURN.train_and_apply(non_blank, "customer_id")
    # Join on message_id rather than customer_id to avoid skew from customers with many messages.
    flagged = join_summary(
        rated,
        latest.select("message_id", F.lit(True).alias("is_latest")),
        ["message_id"],
        "left",
    )
    return flagged.fillna(False, ["is_latest"]).select(
        "message_id", "customer_id", "is_latest", "held_out", CHURN.name
    )


def _latest_message_id() -> Column:
    return F.max(F.struct("sent_at", "message_id"))["message_id"]

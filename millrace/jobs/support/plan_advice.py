"""Recommend a phone plan from customer messages, using one example message per plan.

Both the similarity and chat model approaches use all of a customer's messages, without truncation.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.labels import extract_first_label
from millrace.functions.prompts import Prompt, escape_template
from millrace.functions.text import is_blank, words
from millrace.jobs.support.labelling import TEXT
from millrace.models.chat import ChatClient, call_status
from millrace.operators.reports import create_report_df


class Plan(NamedTuple):
    """A phone plan with its monthly data allowance (``None`` if not fixed) and an example use case."""

    name: str
    gigabytes: float | None
    example: str


PLANS = (
    Plan("Basic 5", 5, "I only call and text, so smaller and cheaper will do."),
    Plan(
        "Flex Prepaid",
        None,
        "I travel abroad, and I top up prepaid credit on a budget.",
    ),
    Plan("Family 40", 40, "My partner and children are on the same family lines."),
    Plan(
        "Max 200",
        200,
        "I stream music, video and games, so I am after a larger upgrade.",
    ),
    Plan(
        "Office Share",
        None,
        "I am in remote meetings and upload files and photos for clients.",
    ),
)

# Matches from a negation to the end of its clause.
_NEGATION_PATTERN = r"(?i)(?:\b(?:never|not|no|rarely|hardly)|n['’]t)\b[^.,;!?\n]*?(?=[.,;!?\n]|\bbut\b|\z)"
_SUFFIX_PATTERN = "(?<=...)(?:ing|ed|ly|es|e|s)$"
_GIGABYTES_PATTERN = (
    r"(?i)(?<![0-9.])([0-9]{1,6}(?:\.[0-9]+)?) ?(?:gb|gigs?|gigabytes?)\b"
)


def _extract_stems(text: Column) -> Column:
    content_words = F.array_except(
        words(text), F.lit(StopWordsRemover.loadDefaultStopWords("english"))
    )
    return F.array_distinct(
        F.transform(
            content_words, lambda word: F.regexp_replace(word, _SUFFIX_PATTERN, "")
        )
    )


def _per_customer(messages: DataFrame, *aggregations: Column) -> DataFrame:
    current_plan = F.max(F.struct("sent_at", "message_id", "plan_name"))[
        "plan_name"
    ].alias("current_plan")
    return messages.groupBy("customer_id").agg(
        F.count("*").alias("messages"), current_plan, *aggregations
    )


def _distinct_customer_messages(messages: DataFrame) -> DataFrame:
    customer_messages = messages.dropna(subset="customer_id")
    return customer_messages.select(
        "customer_id", "message_id", "sent_at", "plan_name", TEXT
    ).distinct()


def _latest_non_null(value: Column) -> Column:
    return F.max(
        F.when(
            value.isNotNull(), F.struct("sent_at", "message_id", value.alias("value"))
        )
    )["value"]


def recommend_by_similarity(
    messages: DataFrame, plans: Sequence[Plan] = PLANS
) -> DataFrame:
    """Recommend one plan per customer by word overlap with each plan's example, listing shared stems in ``evidence``.

    Negated clauses are ignored. The latest stated data volume, if any, takes priority: only plans that cover it are
    considered, or the largest if none does. Ties are broken by the order of ``plans``. Customers who do not describe
    their usage get the status ``no_use_described``.
    """
    cleaned = _distinct_customer_messages(messages).withColumn(
        "affirmed", F.regexp_replace(TEXT, _NEGATION_PATTERN, " ")
    )
    stated_gb = F.array_max(
        F.regexp_extract_all("affirmed", F.lit(_GIGABYTES_PATTERN), 1).cast(
            "array<double>"
        )
    )
    examples = create_report_df(
        messages.sparkSession, [(plan.example,) for plan in plans], "example string"
    )
    example_stems = examples.select(_extract_stems(F.col("example"))).collect()
    shared_stems = [
        F.array_intersect("stems", F.lit(stems)) for (stems,) in example_stems
    ]
    overlap_stats = (
        F.struct(
            F.zeroifnull(F.sum(F.array_size(stems))).alias("votes"),
            F.collect_set(stems).alias("stems"),
        )
        for stems in map(F.sort_array, shared_stems)
    )
    customers = _per_customer(
        cleaned.withColumn("stems", _extract_stems(F.col("affirmed"))),
        _latest_non_null(stated_gb).alias("stated_gigabytes"),
        F.array(*overlap_stats).alias("tallies"),
    )

    def score_plan(index: int, plan: Plan) -> Column:
        shortfall = F.greatest(
            F.col("stated_gigabytes") - (plan.gigabytes or 0), F.lit(0)
        )
        overlap = F.col("tallies")[index]
        sort_keys = (
            (-shortfall).alias("cover"),
            overlap["votes"].alias("votes"),
            F.lit(-index).alias("precedence"),
        )
        return F.struct(
            *sort_keys, F.lit(plan.name).alias("name"), overlap["stems"].alias("stems")
        )

    has_usage = F.isnotnull("stated_gigabytes") | (F.col("best.votes") > 0)
    return customers.withColumn(
        "best", F.array_max(F.array(*map(score_plan, range(len(plans)), plans)))
    ).select(
        *customers.drop("tallies").columns,
        F.when(has_usage, "by_likeness").otherwise("no_use_described").alias("status"),
        F.when(has_usage, F.col("best.name")).alias("recommended_plan"),
        F.array_join(
            F.sort_array(F.array_distinct(F.flatten("best.stems"))), ", "
        ).alias("evidence"),
    )


def ask_for_plans(
    messages: DataFrame, client: ChatClient, plans: Sequence[Plan] = PLANS
) -> DataFrame:
    """Recommend one plan per customer with a chat model, based on their latest message that describes usage.

    The status is ``incomplete`` if the call for any of their messages failed or its response was truncated.
    """
    instruction = "Name the plan that suits the last message best, or NONE if it says nothing about how the phone is used."
    examples = "".join(
        f"Message: {plan.example}\nPlan: {plan.name}\n\n" for plan in plans
    )
    prompt = Prompt(
        f"{instruction}\n\n{escape_template(examples)}Message: {{{TEXT}}}\nPlan:"
    )
    responses = client.ask(
        _distinct_customer_messages(messages),
        prompt,
        only=~is_blank(TEXT),
        temperature=0,
    )
    recommendation = _latest_non_null(
        extract_first_label(F.col("answer"), [plan.name for plan in plans])
    )
    is_incomplete = F.bool_or(call_status().isin("failed", "cut"))
    status = F.when(is_incomplete, "incomplete").when(
        recommendation.isNull(), "no_use_described"
    )
    return _per_customer(
        responses,
        status.otherwise("ok").alias("status"),
        recommendation.alias("recommended_plan"),
        F.max("error").alias("error"),
    )

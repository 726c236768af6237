"""Tests for the trained classifiers, evaluated on held-out rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.jobs.logs.queries import error_classes
from millrace.jobs.logs.triage import ERROR_CLASSES
from millrace.jobs.support import queries
from millrace.jobs.support.labelling import (
    CHURN,
    SENTIMENT,
    TONE,
    TOPIC,
    score_sentiment,
)
from millrace.jobs.support.risk import RISK_LEVELS
from millrace.models.classifier import (
    Classifier,
    logistic_regression,
    phrase_terms,
    word_terms,
)
from millrace.sources.folders import read_table
from tests.helpers import row_multiset, run_duckdb, make_df, records

HAS_TEXT = r"regexp_matches(customer_message, '[^ \t\r\n]')"


def held_out_accuracy(predicted: dict, labelled: list[tuple], labels) -> float:
    return np.mean(
        [
            predicted[key].lower() == label.lower()
            for key, label in labelled
            if label in labels
        ]
    )


@pytest.mark.parametrize(
    ("query", "labelling", "column", "least_accuracy"),
    [
        (queries.sentiment_scores, SENTIMENT, "label", 0.80),
        (queries.topics, TOPIC, "topic", 0.75),
        (queries.routed_messages, TOPIC, "queue", 0.75),
        (queries.tones, TONE, "tone", 0.70),
        (queries.churn_risks, CHURN, "churn_risk", 0.68),
    ],
)
def test_message_classifiers_meet_accuracy_threshold(
    spark, data_dir, query, labelling, column, least_accuracy
):
    rows = records(query(spark, data_dir).select("message_id", column))
    predicted = {message_id: label for message_id, label in rows if label}
    labelled = records(
        run_duckdb(
            f"SELECT DISTINCT message_id, {labelling.hand_label} FROM support_messages WHERE {HAS_TEXT}",
            data_dir,
        )
    )
    assert len(dict(rows)) == len(rows)
    assert set(predicted) == set(dict(labelled))
    assert (
        held_out_accuracy(
            predicted, [row for row in labelled if row[0] % 5 == 0], labelling.labels
        )
        >= least_accuracy
    )


def test_held_out_labels_and_partitioning_do_not_affect_the_model(spark, data_dir):
    messages = read_table(spark, data_dir, "support_messages")
    relabelled_df = messages.withColumn(
        "sentiment_label", F.expr("if(message_id % 5 = 0, 'Positive', sentiment_label)")
    )
    repartitioned_df = relabelled_df.union(relabelled_df).repartition(5)
    assert row_multiset(TONE.train_and_apply(repartitioned_df)) == row_multiset(
        TONE.train_and_apply(messages)
    )
    scored_df = score_sentiment(messages)
    assert row_multiset(score_sentiment(repartitioned_df)) == row_multiset(scored_df)
    assert scored_df.filter(
        "confidence NOT BETWEEN 0.5 AND 1 OR (status = 'blank') != (confidence IS NULL)"
    ).isEmpty()


def test_flags_latest_churn_rating_per_customer(spark, data_dir):
    latest_sql = f"""
        SELECT last(message_id ORDER BY sent_at, message_id) FROM support_messages
        WHERE {HAS_TEXT} AND customer_id IS NOT NULL GROUP BY customer_id
    """
    assert row_multiset(
        queries.churn_risks(spark, data_dir).filter("is_latest").select("message_id")
    ) == row_multiset(run_duckdb(latest_sql, data_dir))


def test_fraud_ratings_meet_accuracy_and_false_negative_thresholds_and_include_reasons(
    spark, data_dir
):
    ratings = queries.fraud_risks(spark, data_dir).collect()
    predicted = {row.action_id: row.risk for row in ratings}
    labelled = records(
        run_duckdb("SELECT action_id, risk_label FROM account_actions", data_dir)
    )
    held_out = [row for row in labelled if row[0] % 5 == 0]
    assert len(ratings) == len(predicted) == len(labelled)
    assert held_out_accuracy(predicted, held_out, RISK_LEVELS) >= 0.60
    assert (
        np.mean(
            [
                predicted[action_id] == "Low"
                for action_id, label in held_out
                if label == "High"
            ]
        )
        <= 0.25
    )
    assert all(0 < len(row.reason) < 140 and "\n" not in row.reason for row in ratings)


def test_fraud_accuracy_improves_with_larger_training_set(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predicted = dict(
        records(queries.fraud_risks(spark, data_dir).select("action_id", "risk"))
    )
    labelled = records(
        run_duckdb(
            "SELECT action_id, risk_label FROM account_actions WHERE risk_label IS NOT NULL",
            data_dir,
        )
    )
    assert sum(action_id % 5 != 0 for action_id, _ in labelled) >= 5000
    assert (
        held_out_accuracy(
            predicted, [row for row in labelled if row[0] % 5 == 0], RISK_LEVELS
        )
        >= 0.72
    )


def test_error_classifier_meets_accuracy_threshold(spark, data_dir):
    predicted = {
        (row.run_id, row.line_no): row.error_class
        for row in error_classes(spark, data_dir).collect()
    }
    errors_sql = "SELECT DISTINCT run_id, line_no, cause_label FROM service_logs WHERE line[:6] IN ('ERROR ', 'FATAL ')"
    labelled = [
        ((run_id, line_no), label)
        for run_id, line_no, label in records(run_duckdb(errors_sql, data_dir))
    ]
    assert set(predicted) == set(dict(labelled))
    assert (
        held_out_accuracy(
            predicted, [row for row in labelled if row[0][1] % 5 == 0], ERROR_CLASSES
        )
        >= 0.72
    )


def test_classifier_handles_unused_labels_and_does_not_truncate_text(spark):
    train_df = make_df(
        spark,
        [("red apple", "b"), ("green pear", "c"), ("red", "not a label")],
        "text string, label string",
    )
    classifier = Classifier.train(
        train_df, word_terms("text"), "label", ["a", "b", "c"]
    )
    test_df = make_df(
        spark, [("APPLE",), ("filler " * 50_000 + "green pear",)], "text string"
    )
    assert records(
        classifier.classify(test_df, word_terms("text"), "got").select("got")
    ) == [("b",), ("c",)]


def test_term_weights_reproduce_model_confidence(spark, tmp_path):
    train_df = make_df(
        spark,
        [("not bad", "up"), ("bad", "down"), ("not good", "down")],
        "text string, label string",
    )
    terms = phrase_terms("text")
    Classifier.train(
        train_df, terms, "label", ["down", "up"], logistic_regression
    ).save(spark, str(tmp_path))
    classifier = Classifier.load(spark, str(tmp_path))
    up_weight = classifier.weigher(F.lit("up"))
    down_weight = classifier.weigher(F.lit("down"))
    margin = F.aggregate(
        terms, F.lit(0.0), lambda acc, term: acc + up_weight(term) - down_weight(term)
    )
    prediction, confidence, margin = (
        classifier.classify(train_df, terms, "got")
        .select("got", "confidence", margin)
        .first()
    )
    down_intercept, up_intercept = classifier.model.interceptVector
    assert (prediction, confidence) == (
        "up",
        pytest.approx(1 / (1 + np.exp(down_intercept - up_intercept - margin))),
    )


def test_request_without_details_gets_fallback_reason(spark, awkward_dir):
    reasons = {
        row.action_id: row.reason
        for row in queries.fraud_risks(spark, awkward_dir).collect()
    }
    assert reasons[1] == "The request came with no details to go by."
    assert reasons[2].endswith(('Customer Tenure "2".', 'Request "{x}".'))

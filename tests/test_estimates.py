"""Check approximate, fitted and randomly generated results against exact reference values."""

import math
import re
from collections import defaultdict
from datetime import datetime
from ipaddress import IPv4Address

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.functions import draws
from millrace.jobs.flows import queries as flows
from millrace.jobs.flows import traffic
from millrace.jobs.flows.expected_sql import EXACT_SOURCE_FIGURES
from millrace.jobs.flows.generate import generate_flows
from millrace.jobs.flows.layout import NUMERIC_FIELDS
from millrace.jobs.invoices.expected_sql import ALL_SIMILARITIES
from millrace.jobs.invoices.queries import nearest_indexed_objects
from millrace.jobs.markets.expected_sql import DAILY_CLOSES
from millrace.jobs.markets.queries import estimated_closes
from millrace.jobs.payments import queries as payments
from millrace.jobs.payments.expected_sql import EXACT_DISTINCT_PAYERS
from millrace.jobs.payments.generate import generate_payments
from millrace.jobs.telemetry.expected_sql import TYPED_READINGS
from millrace.jobs.telemetry.queries import measure_quantiles
from millrace.jobs.telemetry.readings import MEASURES
from tests.helpers import row_multiset, run_duckdb, records


def test_heavy_sources(spark, data_dir):
    exact = records(run_duckdb(EXACT_SOURCE_FIGURES, data_dir))
    total = sum(count for _, count, _ in exact)
    assert sorted(records(flows.heavy_sources(spark, data_dir))) == [
        (source, count, pytest.approx(destinations, rel=0.05, abs=2), total)
        for source, count, destinations in sorted(exact)
        if 100 * count >= total
    ]


def test_finds_heavy_hitters_in_high_cardinality_data(spark):
    address = F.expr("concat_ws('.', 10, id div 65536, id div 256 % 256, id % 256)")
    source = (
        F.when(F.col("id") % 100 == 0, "1.1.1.1")
        .when(F.col("id") % 2 == 1, "2.2.2.2")
        .otherwise(address)
    )
    df = spark.range(100_000).select(
        source.alias("ip_string1"), address.alias("ip_string2")
    )
    assert sorted(records(traffic.find_heavy_hitters(df))) == [
        (source_ip, count, pytest.approx(count, rel=0.05), 100_000)
        for source_ip, count in (("1.1.1.1", 1000), ("2.2.2.2", 50_000))
    ]


def test_distinct_payers(spark, data_dir):
    assert sorted(records(payments.distinct_payers(spark, data_dir))) == [
        (day, count, *(pytest.approx(payers, rel=0.05, abs=2) for payers in exact))
        for day, count, *exact in sorted(
            records(run_duckdb(EXACT_DISTINCT_PAYERS, data_dir))
        )
    ]


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    values = defaultdict(list)
    for reading in run_duckdb(TYPED_READINGS, data_dir).to_pylist():
        for measure in MEASURES:
            values[reading["machineid"], measure].append(reading[measure])
    estimates = records(measure_quantiles(spark, data_dir))
    assert row_multiset([row[:3] for row in estimates]) == row_multiset(
        [(*key, len(group)) for key, group in values.items()]
    )
    for machine, measure, count, *quantiles in estimates:
        sorted_values = sorted(values[machine, measure])
        for prob, quantile in zip((0.5, 0.95, 0.99), quantiles):
            low = max(1, math.floor((prob - 0.005) * count))
            high = min(count, math.ceil((prob + 0.005) * count) + 1)
            assert sorted_values[low - 1] <= quantile <= sorted_values[high - 1]


def test_estimated_closes_match_numpy_least_squares(spark, data_dir):
    days = [
        day
        for day in sorted(records(run_duckdb(DAILY_CLOSES, data_dir)))
        if None not in day[3:]
    ]
    design = np.array([(1, *day[3:]) for day in days])
    has_label = np.array([day[2] is not None for day in days])
    weights = np.linalg.lstsq(
        design[has_label], np.array([day[2] for day in days if day[2] is not None])
    )[0]
    assert sorted(records(estimated_closes(spark, data_dir))) == [
        (*day[:3], pytest.approx(estimate, rel=1e-9), has_label.sum())
        for day, estimate in zip(days, design @ weights)
    ]


def test_vector_index_has_high_recall_and_exact_similarities(spark, data_dir):
    exact = sorted(records(run_duckdb(ALL_SIMILARITIES, data_dir)))
    similarity = {(question, *key): score for question, _, *key, score in exact}
    top5_cutoff = {question: score for question, rank, *_, score in exact if rank <= 5}
    actual = sorted(records(nearest_indexed_objects(spark, data_dir)))
    assert [row[:2] for row in actual] == [row[:2] for row in exact if row[1] <= 5]
    assert len({(question, *key) for question, _, *key, _ in actual}) == len(actual)
    assert all(
        score == pytest.approx(similarity[question, *key])
        for question, _, *key, score in actual
    )
    assert (
        np.mean(
            [score >= top5_cutoff[question] - 1e-6 for question, *_, score in actual]
        )
        >= 0.85
    )


def test_generated_flows_are_valid_and_uniformly_distributed(spark, data_dir):
    generated = flows.generated_load(spark, data_dir).toArrow()
    assert (
        generated.num_rows
        == run_duckdb("SELECT line_no FROM flow_lines", data_dir).num_rows
    )
    normalised = np.array(
        [
            [int(value) / field.limit for value in generated[field.name].to_pylist()]
            for field in NUMERIC_FIELDS
        ]
    )
    assert normalised.min() >= 0 and normalised.max() <= 1
    assert np.abs(normalised.mean(axis=1) - 0.5).max() < 0.05
    assert np.abs(np.corrcoef(normalised) - np.eye(len(normalised))).max() < 0.1
    for row in generated.to_pylist():
        assert datetime.strptime(row["timestamp"], "%Y%m%d%H%M%S").year == 2021
        assert re.fullmatch("[0-9]{32}", row["timestamp"] + row["id_string"])
        assert IPv4Address(row["ip_string1"]) != IPv4Address(row["ip_string2"])


def test_generated_payments_are_valid_and_uniformly_distributed(spark, data_dir):
    seq_nos, ids, names, addresses, amounts = zip(
        *sorted(records(payments.generated_payments(spark, data_dir)))
    )
    assert seq_nos == tuple(
        range(run_duckdb("SELECT id FROM payments", data_dir).num_rows)
    )
    assert all(
        1 <= payment_id - seq_no % 100 <= 100_000
        for seq_no, payment_id in zip(seq_nos, ids)
    )
    assert min(amounts) >= 1 and max(amounts) <= 1_000_000
    assert 0.55 < np.mean(np.array(amounts) > 400_000) < 0.65
    assert len(set(names)) >= 1000
    assert {address.count("\n") for address in addresses} == {1}


@pytest.mark.parametrize("generate", [generate_flows, generate_payments])
def test_generated_rows_depend_on_seed_not_partitioning(spark, monkeypatch, generate):
    baseline = row_multiset(generate(spark, 200, 1))
    monkeypatch.setattr(draws, "ROWS_PER_TASK", 3)
    assert row_multiset(generate(spark, 200, 1)) == baseline
    assert not row_multiset(generate(spark, 200, 2)) & baseline

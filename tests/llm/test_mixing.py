"""Test source mixing: token targets, min-cost flow allocation and document sampling."""

import random
import re
from collections import Counter
from itertools import cycle, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import queries, quotas
from millrace.llm.mixing import mix_sources
from tests.helpers import row_multiset, make_df, records
from tests.llm.corpus import EDGE_CASE_ROWS, data_folder, documents, read_stored_rows


def reference_mix_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped
                if targets[source] > 2 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped


def check_standard_mix(spark, data_dir: str) -> None:
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text", "source")
    doc_sizes = [
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")), source)
        for doc_id, text, source in rows
    ]
    actual = queries.source_mix(spark, data_dir).collect()
    assert row_multiset(
        [(row.doc_id, row.size, row.source) for row in actual]
    ) == row_multiset(doc_sizes)
    source_sizes = {
        source: sum(size for _, size, doc_source in doc_sizes if doc_source == source)
        for *_, source in doc_sizes
    }
    for source, target in reference_mix_targets(source_sizes).items():
        source_rows = [row for row in actual if row.source == source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 2
            for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


def test_full_table_matches_reference(spark, data_dir):
    check_standard_mix(spark, data_dir)


def test_edge_case_rows(spark, tmp_path):
    check_standard_mix(spark, data_folder(spark, tmp_path, EDGE_CASE_ROWS))


def test_empty_table(spark, tmp_path):
    assert queries.source_mix(spark, data_folder(spark, tmp_path, [])).isEmpty()


def test_sampled_documents_match_selection_regardless_of_partitioning(spark):
    rows = [
        (doc_id, "word " * (doc_id % 9), "en", f"s{doc_id % 3}")
        for doc_id in range(300)
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    sampled_df = queries.standard_mix(docs.repartition(7)).documents
    assert sampled_df.columns == docs.columns
    selection = records(queries.standard_mix(docs).selection.select("doc_id", "copies"))
    assert row_multiset(sampled_df.select("doc_id")) == row_multiset(
        [(doc_id,) for doc_id, copies in selection for _ in range(copies)]
    )


def test_multi_source_documents_are_allocated_to_meet_quotas(spark):
    rng = random.Random(5)
    patterns = (
        [["web"]] * 6000
        + [["web", "code", "web"]] * 3000
        + [["code"]] * 1000
        + [None, [], ["unweighted"]]
    )
    rows = [
        (doc_id, sources, rng.randint(5, 15)) for doc_id, sources in enumerate(patterns)
    ]
    docs = make_df(spark, rows, "doc_id bigint, tags array<string>, tokens int")
    mix = mix_sources(
        docs,
        {"web": 3, "code": 2},
        scale=0.9,
        sources=F.col("tags"),
        size=F.col("tokens"),
    )
    sampled_tokens = Counter()
    for row in mix.selection.collect():
        assert row.copies == sum(copies for _, copies in row.draws) <= 1
        assert {source for source, _ in row.draws} <= set(row.sources)
        sampled_tokens.update(
            {source: copies * row.size for source, copies in row.draws}
        )
    assert set(sampled_tokens) == {"web", "code"}
    assert all(
        abs(sampled_tokens[row.source] - row.target) <= 24
        for row in mix.quotas.collect()
    )
    with pytest.raises(ValueError, match="max_patterns"):
        mix_sources(
            docs, {}, sources=F.col("tags"), size=F.col("tokens"), max_patterns=2
        )


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(
        st.sampled_from(["a", "b", "c", "ab", "bc", "ac"]).map(tuple),
        st.integers(0, 2),
        max_size=4,
    ),
    st.fixed_dictionaries({source: st.integers(0, 5) for source in "abc"}),
)
def test_token_allocation_is_min_cost_max_flow(sizes, targets):
    def score_flow(flow: dict) -> tuple[int, int] | None:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in flow.items():
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[p] > 2 * sizes[p] for p in outflow) or any(
            inflow[source] > targets[source] for source in inflow
        ):
            return None
        cost = sum(
            -(-token * quotas.COST_STEPS // sizes[p])
            for p in outflow
            for token in range(1, outflow[p] + 1)
        )
        return outflow.total(), -cost

    arcs = [(pattern, source) for pattern in sizes for source in pattern]
    flows = (
        dict(zip(arcs, amounts))
        for amounts in product(*(range(2 * sizes[pattern] + 1) for pattern, _ in arcs))
    )
    actual_flow = {
        (p, source): n
        for source, allocation in quotas.allocate_tokens(sizes, targets, 2).items()
        for p, n in allocation.items()
    }
    assert score_flow(actual_flow) == max(filter(None, map(score_flow, flows)))

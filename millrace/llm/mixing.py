"""Mixing sources to target weights, where a document may belong to several sources.

Document sizes are aggregated by membership *pattern*, the set of sources a document belongs to, and a min-cost flow
allocates each pattern's tokens to the source quotas. A pattern's documents are ordered by a seeded hash and repeated
once per pass, and its sources are assigned consecutive ranges of that sequence. Only the range boundaries are computed,
so a document's selection follows from its id alone and no text is shuffled or sorted.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.columns import word_count
from millrace.llm.documents import text_or_empty
from millrace.llm.quotas import Source, capped_targets, allocate_tokens
from millrace.operators.reports import create_report_df
from millrace.workspace import materialize, unique_name

# Bit width of a document's sampling hash (the draw column). The top BUCKET_BITS narrow the search for a range boundary.
DRAW_BITS = 48
BUCKET_BITS = 12

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class Mix:
    """The result of ``mix_sources``.

    ``quotas`` has one row per source: ``source``, ``source_size``, ``target`` and ``routed`` (tokens allocated, which
    falls below the target when overlapping sources compete for too few documents). ``selection`` has one row per input
    row: ``doc_id``, ``sources``, ``size``, ``draws`` (``source`` and ``copies``), ``copies`` and ``taken``.
    ``documents`` holds the input rows, each repeated as many times as it was sampled.
    """

    quotas: DataFrame
    selection: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_repeats: int = 2,
    *,
    sources: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
    max_patterns: int = 200_000,
) -> Mix:
    """Sample ``scale`` times the corpus size, weighted by source, using each row at most ``max_repeats`` times.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the observed sources (in code
    point order, nulls last). Sources without a weight get no quota. ``sources`` is the array of sources a row belongs
    to (default: just its ``source``), and ``size`` is its token count (default: its word count). Each range boundary is
    accurate to within half a document.

    Null is treated as a regular source; a null array means no membership. Null, empty and negatively sized texts have
    size 0. Rows in a pattern with the same id, or a null id, are sampled together. The result is deterministic for a
    given seed and input, regardless of row order or partitioning. Documents are never truncated. Other columns pass
    through to ``documents`` unchanged, whatever their names, and empty input produces empty output.

    The flow is solved on the driver from per-pattern totals. Raises ``ValueError`` above ``max_patterns`` patterns.
    """
    spark = docs.sparkSession
    memberships = (F.array("source") if sources is None else sources).cast(
        "array<string>"
    )
    pattern = F.to_json(
        F.array_sort(F.array_distinct(F.coalesce(memberships, F.array())))
    )
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id"), 64 - DRAW_BITS
    )
    n_tokens = F.greatest(
        word_count(text_or_empty()) if size is None else size.cast("bigint"), F.lit(0)
    )
    sizes_df = docs.select(
        "doc_id",
        pattern.alias("pattern"),
        sample_hash.alias("draw"),
        n_tokens.alias("size"),
    )
    sizes_df = materialize(sizes_df, "sizes").withColumn(
        "bucket", F.shiftright("draw", DRAW_BITS - BUCKET_BITS)
    )

    totals = dict(
        sorted(
            sizes_df.groupBy("pattern")
            .agg(F.sum("size"))
            .limit(max_patterns + 1)
            .collect()
        )
    )
    if len(totals) > max_patterns:
        raise ValueError(
            f"The rows belong to over {max_patterns} different sets of sources. Raise max_patterns."
        )
    quotas, shares = _plan_quotas(totals, weights, scale, max_repeats)
    ranges_df = F.broadcast(_sampling_ranges(sizes_df, totals, shares))

    source_copies = F.transform(
        "stretches", lambda source_range: _source_copies(source_range, F.col("draw"))
    )
    selection_df = sizes_df.join(ranges_df, "pattern").select(
        "doc_id",
        F.from_json("pattern", "array<string>").alias("sources"),
        "size",
        F.filter(source_copies, lambda entry: entry["copies"] > 0).alias("draws"),
        _count_passes(F.col("end"), F.col("draw")).alias("copies"),
    )
    key, end_col, copy_col = (unique_name(name) for name in ("pattern", "end", "copy"))
    repeats = F.explode(
        F.array_repeat(F.lit(0), _count_passes(F.col(end_col), sample_hash))
    )
    ends_df = ranges_df.select(F.col("pattern").alias(key), F.col("end").alias(end_col))
    return Mix(
        create_report_df(
            spark,
            quotas,
            "source string, source_size bigint, target double, routed bigint",
        ),
        selection_df.withColumn("taken", F.col("copies") * F.col("size")),
        docs.withColumn(key, pattern)
        .join(ends_df, key)
        .withColumn(copy_col, repeats)
        .drop(key, end_col, copy_col),
    )


def _plan_quotas(
    totals: Mapping[str, int], weights: Weights, scale: float, max_repeats: int
) -> tuple[list[tuple], dict[str, dict[Source, int]]]:
    """Return the rows of ``Mix.quotas`` and the tokens allocated from each pattern to each of its sources."""
    pattern_keys = {tuple(json.loads(key)): key for key in totals}
    source_sizes = Counter()
    for pattern, key in pattern_keys.items():
        source_sizes.update(dict.fromkeys(pattern, totals[key]))
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = weights(sources) if callable(weights) else weights
    targets = capped_targets(
        source_sizes, weights, scale * sum(totals.values()), max_repeats
    )
    pattern_sizes = {pattern: totals[key] for pattern, key in pattern_keys.items()}
    flow = allocate_tokens(
        pattern_sizes,
        {source: round(targets[source]) for source in sources},
        max_repeats,
    )

    shares = {key: {} for key in totals}
    for source in sources:
        for pattern, amount in flow[source].items():
            shares[pattern_keys[pattern]][source] = amount
    return [
        (source, source_sizes[source], targets[source], sum(flow[source].values()))
        for source in sources
    ], shares


def _sampling_ranges(
    df: DataFrame, totals: Mapping[str, int], shares: Mapping[str, Mapping[Source, int]]
) -> DataFrame:
    """Return each pattern's per-source sampling ranges (``stretches``) and their overall ``end``.

    Each boundary packs the pass number into the high bits and a hash threshold into the low ``DRAW_BITS`` bits.
    """
    range_ends = {
        key: [divmod(end, totals[key]) for end in accumulate(shares[key].values())]
        for key in totals
    }
    cutoffs = _draw_thresholds(
        df,
        sorted(
            {(key, offset) for key in totals for _, offset in range_ends[key] if offset}
        ),
    )
    rows = []
    for key in totals:
        boundaries = [
            0,
            *(
                (passes << DRAW_BITS) + cutoffs[key, offset]
                for passes, offset in range_ends[key]
            ),
        ]
        rows.append(
            (key, list(zip(shares[key], boundaries, boundaries[1:])), boundaries[-1])
        )
    schema = "pattern string, stretches array<struct<source: string, start: bigint, end: bigint>>, end bigint"
    return create_report_df(df.sparkSession, rows, schema)


def _draw_thresholds(
    sizes_df: DataFrame, offsets: Sequence[tuple[str, int]]
) -> dict[tuple[str, int], int]:
    """For each (pattern, offset), find the exclusive hash threshold that selects closest to ``offset`` tokens."""

    def exclusive_prefix_sum(
        df: DataFrame, keys: Sequence[str], order_col: str, name: str
    ) -> DataFrame:
        cumulative = F.sum("size").over(Window.partitionBy(*keys).orderBy(order_col))
        return (
            df.groupBy(*keys, order_col)
            .agg(F.sum("size").alias("size"))
            .withColumn(name, cumulative - F.col("size"))
        )

    offsets_df = create_report_df(
        sizes_df.sparkSession, offsets, "pattern string, offset bigint"
    )
    boundary_buckets_df = (
        exclusive_prefix_sum(sizes_df, ["pattern"], "bucket", "before")
        .join(F.broadcast(offsets_df), "pattern")
        .filter("offset >= before AND offset < before + size")
        .selectExpr("pattern", "offset", "bucket", "offset - before AS room")
    )
    candidates_df = sizes_df.join(
        F.broadcast(boundary_buckets_df), ["pattern", "bucket"]
    )
    cutoff = F.max(F.when(F.expr("2 * before + size <= 2 * room"), F.col("draw") + 1))
    cutoffs_df = (
        exclusive_prefix_sum(
            candidates_df, ["pattern", "offset", "bucket", "room"], "draw", "before"
        )
        .groupBy("pattern", "offset", "bucket", "room")
        .agg(
            F.coalesce(cutoff, F.shiftleft("bucket", DRAW_BITS - BUCKET_BITS)).alias(
                "cut"
            )
        )
    )
    return defaultdict(
        int, {(row.pattern, row.offset): row.cut for row in cutoffs_df.collect()}
    )


def _count_passes(boundary: Column, sample_hash: Column) -> Column:
    """Count how many times a row occurs before ``boundary`` in the repeated sampling sequence."""
    return (F.shiftright(boundary - sample_hash - 1, DRAW_BITS) + 1).cast("int")


def _source_copies(source_range: Column, sample_hash: Column) -> Column:
    copies = _count_passes(source_range["end"], sample_hash) - _count_passes(
        source_range["start"], sample_hash
    )
    return F.struct(source_range["source"].alias("source"), copies.alias("copies"))

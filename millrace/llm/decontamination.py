"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Both the corpus and the benchmark keep the minimum of every w consecutive k-gram hashes. Texts that share k + w - 1
consecutive words therefore share a fingerprint at the same offset in that span. After a join on fingerprint, each match
is extended word by word in both directions. Hashes only generate candidates: reported matches are verified as text.

Only built-in Spark functions are used. The corpus is read once and its full texts are never shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import let, sliding_reduce, words
from millrace.llm.documents import filter_by_keys, row_key, text_or_empty
from millrace.llm.sieve import with_bloom_filter_match
from millrace.operators.joins import join_summary
from millrace.workspace import materialize

# Texts are winnowed in overlapping segments. A fingerprint's position in its segment is packed into the low hash bits.
SEGMENT_WORDS = 2048
POSITION_BITS = 12


def find_contamination(
    df: DataFrame, benchmark_df: DataFrame, window: int = 13, one_word_in: int = 20
) -> DataFrame:
    """Measure each document's n-gram overlap with ``benchmark_df`` (``item_id``, ``text``).

    An n-gram is ``window`` consecutive words of an item; a shorter, non-empty item is a single n-gram. A document word
    matches if it is inside an occurrence of an n-gram. Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``
    (sorted), ``spans`` (ranges of matched words as ``start`` and exclusive ``end``) and ``contaminated``, which is true
    if the fraction of matched words is at least ``1 / one_word_in``.

    Null and empty texts have no words. Rows with duplicate or null ids are each scored on their own text. Duplicate
    item ids are listed once, and items with a null id can match but are not listed. An empty benchmark matches nothing.
    Long texts are segmented, not truncated. Other columns are ignored, and empty input returns no rows.
    """
    scored_df = _score_contamination(df, benchmark_df, window, one_word_in)
    return scored_df.select(
        "key.doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated"
    )


def drop_contaminated(
    df: DataFrame, benchmark_df: DataFrame, window: int = 13, one_word_in: int = 20
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated."""
    contaminated_df = (
        _score_contamination(df, benchmark_df, window, one_word_in)
        .filter("contaminated")
        .select("key")
    )
    return filter_by_keys(df, materialize(contaminated_df, "contaminated"), "left_anti")


def _score_contamination(
    df: DataFrame, benchmark_df: DataFrame, window: int, one_word_in: int
) -> DataFrame:
    if not 1 <= window <= SEGMENT_WORDS:
        raise ValueError(f"A window has 1 to {SEGMENT_WORDS} words.")
    items_df = materialize(_item_fingerprints(benchmark_df, window), "items")
    thresholds = sorted(
        row.guarantee for row in items_df.select("guarantee").distinct().collect()
    )
    prefiltered_df = materialize(
        _prefilter_fingerprints(df, items_df, thresholds or [window], window), "sifted"
    )

    lengths_df = prefiltered_df.filter("opens").select(
        "key", F.col("n_words").cast("bigint")
    )
    hit_words = F.coalesce("hit_words", F.array())
    n_hit = F.size(hit_words).cast("bigint")
    return join_summary(
        lengths_df,
        _extend_matches(prefiltered_df.filter("suspect"), items_df),
        ["key"],
        "left",
    ).select(
        "key",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        let(hit_words, _consecutive_ranges).alias("spans"),
        ((n_hit > 0) & (n_hit * one_word_in >= F.col("n_words"))).alias("contaminated"),
    )


def winnow(segment: Column, threshold: int) -> Column:
    """Select fingerprints so that any ``threshold`` consecutive words contain one determined by those words alone.

    Each value packs a k-gram hash into the high bits and its position into the low bits, so the minimum of a window is
    its leftmost minimum hash.
    """
    kgram_size = math.ceil(threshold * 3 / 5)
    kgrams = sliding_reduce(segment, kgram_size, F.xxhash64)
    packed_hashes = F.transform(
        kgrams,
        lambda kgram, i: F.shiftleft(F.xxhash64(kgram), POSITION_BITS).bitwiseOR(i),
    )
    n_windows = F.greatest(F.size(segment) - threshold + 1, F.lit(0))
    return F.array_distinct(
        F.slice(
            sliding_reduce(packed_hashes, threshold - kgram_size + 1, F.least),
            1,
            n_windows,
        )
    )


def _split_into_segments(df: DataFrame, key: Column, window: int) -> DataFrame:
    """Split each text into one or more (``offset``, ``segment``) rows, overlapping so every window fits in one."""
    words_df = df.select(key.alias("key"), words(text_or_empty()).alias("words"))
    offsets = F.sequence(
        F.lit(0), F.greatest(F.size("words") - window, F.lit(0)), F.lit(SEGMENT_WORDS)
    )
    segment = F.slice("words", F.col("offset") + 1, SEGMENT_WORDS + window - 1)
    return words_df.withColumn("offset", F.explode(offsets)).select(
        "key", F.size("words").alias("n_words"), "offset", segment.alias("segment")
    )


def _context_columns(window: int) -> dict[str, Column]:
    """Return the words within one window of ``mark``: ``before`` (nearest first) and ``onward`` (starting at it)."""
    lookback = F.least(_place(), F.lit(window - 1))
    return {
        "before": F.reverse(F.slice("segment", _place() - lookback + 1, lookback)),
        "onward": F.slice("segment", _place() + 1, window),
    }


def _place() -> Column:
    return F.col("mark").bitwiseAND((1 << POSITION_BITS) - 1).cast("int")


def _fingerprint() -> Column:
    return F.shiftrightunsigned("mark", POSITION_BITS)


def _item_fingerprints(benchmark_df: DataFrame, window: int) -> DataFrame:
    """Group benchmark item ids by fingerprint, context and required match length.

    For short items, the winnowing guarantee threshold is rounded down to a power of two, so the corpus only has to be
    winnowed at a few thresholds.
    """
    min_length = F.least("n_words", F.lit(window))
    thresholds = [
        window,
        *(1 << power for power in reversed(range((window - 1).bit_length()))),
    ]
    threshold = F.coalesce(*(F.when(min_length >= n, n) for n in thresholds))
    packed_hashes = F.coalesce(
        *(F.when(min_length >= n, winnow(F.col("segment"), n)) for n in thresholds)
    )
    return (
        _split_into_segments(benchmark_df, F.col("item_id"), window)
        .withColumn("mark", F.explode(packed_hashes))
        .groupBy(
            _fingerprint().alias("fingerprint"),
            threshold.alias("guarantee"),
            min_length.alias("needed"),
            *(
                value.alias(f"item_{name}")
                for name, value in _context_columns(window).items()
            ),
        )
        .agg(F.sort_array(F.collect_set("key")).alias("item_ids"))
    )


def _prefilter_fingerprints(
    df: DataFrame, items_df: DataFrame, thresholds: Sequence[int], window: int
) -> DataFrame:
    """Keep fingerprints that pass the benchmark's Bloom filter (``suspect``) and each text's first row (``opens``)."""
    fingerprints_df = (
        _split_into_segments(df, row_key(df), window)
        .withColumn(
            "marks", F.concat(*(winnow(F.col("segment"), n) for n in thresholds))
        )
        .select("*", F.posexplode_outer("marks").alias("mark_no", "mark"))
        .withColumn("fingerprint", _fingerprint())
    )
    return (
        with_bloom_filter_match(fingerprints_df, items_df, "fingerprint", "suspect")
        .withColumn("opens", F.expr("offset = 0 AND coalesce(mark_no, 0) = 0"))
        .filter("suspect OR opens")
        .select(
            *("key", "n_words", "suspect", "opens", "fingerprint"),
            (F.col("offset") + _place()).alias("word_no"),
            *(
                F.when(F.col("suspect"), value).alias(name)
                for name, value in _context_columns(window).items()
            ),
        )
    )


def _common_prefix_length(context_col: str) -> Column:
    matches = F.zip_with(
        context_col,
        f"item_{context_col}",
        lambda word, item_word: word.eqNullSafe(item_word),
    )
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _extend_matches(candidates_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return the sorted positions of matched words (``hit_words``) and the item ids for each document with a match."""

    def collect_union(arrays: Column | str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    bounds = {
        "start": F.col("word_no") - _common_prefix_length("before"),
        "end": F.col("word_no") + _common_prefix_length("onward"),
    }
    return (
        candidates_df.join(items_df, "fingerprint")
        .withColumns(bounds)
        .filter(F.col("end") - F.col("start") >= F.col("needed"))
        .groupBy("key")
        .agg(
            collect_union(F.sequence("start", F.col("end") - 1)).alias("hit_words"),
            collect_union("item_ids").alias("item_ids"),
        )
    )


def _consecutive_ranges(numbers: Column) -> Column:
    starts = F.filter(numbers, lambda x, i: ~F.get(numbers, i - 1).eqNullSafe(x - 1))
    ends = F.filter(numbers, lambda x, i: ~F.get(numbers, i + 1).eqNullSafe(x + 1))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )

"""Exact token counts, with large documents distributed across tasks as overlapping chunks.

A large text is split into chunks that each overlap the next, and these are encoded with offsets. A chunk that starts
mid-word is tokenized incorrectly at first, but after any *stable boundary* (see ``encoders``) its tokens are
independent of the preceding text. Adjacent chunks that share a stable boundary therefore agree from there on and can
be spliced at it. The first chunk is correct from its start, so the spliced result is correct too.

If adjacent chunks share no boundary, only their overlap is widened, in the worst case to the end of the text.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.documents import apply_text_udf, text_or_empty
from millrace.llm.encoders import TokenizerFile, encoder_for
from millrace.operators.tasks import map_records
from millrace.workspace import materialize

OVERLAP_GROWTH_FACTOR = 8


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 1 << 16, overlap: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens``, matching the tokenizer library's count for each full text.

    ``n_chunks`` and the maximum ``overlap`` describe the final chunking; neither affects the counts. Null and empty
    texts have zero bytes and tokens. Each row is counted independently, including duplicate rows and rows with
    duplicate or null ids. Other columns are ignored, and empty input returns no rows.
    """
    if min(chunk_chars, overlap) < 1:
        raise ValueError("Chunks and overlaps must have at least one character.")
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    texts = docs.select("doc_id", text_or_empty()).withColumn(
        "n_bytes", F.octet_length("text").cast("bigint")
    )

    n_tokens = apply_text_udf(
        docs.sparkSession,
        lambda batch: np.diff(encoder_for(tokenizer_file).encode(batch).bounds),
        "bigint",
    )
    single_chunk_cols = {
        "n_tokens": n_tokens,
        "n_chunks": F.lit(1).cast("bigint"),
        "overlap": F.lit(0),
    }
    small_docs = (
        texts.filter(F.col("n_bytes") <= chunk_chars)
        .withColumns(single_chunk_cols)
        .drop("text")
    )
    large_docs = texts.filter(F.col("n_bytes") > chunk_chars).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    large_docs = materialize(large_docs, "huge")
    if large_docs.isEmpty():
        return small_docs
    return small_docs.union(
        large_docs.join(
            _count_tokens_chunked(large_docs, tokenizer_file, chunk_chars, overlap),
            "row_no",
        ).select(small_docs.columns)
    )


def _count_tokens_chunked(
    docs: DataFrame, tokenizer_file: TokenizerFile, chunk_chars: int, overlap: int
) -> DataFrame:
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk_chars)).cast(
        "array<bigint>"
    )
    pending = docs.withColumns(
        {
            "starts": starts,
            "next_starts": F.transform(starts, lambda pos: pos + chunk_chars),
        }
    )
    attempts = []
    while True:
        attempts.append(
            materialize(
                _chunk_token_counts(pending, tokenizer_file, overlap).withColumn(
                    "overlap", F.lit(overlap)
                ),
                "shares",
            )
        )
        unaligned = attempts[-1].filter("share IS NULL")
        if unaligned.isEmpty():
            break
        # Merge consecutive unaligned chunks to avoid repeatedly encoding a long span with no boundaries.
        lower, upper = (
            F.sort_array(F.collect_list(name)) for name in ("start", "next_start")
        )
        merged_ranges = unaligned.groupBy("row_no").agg(
            F.array_except(lower, upper).alias("starts"),
            F.array_except(upper, lower).alias("next_starts"),
        )
        pending = docs.join(merged_ranges, "row_no")
        overlap = overlap * OVERLAP_GROWTH_FACTOR
    totals = (
        F.sum("share").alias("n_tokens"),
        F.count("share").alias("n_chunks"),
        F.max("overlap").alias("overlap"),
    )
    return reduce(DataFrame.union, attempts).groupBy("row_no").agg(*totals)


def _chunk_token_counts(
    texts: DataFrame, tokenizer_file: TokenizerFile, overlap: int
) -> DataFrame:
    """Split texts into overlapping chunks at ``starts`` and compute each chunk's token contribution in parallel."""

    def split_into_chunks(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            for start, next_start in zip(row["starts"], row["next_starts"]):
                yield row["row_no"], start, next_start, row["text"][
                    start : next_start + overlap
                ]

    def count_per_chunk(chunks: Iterator[dict]) -> Iterator[tuple]:
        for row_no, start, next_start, text in map(dict.values, chunks):
            yield row_no, start, next_start, _count_chunk_tokens(
                tokenizer_file, text, next_start - start, overlap
            )

    key_schema = "row_no bigint, start bigint, next_start bigint"
    chunks = map_records(
        texts.select("row_no", "starts", "next_starts", "text"),
        split_into_chunks,
        f"{key_schema}, text string",
    )
    return map_records(
        chunks.repartition("row_no", "start"),
        count_per_chunk,
        f"{key_schema}, share bigint",
    )


def _count_chunk_tokens(
    tokenizer_file: TokenizerFile, chunk: str, next_start: int, overlap: int
) -> int | None:
    """Count this chunk's tokens before the splice point minus the next chunk's. Return None if there is no splice."""
    n_tokens, boundaries = encoder_for(tokenizer_file).stable_boundaries(chunk)
    next_tokens, next_boundaries = encoder_for(tokenizer_file).stable_boundaries(
        chunk[next_start:]
    )
    for offset, tokens_before in next_boundaries.items():
        if next_start + offset in boundaries:
            return boundaries[next_start + offset] - tokens_before
    reaches_text_end = len(chunk) < next_start + overlap
    return n_tokens - next_tokens if reaches_text_end else None

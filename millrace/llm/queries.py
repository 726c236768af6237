"""Queries that run the corpus operators with production settings on a data folder's tables and return flat results."""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.decontamination import find_contamination
from millrace.llm.embedding_dedup import near_duplicate_vectors
from millrace.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from millrace.llm.licenses import COMMON_NOTICES, scan_licenses
from millrace.llm.mixing import Mix, mix_sources
from millrace.llm.personal_data import CORE_RECOGNISERS, find_personal_data
from millrace.llm.secret_scan import GENERIC_RULES, scan_secrets
from millrace.llm.simhash import near_duplicates
from millrace.llm.token_counts import count_tokens
from millrace.llm.token_store import write_token_store
from millrace.sources.folders import read_table
from millrace.workspace import scratch_folder

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
CONTEXT_TOKENS = 512

# Weights assigned cyclically to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors within each label at cosine similarity >= 0.93, and keep the first of each group."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_folder: str | None = None
) -> DataFrame:
    """Scan each document for credentials. Given a previous run's ledger, only new texts and rules are scanned."""
    scan_df = scan_secrets(
        read_table(spark, data_dir, "documents"),
        ledger_folder or scratch_folder(spark, "ledger"),
    )
    return scan_df.select(
        "doc_id", *_span_summary_columns([rule.kind for rule in GENERIC_RULES]), "blob"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's size and target."""
    mix = standard_mix(read_table(spark, data_dir, "documents"))
    join_condition = F.get("sources", 0).eqNullSafe(F.col("source"))
    joined_df = mix.selection.join(F.broadcast(mix.quotas), join_condition)
    return joined_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), _tokenizer_path(tokenizer_dir)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles are within Hamming distance 3."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a 13-gram shared with a benchmark item, and summarize those items."""
    scan_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return scan_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            _format_distinct_names(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licence notices in each document. The base columns count only exact matches of the common notices."""
    phrases = [notice.phrase for notice in COMMON_NOTICES]
    exact_matches = F.filter(
        "notices", lambda match: (match["edits"] == 0) & match["phrase"].isin(phrases)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(exact_matches).cast("bigint").alias("n_base"),
        F.array_min(exact_matches["word_no"]).alias("first_word"),
        F.array_max(exact_matches["word_no"]).alias("last_word"),
        _format_distinct_names(exact_matches["label"]).alias("base_labels"),
        _format_distinct_names(F.col("notices.label")).alias("labels"),
        "score",
        _format_spans(F.col("notices"), "label").alias("spans"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII found in each document."""
    scan_df = find_personal_data(read_table(spark, data_dir, "documents"))
    return scan_df.select(
        "doc_id",
        *_span_summary_columns([recogniser.kind for recogniser in CORE_RECOGNISERS]),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked ``held_out`` are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(docs, standard_language_model(docs))
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to a token store, then read it back and summarize each document."""
    return store_and_verify(
        read_table(spark, data_dir, "documents"),
        scratch_folder(spark, "tokens"),
        tokenizer_dir,
    )


def standard_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the labelled documents that are not held out."""
    return train_language_model(docs.filter(~_is_held_out()))


def standard_mix(docs: DataFrame) -> Mix:
    """Sample 1.5 times the corpus word count by ``SOURCE_WEIGHTS``, using each document at most twice."""
    return mix_sources(
        docs,
        lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))),
        scale=1.5,
        max_repeats=2,
    )


def store_and_verify(
    docs: DataFrame, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, then read each document's ``start``, ``n_tokens`` and ``ids_crc32`` from its files."""
    stored_df = write_token_store(
        docs, folder, _tokenizer_path(tokenizer_dir), END_ID
    ).read()
    return stored_df.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def _tokenizer_path(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _format_distinct_names(names: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(names)), ",")


def _format_spans(spans: Column, name: str = "kind") -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span[name], span["start"], span["end"])
        ),
        ",",
    )


def _span_summary_columns(base_kinds: Sequence[str]) -> list[Column]:
    """Build summary columns for ``findings``: a count per base kind, a hash of those spans, and a list of all spans."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    return [
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("findings")).alias("spans"),
    ]

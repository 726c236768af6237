"""CLI commands that run the corpus operators on Parquet data. Multi-value options are comma-separated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.cli import InputPath, build_parser, run_command
from millrace.llm import token_counts
from millrace.llm.decontamination import drop_contaminated
from millrace.llm.embedding_dedup import near_duplicate_vectors
from millrace.llm.language import (
    LanguageModel,
    filter_by_language,
    train_language_model,
)
from millrace.llm.licenses import scan_licenses
from millrace.llm.mixing import mix_sources
from millrace.llm.personal_data import MIN_SCORE, mask_personal_data
from millrace.llm.secret_scan import scan_secrets
from millrace.llm.simhash import drop_near_duplicates
from millrace.llm.token_store import write_token_store


def learn_languages(spark: SparkSession, documents: InputPath, model: str) -> str:
    """Train a language identification model on documents with a lang label and save it to a new file."""
    trained_model = train_language_model(spark.read.parquet(documents))
    trained_model.save(spark, model)
    return f"Learned: {', '.join(trained_model.languages)}"


def keep_languages(
    spark: SparkSession,
    documents: InputPath,
    model: InputPath,
    languages: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents that a saved model classifies as one of the given languages (default: any it supports)."""
    target_languages = languages.split(",") if languages else None
    return filter_by_language(
        spark.read.parquet(documents),
        LanguageModel.load(spark, model),
        min_score,
        target_languages,
    )


def drop_copies(
    spark: SparkSession,
    documents: InputPath,
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Deduplicate documents, keeping one per group of near-duplicates."""
    return drop_near_duplicates(
        spark.read.parquet(documents), shingle_words, max_distance
    )


def group_vectors(
    spark: SparkSession, embeddings: InputPath, min_cosine: float = 0.93
) -> DataFrame:
    """Group near-duplicate vectors within each label."""
    return near_duplicate_vectors(spark.read.parquet(embeddings), min_cosine)


def decontaminate(
    spark: SparkSession,
    documents: InputPath,
    benchmark: InputPath,
    window: int = 13,
    one_word_in: int = 20,
) -> DataFrame:
    """Drop documents whose n-gram overlap with a benchmark reaches the contamination threshold."""
    return drop_contaminated(
        spark.read.parquet(documents),
        spark.read.parquet(benchmark),
        window,
        one_word_in,
    )


def find_secrets(
    spark: SparkSession, versions: InputPath, ledger: InputPath, place: str = "doc_id"
) -> DataFrame:
    """List the credentials in each text, keyed by the --place columns. Content in the ledger is not rescanned."""
    findings_df = scan_secrets(spark.read.parquet(versions), ledger, place.split(","))
    return findings_df.filter(F.size("findings") > 0)


def find_licenses(spark: SparkSession, documents: InputPath) -> DataFrame:
    """List every license notice with its document and span."""
    return scan_licenses(spark.read.parquet(documents)).select(
        "doc_id", F.inline("notices")
    )


def mask(
    spark: SparkSession, documents: InputPath, min_score: float = MIN_SCORE
) -> DataFrame:
    """Mask personal data (PII) in each text by replacing it with its entity type."""
    return mask_personal_data(spark.read.parquet(documents), min_score=min_score)


def mix(
    spark: SparkSession,
    documents: InputPath,
    weights: str,
    source_columns: str = "source",
    scale: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Sample documents by --weights, e.g. web=5,books=2. Each of the --source-columns holds a document source."""
    source_weights = {
        source: float(weight)
        for source, _, weight in (pair.rpartition("=") for pair in weights.split(","))
    }
    sources = F.array(
        *(F.col(name).cast("string") for name in source_columns.split(","))
    )
    mixture = mix_sources(
        spark.read.parquet(documents),
        source_weights,
        scale,
        max_repeats,
        sources=sources,
        seed=seed,
    )
    mixture.quotas.filter("target > 0").show()
    return mixture.documents


def count_tokens(
    spark: SparkSession, documents: InputPath, tokenizer: str
) -> DataFrame:
    """Count each document's tokens with a .json or .model tokenizer file."""
    return token_counts.count_tokens(spark.read.parquet(documents), tokenizer)


def write_tokens(
    spark: SparkSession, documents: InputPath, tokenizer: str, end_id: int, output: str
) -> DataFrame:
    """Write the documents to a token store in a new directory and return the index of their locations."""
    return write_token_store(
        spark.read.parquet(documents), output, tokenizer, end_id
    ).index()


COMMANDS = (
    learn_languages,
    keep_languages,
    drop_copies,
    group_vectors,
    decontaminate,
    find_secrets,
    find_licenses,
    mask,
    mix,
    count_tokens,
    write_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the ``COMMANDS``."""
    run_command(
        build_parser(
            "millrace.llm", "Prepare a corpus for training language models.", COMMANDS
        ),
        argv,
    )

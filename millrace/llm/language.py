"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per partition over all labelled rows and sums them in a single aggregation. The model is a
log-probability matrix of shape (languages, hash buckets). It is broadcast, and each batch of texts is scored as a
sparse matrix.
"""

import io
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.documents import (
    apply_text_udf,
    configure_text_udfs,
    text_or_empty,
    text_slices,
)
from millrace.sources import paths
from millrace.workspace import unique_name

UNDETERMINED = "und"

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS

# Odd hash multipliers for character unigrams, bigrams and trigrams.
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)

# Characters hashed per chunk. Small enough to fit in the CPU cache regardless of text length.
SLAB_CHARS = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with ``log_priors`` per language and ``log_likelihoods`` per language and hash bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def classify(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the most likely language and its score for each text.

        The score is the posterior probability times the fraction of n-grams seen in training. Without that factor, a
        few hash collisions would make the model overconfident on an unseen script.
        """
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        log_likelihood_sums = np.zeros((len(self.languages), len(texts)))
        seen_counts = np.zeros(len(texts))
        ngram_counts = np.zeros(len(texts))
        seen = self.log_likelihoods[0] < 0
        for rows, row_starts, buckets in _sparse_ngram_batches(texts):
            seen_counts[rows] += np.add.reduceat(
                seen.take(buckets), row_starts, dtype=np.int32
            )
            ngram_counts[rows] += np.add.reduceat(
                buckets > 0, row_starts, dtype=np.int32
            )
            for sums, weights in zip(log_likelihood_sums, self.log_likelihoods):
                sums[rows] += np.add.reduceat(
                    weights.take(buckets), row_starts, dtype=np.float64
                )
        # Each character is counted once per n-gram length, so average rather than treat these as independent evidence.
        log_joint = log_likelihood_sums / len(MULTIPLIERS) + self.log_priors[:, None]
        scores = (
            seen_counts
            / np.maximum(ngram_counts, 1)
            / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        )
        return [
            (
                (self.languages[best_index], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, best_index, score in zip(
                texts, log_joint.argmax(axis=0), scores.tolist()
            )
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer, np.array(self.languages, str), self.log_priors, self.log_likelihoods
        )
        paths.write_new_file(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        languages, log_priors, log_likelihoods = np.load(
            io.BytesIO(paths.read_file(spark, path))
        ).values()
        return cls(tuple(languages.tolist()), log_priors, log_likelihoods)


def _sparse_ngram_batches(
    texts: Sequence[str],
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield chunks of hashed n-grams in compressed sparse row (CSR) form: (row slice, row offsets, buckets).

    Non-letter ASCII characters are treated as whitespace, and whitespace-only n-grams hash to bucket 0.
    """
    padding = " " * (len(MULTIPLIERS) - 1)
    padded = [padding + text.lower() for text in texts]
    offsets = np.cumsum([0, *map(len, padded)])
    joined_text = "".join(padded) + padding
    for start in range(0, offsets[-1], SLAB_CHARS):
        chunk_size = min(SLAB_CHARS, offsets[-1] - start)
        codes = np.frombuffer(
            joined_text[start : start + chunk_size + len(padding)].encode("utf-32-le"),
            "<u4",
        )
        codes = codes * ((codes > 127) | ((codes >= ord("a")) & (codes <= ord("z"))))
        rows = slice(
            np.searchsorted(offsets, start, "right") - 1,
            np.searchsorted(offsets, start + chunk_size),
        )
        hashes = np.zeros(chunk_size, np.uint32)
        for shift, multiplier in enumerate(MULTIPLIERS):
            hashes = (hashes + codes[shift : shift + chunk_size]) * multiplier
            yield rows, np.maximum(offsets[rows] - start, 0), (
                hashes >> (32 - BUCKET_BITS)
            ).astype(np.intp)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language in one partition. Bucket 0 is uninformative, so it holds the document count."""
    counts = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts[language][0] += len(texts)
            for rows in text_slices(texts):
                for _, _, buckets in _sparse_ngram_batches(texts[rows].to_pylist()):
                    counts[language][1:] += np.bincount(buckets, minlength=BUCKETS)[1:]
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": [language] * len(buckets),
                "bucket": buckets,
                "count": bucket_counts[buckets],
            }
        )


def train_language_model(
    labelled_df: DataFrame, smoothing: float = 0.5, max_languages: int = 256
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``. With no such rows, the model is empty.

    ``max_languages`` limits the model size (256 KB per language). Raises ``ValueError`` if there are more labels.
    """
    labelled_df = labelled_df.filter(F.isnotnull("lang"))
    if labelled_df.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"The rows have over {max_languages} different labels. Raise max_languages."
        )
    configure_text_udfs(labelled_df.sparkSession)
    training_df = labelled_df.filter(F.isnotnull("text")).select(
        "lang", text_or_empty()
    )
    partial_counts_df = training_df.mapInArrow(
        _count_ngrams, "lang string, bucket bigint, count bigint"
    )
    counts_table = (
        partial_counts_df.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(counts_table["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), BUCKETS))
    language_indices = pc.index_in(
        counts_table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_indices, counts_table["bucket"].to_numpy()] = counts_table[
        "count"
    ].to_numpy()
    doc_counts = counts[:, 0].copy()
    counts[:, 0] = 0
    # N-grams unseen in every language keep weight 0. Smoothing them would favour the language with the least text.
    seen = counts.any(axis=0)
    log_likelihoods = np.zeros(counts.shape, np.float32)
    smoothed = counts[:, seen] + smoothing
    log_likelihoods[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        tuple(languages), np.log(doc_counts / doc_counts.sum()), log_likelihoods
    )


def _prediction(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    result_type = "struct<lang_pred: string, score: double>"
    return apply_text_udf(
        spark,
        lambda texts: broadcast_model.value.classify(texts.to_pylist()),
        result_type,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for each document, based only on its full text.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model is empty.
    Ties go to the language that sorts first, and long texts are scored in chunks.
    Returns one row per input row, including duplicate rows and duplicate or null ids. Other columns are ignored, and
    empty input produces empty output.
    """
    return docs.select(
        "doc_id", _prediction(docs.sparkSession, model).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: all in the model) with a score of at least ``min_score``.

    Null texts and texts without letters are always dropped. An empty model cannot classify the remaining rows, so it
    keeps them unless ``languages`` is given.
    """
    if not model.languages and languages is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction_col = unique_name("language")
    allowed_languages = [
        name
        for name in (model.languages if languages is None else languages)
        if name != UNDETERMINED
    ]
    keep = F.col(prediction_col)["lang_pred"].isin(allowed_languages) & (
        F.col(prediction_col)["score"] >= min_score
    )
    return (
        docs.withColumn(prediction_col, _prediction(docs.sparkSession, model))
        .filter(keep)
        .drop(prediction_col)
    )

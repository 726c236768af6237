"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df, records

DOCUMENT_COLUMNS = "doc_id bigint, text string, lang string, source string"

# Column names the operators use internally, included to expose name collisions.
CLASHING_NAMES = (
    *(
        "key",
        "node",
        "keeper",
        "component_id",
        "kept",
        "count",
        "found",
        "findings",
        "score",
        "lang_pred",
        "blob",
    ),
    *(
        "place",
        "pattern",
        "draw",
        "size",
        "end",
        "copies",
        "words",
        "offset",
        "n_bytes",
        "n_tokens",
        "start",
        "a.b",
    ),
)


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghilmnoprstu"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


# Covers nulls in every column, empty and very long texts, duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = [
    (900, None, "en", "web"),
    (901, "", None, None),
    (902, " \t\n\x0b\x0c\r", "en", None),
    (903, generate_text(1, 40_000), "en", "web"),
    (904, "x" * 150_000, None, "books"),
    (905, generate_text(2, 30), "en", "books"),
    (905, generate_text(2, 30), "en", "books"),
    (906, generate_text(3, 30), "en", "web"),
    (906, generate_text(4, 30), "en", "web"),
    (None, generate_text(5, 30), "en", "web"),
    (None, None, None, None),
    (907, "İSTANBUL ΟΔΟΣ K 𝒳 é ü 日本語\x00end", "en", "é"),
]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of documents, with an extra column for each name in ``CLASHING_NAMES``."""
    extra_cols = (F.lit("extra").alias(name) for name in CLASHING_NAMES)
    return (
        make_df(spark, list(rows), DOCUMENT_COLUMNS)
        .repartition(3)
        .select("*", *extra_cols)
    )


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple]:
    """Return one row per text, with IDs starting at 0, followed by ``EDGE_CASE_ROWS``."""
    return [
        (doc_id, text, "en", "web") for doc_id, text in enumerate(texts)
    ] + EDGE_CASE_ROWS


def data_folder(
    spark: SparkSession,
    output_dir: Path,
    rows: Sequence[tuple],
    benchmark_items: Sequence[tuple] = (),
) -> str:
    """Write the documents and benchmark items to ``output_dir`` and return its path."""
    documents(spark, rows).write.parquet(str(output_dir / "documents.parquet"))
    pq.write_table(
        make_df(spark, list(benchmark_items), "item_id bigint, text string").toArrow(),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table without using Spark."""
    return records(pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns)))


def connected_components(num_nodes: int, edges: Sequence[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = list(range(num_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def nulls_last(row: tuple) -> tuple:
    """Return a sort key that orders rows by their first value, with nulls last."""
    return row[0] is None, row[0]

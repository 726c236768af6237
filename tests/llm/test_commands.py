"""End-to-end tests for the corpus CLI commands. All texts and credentials are synthetic."""

import pytest

from millrace.llm.commands import main
from tests.helpers import row_multiset, records, write_table
from tests.llm.corpus import data_folder, generate_text

TEXTS = [
    generate_text(1, 60),
    generate_text(1, 60).upper(),
    generate_text(2, 60),
    f"{generate_text(3, 60)} Under the MIT Licence. nobody@mail.example",
]
ROWS = [(doc_id, text, "en", "web") for doc_id, text in enumerate(TEXTS)]
ROWS += [(4, generate_text(4, 60, "жизнь"), "ru", "books")]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a command runner that expands ``@`` to the data directory and returns the saved output, if any."""
    monkeypatch.setattr("millrace.cli.start_session", lambda: spark)
    data_folder(spark, tmp_path, ROWS, [(1, generate_text(2, 20))])

    def run_command(command: str, output_path: str | None = "@result"):
        args = (
            (f"{command} --save {output_path}" if output_path else command)
            .replace("@", f"{tmp_path}/")
            .split()
        )
        main(args)
        return spark.read.parquet(args[-1]) if output_path else None

    return run_command


def ids(df) -> list[int]:
    return sorted(doc_id for (doc_id,) in records(df.select("doc_id")))


def test_filter_commands_can_be_chained(run):
    run("learn-languages --documents @documents.parquet --model @languages.npz", None)
    english_df = run(
        "keep-languages --documents @documents.parquet --model @languages.npz --languages en,fr",
        "@english",
    )
    assert ids(english_df) == [0, 1, 2, 3]
    assert ids(run("drop-copies --documents @english", "@distinct")) == [0, 2, 3]
    assert ids(
        run("decontaminate --documents @distinct --benchmark @benchmark.parquet")
    ) == [0, 3]


def test_detects_secrets_and_licenses_and_masks_emails(spark, run, tmp_path):
    versions = [("a.cfg", 1, "password=made-up"), ("a.cfg", 2, "clean")]
    write_table(
        spark, tmp_path, "versions", versions, "path string, revision int, text string"
    )
    secrets_df = run(
        "find-secrets --versions @versions.parquet --ledger @ledger --place path,revision"
    )
    assert records(secrets_df.select("path", "revision", "findings.kind")) == [
        ("a.cfg", 1, ["assign"])
    ]
    licenses_df = run("find-licenses --documents @documents.parquet")
    assert records(licenses_df.select("doc_id", "label", "edits")) == [(3, "mit", 1)]
    assert (
        run("mask --documents @documents.parquet")
        .filter("doc_id = 3")
        .first()
        .text.endswith("Licence. <EMAIL>")
    )


def test_groups_vectors_by_cosine_similarity(spark, run, tmp_path):
    vectors = [(1, [1.0, 0.0], 1), (2, [1.0, 1.0], 1), (3, [-1.0, 0.0], 1)]
    write_table(
        spark,
        tmp_path,
        "vectors",
        vectors,
        "vec_id bigint, embedding array<float>, label int",
    )
    grouped_df = run("group-vectors --embeddings @vectors.parquet --min-cosine 0.7")
    assert row_multiset(grouped_df.select("vec_id", "component_id")) == row_multiset(
        [(1, 1), (2, 1), (3, 3)]
    )


def test_mixes_and_tokenizes_documents(run, tokenizer_dir):
    assert ids(
        run(
            "mix --documents @documents.parquet --weights ru=1 --source-columns source,lang",
            "@mix",
        )
    ) == [4, 4]
    common_args = f"--documents @mix --tokenizer {tokenizer_dir}/piece_bpe_32k.model"
    token_count = run(f"count-tokens {common_args}").first().n_tokens
    token_index_df = run(f"write-tokens {common_args} --end-id 2 --output @tokens")
    assert row_multiset(token_index_df.select("start", "n_tokens")) == row_multiset(
        [(0, token_count + 1), (token_count + 1, token_count + 1)]
    )


def test_rejects_output_path_that_overlaps_input(spark, run, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        run("drop-copies --documents @documents.parquet", "@documents.parquet")
    assert ids(spark.read.parquet(str(tmp_path / "documents.parquet"))) == [
        0,
        1,
        2,
        3,
        4,
    ]

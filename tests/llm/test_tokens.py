"""Tests for token counts and the token store, checked against the reference tokenizer libraries."""

import hashlib
import random
import zlib
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from millrace.llm import encoders, queries
from millrace.llm.encoders import TokenizerFile, encoder_for
from millrace.llm.token_counts import count_tokens
from millrace.llm.token_store import MAGIC, ShardLimits, TokenStore, write_token_store
from tests import helpers
from tests.helpers import row_multiset, read_files, records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    nulls_last,
    generate_text,
    read_stored_rows,
    with_edge_case_rows,
)

BYTE_LEVEL = "byte_bpe_50k.json"

# Fragments that exercise tokenizer split, merge and lookahead rules.
TRICKY_PARTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    " ",
    "　",
    "'",
    "'ll",
    "s",
    "the",
    "ing",
    ",",
    ".",
    "...",
    "12",
]
TRICKY_PARTS += [
    "<|endoftext|>",
    "<|",
    "<s>",
    "é",
    "é",
    "𝒳",
    "слово",
    "日本",
    "\x00",
    "\x1c",
]


def load_reference_tokenizer(path: Path) -> Callable[[str | None], list[int]]:
    if path.suffix == ".model":
        model = SentencePieceProcessor(model_file=str(path))
        return lambda text: model.encode(text or "")
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids_of(tokenizer_dir):
    return load_reference_tokenizer(tokenizer_dir / BYTE_LEVEL)


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return encoder_for(TokenizerFile.read(str(tokenizer_dir / BYTE_LEVEL)))


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(TRICKY_PARTS) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(encoders, "REMEMBERED_WORDS", 50)
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(ids_of, texts))


def test_token_counts_match_reference_tokenizer(spark, data_dir, ids_of):
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len((text or "").encode()), n := len(ids_of(text)), n > 512)
        for doc_id, text in rows
    ]
    assert row_multiset(
        queries.token_counts(spark, data_dir).drop("n_chunks")
    ) == row_multiset(expected)


@pytest.mark.parametrize(
    "name", [BYTE_LEVEL, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_counts(spark, tokenizer_dir, name):
    rng = random.Random(9)
    reference_encode = load_reference_tokenizer(tokenizer_dir / name)
    texts = [
        "".join(rng.choices(TRICKY_PARTS, k=rng.randint(20, 400))) for _ in range(200)
    ]
    texts += [
        generate_text(1, 3000),
        f"{generate_text(2, 50)} {'ab' * 200} {generate_text(3, 500)}",
        " " * 1500,
        "<|endoftext|>" * 100,
    ]
    docs = documents(
        spark, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    )
    counts = (
        count_tokens(docs, str(tokenizer_dir / name), chunk_chars=100, overlap=64)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_tokens for row in counts] == [
        len(reference_encode(text)) for text in texts
    ]
    assert counts[200].n_chunks > 100 and counts[200].overlap == 64
    assert counts[201].n_chunks > 1 and counts[201].overlap > 64


def test_count_tokens_handles_edge_cases_and_empty_input(spark, tokenizer_dir, ids_of):
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_ROWS), str(tokenizer_dir / BYTE_LEVEL)
    )
    assert row_multiset(counts_df.select("doc_id", "n_tokens")) == row_multiset(
        [(row[0], len(ids_of(row[1]))) for row in EDGE_CASE_ROWS]
    )
    assert count_tokens(documents(spark, []), str(tokenizer_dir / BYTE_LEVEL)).isEmpty()


def test_stored_token_ids_match_reference_tokenizer(spark, data_dir, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_stored_rows(data_dir, "documents", "doc_id", "text")
    ):
        ids = np.array([*ids_of(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert row_multiset(queries.stored_token_ids(spark, data_dir)) == row_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("name", "end_id"), [(BYTE_LEVEL, 2), ("piece_bpe_32k.model", 70_000)]
)
def test_edge_case_rows_round_trip_in_order(
    spark, tmp_path, tokenizer_dir, name, end_id
):
    reference_encode = load_reference_tokenizer(tokenizer_dir / name)
    store = write_token_store(
        documents(spark, EDGE_CASE_ROWS),
        str(tmp_path / "store"),
        str(tokenizer_dir / name),
        end_id,
    )
    stored = [
        (*index_fields, np.frombuffer(ids, "<u4"))
        for *index_fields, ids in records(store.read().orderBy("start"))
    ]
    assert [row[0] for row in stored] == [
        row[0] for row in sorted(EDGE_CASE_ROWS, key=nulls_last)
    ]
    assert [row[1] for row in stored] == np.cumsum(
        [0, *(len(row[2]) for row in stored[:-1])]
    ).tolist()
    assert row_multiset([(row[0], *row[2].tolist()) for row in stored]) == row_multiset(
        [(r[0], *reference_encode(r[1]), end_id) for r in EDGE_CASE_ROWS]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(1, "a", None, None)]])
def test_store_handles_input_too_small_for_dictionary_training(
    spark, tmp_path, tokenizer_dir, rows
):
    store = write_token_store(
        documents(spark, rows),
        str(tmp_path / "store"),
        str(tokenizer_dir / BYTE_LEVEL),
        2,
    )
    assert records(store.read().select("doc_id", "start")) == [(1, 0)] * len(rows)


def test_shards_respect_limits_and_are_independent_of_batch_size(
    spark, tmp_path, tokenizer_dir, ids_of
):
    texts = [
        generate_text(doc_id, 3000 if doc_id == 70 else 2 if doc_id < 50 else 60)
        for doc_id in range(120)
    ]
    docs = documents(
        spark, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    )
    limits = ShardLimits(documents=16, size_bytes=2000)
    for batch_size in ("7", "1000"):
        single_task_conf = {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_size,
        }
        with helpers.settings(spark, single_task_conf):
            store = write_token_store(
                docs,
                str(tmp_path / batch_size),
                str(tokenizer_dir / BYTE_LEVEL),
                2,
                10,
                limits,
            )
    assert read_files(tmp_path / "7/shards") == read_files(tmp_path / "1000/shards")

    _, counts, last_offsets = zip(
        *records(store.index().groupBy("shard").agg(F.count("*"), F.max("byte_offset")))
    )
    assert (
        len(counts) > 10
        and max(counts) == limits.documents
        and max(last_offsets) < limits.size_bytes
    )
    expected = [np.array([*ids_of(text), 2], "<u4") for text in texts]
    starts = np.cumsum([0, *map(len, expected)]).tolist()
    assert row_multiset(store.read()) == row_multiset(
        [(doc_id, starts[doc_id], ids.tobytes()) for doc_id, ids in enumerate(expected)]
    )


def test_store_writes_one_frame_per_document_and_detects_corruption(
    spark, tmp_path, tokenizer_dir, ids_of
):
    texts = [
        f"{generate_text(0, 25)} {generate_text(doc_id, 5)}" for doc_id in range(400)
    ]
    docs = documents(spark, with_edge_case_rows(texts))
    store_dir = tmp_path / "store"
    store = write_token_store(docs, str(store_dir), str(tokenizer_dir / BYTE_LEVEL), 2)
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(store_dir), str(tokenizer_dir / BYTE_LEVEL), 2)

    entry = store.index().filter("doc_id = 123").first()
    dictionary = (store_dir / "dictionary.zstd").read_bytes()
    shard = store_dir / f"shards/{entry.shard}.bin"
    content = bytearray(shard.read_bytes())
    assert content.startswith(MAGIC + hashlib.sha256(dictionary).digest())
    frame = content[entry.byte_offset : entry.byte_offset + entry.byte_length]
    raw = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress(frame)
    assert np.frombuffer(raw, "<u2").tolist() == [*ids_of(texts[123]), 2]
    assert len(frame) < len(zstandard.compress(raw)) / 2

    content[entry.byte_offset + entry.byte_length - 1] ^= 1
    shard.write_bytes(content)
    assert store.read("doc_id = 124").count() == 1
    with pytest.raises(PythonException, match="checksum"):
        store.read("doc_id = 123").collect()
    (store_dir / ".dictionary.zstd.crc").unlink()
    (store_dir / "dictionary.zstd").write_bytes(dictionary[::-1])
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore(spark, str(store_dir))

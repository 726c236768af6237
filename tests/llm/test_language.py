"""Test language identification on held-out documents and edge cases."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import language, queries
from millrace.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from millrace.sources.folders import read_table
from tests.helpers import row_multiset, records
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_stored_rows

ALPHABETS = {"latin": "abcdefghilmnoprstu", "greek": "αβγδεζηθικλμνοπρστ"}
TRAINING_ROWS = [
    (seed, generate_text(seed, 200, alphabet), lang, None)
    for lang, alphabet in ALPHABETS.items()
    for seed in range(5)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(
            spark,
            [*TRAINING_ROWS, (9, None, "lost", None), (10, "unlabelled", None, None)],
        )
    )


def test_held_out_accuracy(spark, data_dir):
    ground_truth = {
        doc_id: fields
        for doc_id, *fields in read_stored_rows(
            data_dir, "documents", "doc_id", "text", "lang"
        )
    }
    predictions = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(ground_truth)
    for row in predictions:
        assert (
            row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
            and 0 <= row.score <= 1
        )
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, ground_truth[row.doc_id][0] or ""))
        )
    eval_rows = [
        row for row in predictions if row.held_out and all(ground_truth[row.doc_id])
    ]
    assert (
        np.mean([row.lang_pred == ground_truth[row.doc_id][1] for row in eval_rows])
        > 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    relabeled_df = docs.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 4 = 2, 'leak', lang)")
    ).repartition(5)
    baseline, retrained = map(queries.standard_language_model, (docs, relabeled_df))
    assert (
        baseline.languages == retrained.languages
        and (baseline.log_likelihoods == retrained.log_likelihoods).all()
    )


def test_edge_case_rows(spark, model):
    assert model.languages == ("greek", "latin")
    expected = [(row[0], *model.classify([row[1] or ""])[0]) for row in EDGE_CASE_ROWS]
    assert [row[1:] for row in expected[:3]] == [("und", 0.0)] * 3
    assert expected[3][1] == "latin" and expected[3][2] > 0.8
    assert row_multiset(
        identify_languages(documents(spark, EDGE_CASE_ROWS), model)
    ) == row_multiset(expected)


def test_classifies_full_text_regardless_of_chunking(model, monkeypatch):
    texts = [
        "ab γ",
        "",
        "12 ?",
        f"{generate_text(1, 20_000)} {generate_text(1, 30_000, ALPHABETS['greek'])}",
        "ΑΒΓ a",
        "日本語",
    ]
    batch_predictions = model.classify(texts)
    assert [lang for lang, _ in batch_predictions[1:5]] == [
        "und",
        "und",
        "greek",
        "greek",
    ]
    assert batch_predictions[5][1] < 0.3
    monkeypatch.setattr(language, "SLAB_CHARS", 101)
    assert batch_predictions == [model.classify([text])[0] for text in texts]


def test_filter_drops_undetermined_low_confidence_and_excluded_languages(spark, model):
    texts = [
        generate_text(20, 50),
        generate_text(20, 50, ALPHABETS["greek"]),
        None,
        "1234",
        "日本語",
    ]
    docs = documents(
        spark, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    )
    assert filter_by_language(docs, model).columns == docs.columns
    assert sorted(records(filter_by_language(docs, model).select("doc_id"))) == [
        (0,),
        (1,),
    ]
    assert records(
        filter_by_language(docs, model, languages=["greek"]).select("doc_id")
    ) == [(1,)]


def test_predicts_undetermined_without_training_data(spark):
    empty_model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), empty_model).isEmpty()
    assert set(
        records(
            identify_languages(documents(spark, TRAINING_ROWS), empty_model).drop(
                "doc_id"
            )
        )
    ) == {("und", 0.0)}
    assert filter_by_language(
        documents(spark, [*TRAINING_ROWS, *EDGE_CASE_ROWS[:3]]), empty_model
    ).count() == len(TRAINING_ROWS)


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        documents(spark, [(1, "same words", "b", None), (2, "same words", "a", None)])
    )
    assert tied_model.classify(["same words"]) == [("a", 0.5)]


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "languages.npz"))
    texts = [text for _, text, *_ in TRAINING_ROWS]
    assert LanguageModel.load(spark, str(tmp_path / "languages.npz")).classify(
        texts
    ) == model.classify(texts)


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(documents(spark, TRAINING_ROWS), max_languages=1)

"""Tests for the pretrained classifier, using a synthetic ONNX model that averages per-token logit pairs."""

import numpy as np
import pytest

from millrace.jobs.support.labelling import score_sentiment_pretrained
from millrace.models.pretrained import PretrainedClassifier
from tests.helpers import make_df, records, write_files

tokenizers = pytest.importorskip("tokenizers")
pytest.importorskip("onnxruntime")

LOGITS = {"[UNK]": (0, 0), "[CLS]": (0, 0), "good": (0, 8), "bad": (8, 0)}


def protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Serialize (field number, value) pairs as a protobuf message."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(field_number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload
        )

    return b"".join(encode_field(*field) for field in fields)


def averaging_model() -> bytes:
    """Serialize a model computing ReduceMean(Gather(table, input_ids)) over tokens, using ONNX field numbers."""
    float_type, int64_type, ints_attr_type = 1, 7, 7
    weights = np.array(list(LOGITS.values()), "<f4")
    table = protobuf(
        (1, len(LOGITS)), (1, 2), (2, float_type), (8, "table"), (9, weights.tobytes())
    )
    gather = protobuf((1, "table"), (1, "input_ids"), (2, "per_token"), (4, "Gather"))
    axes = protobuf((1, "axes"), (8, 1), (20, ints_attr_type))
    keep_dims = protobuf((1, "keepdims"), (3, 0), (20, 2))
    mean = protobuf(
        (1, "per_token"), (2, "logits"), (4, "ReduceMean"), (5, axes), (5, keep_dims)
    )
    graph_input, graph_output = (
        protobuf((1, name), (2, protobuf((1, protobuf((1, elem_type))))))
        for name, elem_type in (("input_ids", int64_type), ("logits", float_type))
    )
    graph = protobuf(
        (1, gather),
        (1, mean),
        (2, "average"),
        (5, table),
        (11, graph_input),
        (12, graph_output),
    )
    return protobuf((1, 8), (7, graph), (8, protobuf((2, 13))))


def test_scores_full_texts_and_isolates_row_failures(spark, tmp_path):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*LOGITS, "unknown_to_the_model"])
    }
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    model_dir = write_files(
        tmp_path,
        {"model.onnx": averaging_model(), "tokenizer.json": tokenizer.to_str()},
    )
    texts = ["good", "bad", "good " * 3 + "bad " * 9, " ", "unknown_to_the_model"]
    messages_df = make_df(
        spark, list(enumerate(texts)), "message_id bigint, customer_message string"
    )
    scored_df = score_sentiment_pretrained(
        messages_df, PretrainedClassifier(model_dir, window_tokens=4)
    )
    assert sorted(records(scored_df.drop("error"))) == [
        (0, "ok", "POSITIVE", 0.98),
        (1, "ok", "NEGATIVE", 0.98),
        (2, "ok", "NEGATIVE", 0.75),
        (3, "blank", None, None),
        (4, "failed", None, None),
    ]

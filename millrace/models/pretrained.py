"""Text classification with a pretrained transformer exported to ONNX, such as a BERT sentiment model.

Requires ``onnxruntime`` and ``tokenizers`` on the executors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.session import ship_package
from millrace.sources.stores import Location, resolve_location

# Maps each supported model input to the corresponding attribute of a tokenizer encoding.
_INPUTS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


@dataclass(frozen=True)
class PretrainedClassifier:
    """A shared folder with ``model.onnx`` and ``tokenizer.json``, and the labels in the order of the model's outputs.

    A text longer than the model's window is scored window by window, and the probabilities are averaged by length.
    """

    folder: str
    labels: tuple[str, ...] = ("NEGATIVE", "POSITIVE")
    window_tokens: int = 512
    batch_size: int = 32

    def classify(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``label`` and ``confidence``, or ``error`` if inference fails. All three are null for null text."""
        ship_package(df.sparkSession)
        folder = resolve_location(df.sparkSession, self.folder)

        @F.pandas_udf("label string, confidence double, error string")
        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            model = _load_model(folder, self.window_tokens)
            for texts in batches:
                predictions = iter(self._outcomes(model, texts.dropna().tolist()))
                results = [
                    (None, None, None) if is_null else next(predictions)
                    for is_null in texts.isna()
                ]
                yield pd.DataFrame(results, columns=["label", "confidence", "error"])

        return df.withColumn("_outcome", predict(text)).select(
            *df.columns, "_outcome.*"
        )

    def _outcomes(self, model: "_LoadedModel", texts: list[str]) -> list[tuple]:
        """Score a batch, bisecting it on error to isolate the failing texts."""
        try:
            probabilities = model.chances(texts, len(self.labels), self.batch_size)
        except Exception as error:
            if len(texts) <= 1:
                return [(None, None, f"{type(error).__name__}: {error}")]
            middle = len(texts) // 2
            return self._outcomes(model, texts[:middle]) + self._outcomes(
                model, texts[middle:]
            )
        return [
            (self.labels[row.argmax()], float(row.max()), None) for row in probabilities
        ]


class _LoadedModel:
    def __init__(self, folder: Location, window_tokens: int):
        import onnxruntime
        import tokenizers

        store = folder.open()
        self._tokenizer = tokenizers.Tokenizer.from_buffer(
            b"".join(store.read("tokenizer.json"))
        )
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._text_tokens = window_tokens - self._tokenizer.num_special_tokens_to_add(
            False
        )
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            b"".join(store.read("model.onnx")), options
        )

    def chances(self, texts: list[str], num_labels: int, batch_size: int) -> np.ndarray:
        """Return one row of class probabilities per text. Windows are batched by length to avoid padding."""
        encoded = self._tokenizer.encode_batch(texts, add_special_tokens=False)
        windows = [
            (len(window), row, window)
            for row, tokens in enumerate(encoded)
            for window in self._windows(tokens)
        ]
        sums = np.zeros((len(texts), num_labels))
        for length, group in groupby(
            sorted(windows, key=lambda entry: entry[0]), key=lambda entry: entry[0]
        ):
            _, row_indices, group_windows = zip(*group)
            for start in range(0, len(row_indices), batch_size):
                batch = slice(start, start + batch_size)
                np.add.at(
                    sums,
                    list(row_indices[batch]),
                    length * self._window_chances(group_windows[batch]),
                )
        return sums / sums.sum(axis=1, keepdims=True)

    def _windows(self, tokens) -> list:
        # Truncation keeps the tokens beyond the first window as additional windows in ``overflowing``.
        tokens.truncate(self._text_tokens)
        first_window = self._tokenizer.post_process(tokens)
        return [first_window, *first_window.overflowing]

    def _window_chances(self, windows: Sequence) -> np.ndarray:
        names = (model_input.name for model_input in self._session.get_inputs())
        feed = {
            name: np.array(
                [getattr(window, _INPUTS[name]) for window in windows], np.int64
            )
            for name in names
        }
        logits = self._session.run(None, feed)[0]
        return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


@cache
def _load_model(folder: Location, window_tokens: int) -> _LoadedModel:
    """Load the model once per Python worker and cache it across tasks."""
    return _LoadedModel(folder, window_tokens)

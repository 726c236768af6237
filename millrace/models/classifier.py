"""Multiclass text classification with a Spark ML model trained on hand-labelled rows.

This is the bulk alternative to one chat call per row. Feature hashing keeps the model size independent of the
vocabulary, and inference runs inside the JVM.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
)
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.structs import evaluate_once
from millrace.functions.text import words
from millrace.sources import paths
from millrace.workspace import materialize

HASH_BUCKETS = 1 << 16

# One in this many rows is held out of training but still scored, so it can be used to measure accuracy.
HOLDOUT_MODULUS = 5

Model = NaiveBayesModel | LogisticRegressionModel

# Takes training examples with ``terms`` and an indexed ``label``, and the number of hash buckets.
Learner = Callable[[DataFrame, int], Model]

_MODEL_CLASSES = {
    model_cls.__name__: model_cls
    for model_cls in (NaiveBayesModel, LogisticRegressionModel)
}
_MODEL_COLUMNS = {
    "featuresCol": "_features",
    "probabilityCol": "_chances",
    "predictionCol": "",
    "rawPredictionCol": "",
}


def is_held_out(id_col: str) -> Column:
    """Return whether a row belongs to the holdout set, based on its id."""
    return F.col(id_col) % HOLDOUT_MODULUS == 0


def word_terms(text: Column | str) -> Column:
    """Tokenize text into lowercase words."""
    return words(F.coalesce(text, F.lit("")))


def phrase_terms(text: Column | str) -> Column:
    """Return hashed unigrams and bigrams. This doubles the work but distinguishes "not bad" from "bad"."""

    def append_bigrams(unigrams: Column) -> Column:
        shifted = F.slice(unigrams, 2, F.size(unigrams))
        return F.concat(
            unigrams,
            F.zip_with(
                unigrams, shifted, lambda word, next_word: F.hash(word, next_word)
            ),
        )

    hashes = F.transform(word_terms(text), lambda word: F.hash(word))
    # Wrap in a single-element array so the text is tokenized once, however often append_bigrams references it.
    return F.transform(F.array(hashes), append_bigrams)[0]


def naive_bayes(examples: DataFrame, buckets: int) -> Model:
    """Fit naive Bayes in a single pass. The model is independent of partitioning, but overconfident."""
    # Most buckets are empty, so the default add-one smoothing would overwhelm the minority classes.
    estimator = NaiveBayes(smoothing=0.1, **_MODEL_COLUMNS)
    return estimator.fit(
        _one_task_per_core(_with_features(examples, F.col("terms"), buckets))
    )


def logistic_regression(examples: DataFrame, buckets: int) -> Model:
    """Fit logistic regression. It takes several passes, but learns term weights jointly and is well calibrated."""
    features = materialize(
        _with_features(examples, F.col("terms"), buckets).select("_features", "label"),
        "examples",
    )
    # Features are already binary. Standardization would under-regularize the rarest terms.
    estimator = LogisticRegression(
        regParam=0.001, standardization=False, maxIter=30, tol=1e-4, **_MODEL_COLUMNS
    )
    return estimator.setFamily("multinomial").fit(_one_task_per_core(features))


def _one_task_per_core(features: DataFrame) -> DataFrame:
    """Coalesce to one partition per core, since every task sends a model-sized aggregate on each pass."""
    return features.coalesce(features.sparkSession.sparkContext.defaultParallelism)


def _with_features(df: DataFrame, terms: Column, buckets: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="_features", numFeatures=buckets, binary=True
    )
    return hashing_tf.transform(df.withColumn("_terms", terms))


@dataclass(frozen=True)
class Classifier:
    """A trained model and its class labels."""

    labels: tuple[str, ...]
    model: Model

    @classmethod
    def train(
        cls,
        df: DataFrame,
        terms: Column,
        label_col: str,
        labels: Sequence[str],
        learner: Learner = naive_bayes,
        buckets: int = HASH_BUCKETS,
    ) -> "Classifier":
        """Train on the rows whose ``label_col`` is in ``labels``. ``terms`` is an array of strings or hashes."""
        spark = df.sparkSession
        label_index = F.array_position(F.lit(list(labels)), F.col(label_col)) - 1
        examples = df.filter(F.col(label_col).isin(*labels)).select(
            terms.alias("terms"), label_index.alias("label")
        )
        # Add one empty example per label to keep the indices stable when some or all labels are absent from the data.
        placeholders = spark.range(len(labels), numPartitions=1).selectExpr(
            "array() AS terms", "id AS label"
        )
        return cls(tuple(labels), learner(examples.unionByName(placeholders), buckets))

    def classify(self, df: DataFrame, terms: Column, output_col: str) -> DataFrame:
        """Add the predicted label as ``output_col`` and its probability as ``confidence``. Supports streaming."""
        scored_df = self.model.transform(
            _with_features(df, terms, self.model.numFeatures)
        )
        probabilities_df = scored_df.select(
            "*", evaluate_once(_scores=vector_to_array(F.col("_chances")))
        )
        confidence = F.array_max("_scores")
        label = F.element_at(
            F.lit(list(self.labels)),
            F.array_position("_scores", confidence).cast("int"),
        )
        return probabilities_df.select(
            *df.columns, label.alias(output_col), confidence.alias("confidence")
        )

    def weigher(self, label: Column) -> Callable[[Column], Column]:
        """Return a lookup from a term's 32-bit hash to its coefficient for ``label``. Logistic regression only."""
        coefficients_json = json.dumps(self.model.coefficientMatrix.toArray().tolist())
        coefficients = F.from_json(F.lit(coefficients_json), "array<array<double>>")
        label_index = F.array_position(F.lit(list(self.labels)), label).cast("int") - 1
        # For an integer, HashingTF and the SQL function compute the same hash.
        return lambda term: F.zeroifnull(
            coefficients[label_index][F.pmod(F.hash(term), self.model.numFeatures)]
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the classifier to a new folder."""
        self.model.save(f"{folder}/model")
        metadata = {"labels": self.labels, "kind": type(self.model).__name__}
        paths.write_new_file(
            spark, f"{folder}/classifier.json", json.dumps(metadata).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Classifier":
        """Load a classifier written by ``save``."""
        metadata = json.loads(paths.read_file(spark, f"{folder}/classifier.json"))
        return cls(
            tuple(metadata["labels"]),
            _MODEL_CLASSES[metadata["kind"]].load(f"{folder}/model"),
        )

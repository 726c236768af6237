"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes a session, the previous stage's output, and the data directory. All but the last preserve the document
schema. ``run`` materializes each stage's output in shared storage to limit recomputation after an executor failure, and
``run_with_checkpoints`` can also resume after an application restart.

Every stage processes texts without truncation and returns no rows for empty input. Extra columns pass through
unchanged, regardless of their names.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER TOKEN_FOLDER [--stage-folder FOLDER]
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.decontamination import drop_contaminated
from millrace.llm.language import filter_by_language, train_language_model
from millrace.llm.queries import standard_mix, store_and_verify
from millrace.llm.simhash import drop_near_duplicates
from millrace.session import start_session
from millrace.sources import paths
from millrace.sources.folders import read_table
from millrace.sources.journal import Journal
from millrace.workspace import scratch_folder, store, unique_name


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or a low-confidence language prediction from a model trained on the corpus labels.

    Null and empty texts are dropped. Unlabelled rows are scored like any other; if no row is labelled, every document
    containing a letter is kept. Duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates.

    Exact duplicates are reduced to one row. Ties on id are broken by the lowest text hash, and null ids sort last.
    Null and empty texts form one group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts are kept. Each row is evaluated on its own text, even if its id is duplicated or null.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document sampled twice yields two rows with the same id.

    Null is treated as a separate source, and null and empty texts have zero weight. Within a source, rows with the
    same id or a null id are sampled together.
    """
    return standard_mix(docs).documents


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Write a token store and return each document's position and checksum as read back from the files.

    A null or empty text is encoded as just the end token id. Duplicate rows are all stored, and null ids sort last.
    """
    return store_and_verify(docs, token_folder or scratch_folder(spark, "tokens"))


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. The token store defaults to a scratch directory.

    Each intermediate output is deleted once the next is complete, so at most two exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_kwargs = (
            {"token_folder": token_folder} if stage is write_token_ids else {}
        )
        output_dir = scratch_folder(spark, name)
        docs = store(stage(spark, docs, sf_dir, **stage_kwargs), output_dir)
        if previous_dir:
            paths.remove_own_folder(spark, previous_dir)
        previous_dir = output_dir
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, token_folder: str, stage_folder: str
) -> DataFrame:
    """Run the pipeline like ``run``, skipping stages already checkpointed in ``stage_folder``.

    Checkpoints are never overwritten or deleted, so they remain available for inspection. The input tables must not
    change between runs, and checkpoints created from a different data directory are rejected. The token store is
    written on every run and requires a new directory.
    """
    journal = Journal(spark, f"{stage_folder}/finished")
    source_path = paths.qualify_path(spark, sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    num_completed = journal.last_number()
    if num_completed:
        checkpoint = journal.read(num_completed)
        if checkpoint["source"] != source_path:
            raise ValueError(
                f"{stage_folder} holds the stages of {checkpoint['source']}, not those of {source_path}."
            )
        docs = spark.read.parquet(f"{stage_folder}/{checkpoint['result']}")
    for stage_number, (name, stage) in enumerate(
        STAGES[num_completed:-1], start=num_completed + 1
    ):
        output_name = unique_name(name)
        docs = store(stage(spark, docs, sf_dir), f"{stage_folder}/{output_name}")
        journal.write(stage_number, {"source": source_path, "result": output_name})
    return write_token_ids(spark, docs, sf_dir, token_folder)


def main() -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_folder", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("token_folder", help="a new folder for the token store")
    parser.add_argument(
        "--stage-folder",
        help="keep each stage's documents here, and go on from the last one found",
    )
    args = parser.parse_args()
    run_args = start_session("corpus-pipeline"), args.data_folder, args.token_folder
    result_df = (
        run_with_checkpoints(*run_args, args.stage_folder)
        if args.stage_folder
        else run(*run_args)
    )
    result_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()

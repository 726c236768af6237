"""Shared scratch storage that lets intermediate results survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from millrace.sources import paths


def scratch_folder(spark: SparkSession, label: str) -> str:
    """The path of a new folder below ``spark.checkpoint.dir``, filed under the application's id."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can read and write."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/millrace/{sc.applicationId}/{unique_name(label)}"


def unique_name(label: str) -> str:
    """Return a directory or catalog entry name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex}"


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to ``path`` as Snappy Parquet, overwriting any previous output, and read them back."""
    paths.require_safe_to_overwrite(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None, compression="snappy")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``rows`` in shared storage to truncate lineage and give the planner accurate size statistics."""
    return store(rows, scratch_folder(rows.sparkSession, label), partition_by)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost cache blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

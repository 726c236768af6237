"""Path and small metadata file utilities that use Spark's own Hadoop file systems and credentials."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Names expected in a job's output directory: data files, partition directories, checksums and markers.
_OUTPUT_NAME_PATTERN = re.compile(
    r"(?s)part-.+|\w+=.*|\..+\.crc|_SUCCESS|_temporary|_drafts|\.spark-staging-.+|__magic.*"
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, staging_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(staging_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        staging_path, hadoop_path
    ):
        file_system.delete(staging_path, False)
        raise FileExistsError(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created during this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def overlap(first: str, second: str) -> bool:
    """Return whether two qualified paths are equal or one contains the other."""
    first, second = (path.rstrip("/") + "/" for path in (first, second))
    return first.startswith(second) or second.startswith(first)


def require_no_overlap(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the target overlaps the source, since overwriting it would modify the input."""
    if overlap(qualify_path(spark, source), qualify_path(spark, target)):
        raise ValueError(f"The output {target} overlaps the input {source}.")


def require_no_input_files(df: DataFrame, target: str) -> None:
    """Raise if the target contains an input file of ``df``. Spark would clear it first, losing input and output."""
    target_dir = qualify_path(df.sparkSession, target)
    for uri in df.inputFiles():
        if overlap(unquote(uri).replace(":///", ":/", 1), target_dir):
            raise ValueError(f"The output {target} overlaps the input {uri}.")


def require_safe_to_overwrite(spark: SparkSession, target: str) -> None:
    """Raise if the target contains anything but previous job output, so a mistyped path cannot cause data loss."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, target)
    if not file_system.exists(hadoop_path):
        return
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if not _OUTPUT_NAME_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{target} holds {name}, which is not earlier output, so it is not replaced."
            )

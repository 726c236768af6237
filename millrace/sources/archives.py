"""Read LZ4 archives in the frame format written by the ``lz4`` CLI.

Spark's built-in ``.lz4`` codec expects Hadoop's block format and cannot read these. Archives are not splittable, so
each is streamed in chunks by a single task; processing after decompression is distributed again.
"""

import codecs
import re
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import is_blank
from millrace.operators.joins import join_summary
from millrace.operators.tasks import map_records
from millrace.sources.objects import copy_objects, list_objects, spread
from millrace.sources.stores import Location, resolve_location
from millrace.workspace import materialize

# Keep staged blocks small, because Spark reads several thousand of them per batch.
BLOCK_BYTES = 8 << 10

_HEADER = re.compile(r"[ \t\r\n]*+[^\n]+\n?")


class ArchivedLines(NamedTuple):
    """Lines of valid archives (``archive_path``, ``line``) and errors of failed ones (``archive_path``, ``error``)."""

    lines: DataFrame
    broken: DataFrame


def find_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """List all ``*.lz4`` files under ``source_dir``."""
    return (
        list_objects(spark, source_dir)
        .filter(F.col("key").endswith(".lz4"))
        .select("key", "size_bytes")
    )


def extract_archives(
    spark: SparkSession, source_dir: str, target_dir: str
) -> DataFrame:
    """Decompress each ``*.lz4`` under ``source_dir`` to a ``*.csv`` at the same relative path under ``target_dir``.

    Returns one status row per archive. The two directories may be the same. Archives are never deleted, and a failed
    extraction leaves no output.
    """
    archives_df = find_archives(spark, source_dir).withColumn(
        "target_key", F.regexp_replace("key", r"\.lz4\z", ".csv")
    )
    return copy_objects(archives_df, source_dir, target_dir, compression="lz4").select(
        F.col("key").alias("archive_path"),
        F.col("target_key").alias("csv_path"),
        F.when(F.isnull("error"), "ok").otherwise("failed").alias("status"),
        F.col("size_bytes").alias("csv_bytes"),
        F.col("sha256").alias("csv_sha256"),
        "error",
    )


def read_archived_csv(spark: SparkSession, source_dir: str) -> ArchivedLines:
    """Read the data lines of the compressed CSV files under ``source_dir``, skipping headers and blank lines.

    Corruption may only be detected at the end of an archive, so the text is staged in blocks first and all blocks
    from failed archives are then filtered out.
    """
    decompress = partial(_decompress_archives, resolve_location(spark, source_dir))
    schema = "archive_path string, text string, error string"
    blocks_df = materialize(
        map_records(spread(find_archives(spark, source_dir)), decompress, schema),
        "unpacked",
    )
    failed_df = blocks_df.filter("error IS NOT NULL").select("archive_path", "error")
    valid_df = join_summary(
        blocks_df, failed_df.select("archive_path"), ["archive_path"], "left_anti"
    )
    line = F.explode(F.split(F.replace("text", F.lit("\r\n"), F.lit("\n")), "\n"))
    return ArchivedLines(
        valid_df.select("archive_path", line.alias("line")).filter(~is_blank("line")),
        failed_df,
    )


def _decompress_archives(
    location: Location, archives: Iterator[dict]
) -> Iterator[tuple]:
    store = location.open()
    for archive in archives:
        header = None
        try:
            for text in _iter_line_blocks(
                store.read(archive["key"], "lz4", BLOCK_BYTES)
            ):
                if not header and (header := _HEADER.match(text)):
                    text = text[header.end() :]
                yield archive["key"], text, None
        except (OSError, UnicodeDecodeError) as error:
            yield archive["key"], None, str(error)


def _iter_line_blocks(chunks: Iterable[bytes]) -> Iterator[str]:
    """Decode UTF-8 chunks and yield text blocks aligned to line boundaries."""
    buffer = []
    for text in codecs.iterdecode(chunks, "utf-8"):
        lines, newline, remainder = text.rpartition("\n")
        if newline:
            yield "".join([*buffer, lines, newline])
            buffer.clear()
        buffer.append(remainder)
    yield "".join(buffer)

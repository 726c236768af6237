"""Compaction and snapshot expiration to limit file count and storage without changing table contents."""

import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import total
from millrace.operators.reports import create_report_df
from millrace.tables.commits import Segment
from millrace.tables.versioned import VersionedTable

TARGET_FILE_BYTES = 256 << 20

# Segments above this row count already have well-sized files, so streaming compaction skips them.
SMALL_SEGMENT_ROWS = 5_000_000


class MaintenanceResult(NamedTuple):
    """``storage`` reports file and byte counts before and after. ``unused`` lists directories now safe to delete."""

    storage: DataFrame
    unused: DataFrame


def _select_segments_to_compact(
    segments: Sequence[Segment], weights: Sequence[int], min_weight: int
) -> list[Segment]:
    """Return the segments in partitions whose total weight is at least ``min_weight``."""
    partition_weights = Counter()
    for segment, weight in zip(segments, weights):
        partition_weights[segment.partition] += weight
    return [
        segment
        for segment in segments
        if partition_weights[segment.partition] >= min_weight
    ]


def compact_small_segments(table: VersionedTable, min_segments: int) -> None:
    """Merge a partition's small segments once it has ``min_segments``. Below that, no data is read or committed."""
    head = table.head()
    candidates = [
        segment for segment in head.segments if segment.rows <= SMALL_SEGMENT_ROWS
    ]
    if to_compact := _select_segments_to_compact(
        candidates, [1] * len(candidates), min_segments
    ):
        table.rewrite(
            head,
            to_compact,
            table.read_segments(to_compact).hint("rebalance"),
            "compact",
            changed_records=0,
        )


def compact(table: VersionedTable, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact segments whose average file size is under half the target into fewer, larger files in one commit."""
    head = table.head()
    aggregates = F.count("*").alias("files"), F.sum("bytes").alias("bytes")
    stats_df = table.files(head.segments).groupBy("folder").agg(*aggregates)
    stats = {
        row.folder: row
        for row in stats_df.filter(
            F.expr("bytes / files") < target_file_bytes / 2
        ).collect()
    }
    candidates = [segment for segment in head.segments if segment.folder in stats]
    to_compact = _select_segments_to_compact(
        candidates, [stats[segment.folder].files for segment in candidates], 2
    )
    num_files = max(
        math.ceil(
            sum(stats[segment.folder].bytes for segment in to_compact)
            / target_file_bytes
        ),
        1,
    )
    table.rewrite(
        head,
        to_compact,
        table.read_segments(to_compact),
        "compact",
        changed_records=0,
        files=num_files,
    )


def run_maintenance(
    table: VersionedTable,
    target_file_bytes: int = TARGET_FILE_BYTES,
    keep_snapshots: int = 2,
) -> MaintenanceResult:
    """Compact the table, then expire all but the latest ``keep_snapshots`` snapshots."""

    def collect_stats(stage: str) -> tuple:
        current_files_df = table.files(table.head().segments)
        stored_files_df = table.files()
        aggregates = F.count("*"), total("bytes")
        return (
            stage,
            *current_files_df.agg(*aggregates).first(),
            *stored_files_df.agg(*aggregates).first(),
        )

    before = collect_stats("before")
    compact(table, target_file_bytes)
    table.expire_snapshots(keep_snapshots)
    schema = "moment string, current_files bigint, current_bytes bigint, stored_files bigint, stored_bytes bigint"
    return MaintenanceResult(
        create_report_df(table.spark, [before, collect_stats("after")], schema),
        table.unused_folders(),
    )

"""Time travel queries and snapshot diffs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.inspection import diff_rows
from millrace.tables.base import Table
from millrace.tables.versioned import VersionedTable


def read_versions(table: Table, snapshot_ids: Sequence[int]) -> DataFrame:
    """Union the rows of the given snapshots, tagging each with a 1-based ``version_no``."""
    version_dfs = (
        table.read(snapshot_id).select(F.lit(version_no).alias("version_no"), "*")
        for version_no, snapshot_id in enumerate(snapshot_ids, start=1)
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), version_dfs
    )


def read_all_snapshots(table: VersionedTable) -> DataFrame:
    """Union the rows of all unexpired snapshots, tagging each with its ``commit_no``."""
    commit_numbers, snapshot_ids = zip(
        *sorted(table.snapshots().select("commit_no", "snapshot_id").collect())
    )
    versions_df = read_versions(table, snapshot_ids)
    commit_no = F.element_at(F.lit(list(commit_numbers)), F.col("version_no"))
    return versions_df.withColumn("version_no", commit_no).withColumnRenamed(
        "version_no", "commit_no"
    )


def changes_between(
    table: VersionedTable, from_snapshot_id: int, to_snapshot_id: int
) -> DataFrame:
    """Return the rows added and removed between two snapshots. Files shared by both are not read."""
    return diff_rows(*table.read_differing(from_snapshot_id, to_snapshot_id))

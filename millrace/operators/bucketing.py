"""Bucketing for large tables, so repeated joins on the same key need only one up-front shuffle."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sources import paths
from millrace.workspace import scratch_folder, unique_name

# Each bucket is sorted by a single task, so scale the bucket count with the table and keep the bucket size fixed.
ROWS_PER_BUCKET = 1_000_000

# A bucket that exceeds its target row count by this factor is assumed to contain a hot key.
SKEW_FACTOR = 8


def co_bucket_tables(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, str],
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> dict[str, DataFrame]:
    """Return full copies of the tables, co-bucketed by their join ``keys`` so they join without a shuffle.

    If any table is skewed, all are returned unchanged: AQE can split a skewed shuffle partition, but not a bucket.
    """
    spark = next(iter(tables.values())).sparkSession
    max_rows = max(df.count() for df in tables.values())
    skew_limit = SKEW_FACTOR * rows_per_bucket
    num_buckets = max(
        spark.sparkContext.defaultParallelism, math.ceil(max_rows / rows_per_bucket)
    )
    if max_rows > skew_limit and any(
        _has_skewed_bucket(df, keys[name], num_buckets, skew_limit)
        for name, df in tables.items()
    ):
        return dict(tables)
    return {
        name: _write_bucketed(df, keys[name], num_buckets)
        for name, df in tables.items()
    }


def _has_skewed_bucket(
    df: DataFrame, key: str, num_buckets: int, skew_limit: int
) -> bool:
    bucket_sizes = df.groupBy(F.pmod(F.hash(key), F.lit(num_buckets))).count()
    return not bucket_sizes.filter(F.col("count") > skew_limit).isEmpty()


def _write_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Write a bucketed copy. Bucketing needs a catalog table, but the DataFrame stays bucketed after it is dropped."""
    spark = df.sparkSession
    table_name = f"spark_catalog.default.{unique_name('buckets')}"
    folder = paths.qualify_path(spark, scratch_folder(spark, "buckets"))
    writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(table_name, format="parquet", path=folder, compression="snappy")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")

"""Materialized order aggregates that are computed once, then cached or refreshed incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import total
from millrace.functions.cells import finite_or_null
from millrace.sources import paths
from millrace.tables.base import Batch
from millrace.tables.commits import PartitionSpec
from millrace.tables.merging import MergedTable
from millrace.tables.versioned import VersionedTable


def aggregate_orders_by_status(orders: DataFrame) -> DataFrame:
    """Compute order count, customer count, and total and average price by status and priority."""
    price = finite_or_null(F.col("o_totalprice"))
    keys = F.col("o_orderstatus").alias("order_status"), F.col("o_orderpriority").alias(
        "order_priority"
    )
    return orders.groupBy(*keys).agg(
        F.count("*").alias("order_count"),
        F.count_distinct("o_custkey").alias("customer_count"),
        total(price).alias("total_price"),
        F.avg(price).alias("avg_price"),
    )


def aggregate_orders_by_nation(
    orders: DataFrame, customers: DataFrame, nations: DataFrame
) -> DataFrame:
    """Compute order count, customer count and total price by nation and market segment.

    Unmatched orders are grouped under null keys. Orders are pre-aggregated by customer before the join to reduce
    shuffle size and avoid skew from a hot customer key.
    """
    customer_totals = orders.groupBy("o_custkey").agg(
        F.count("*").alias("order_count"),
        F.sum(finite_or_null(F.col("o_totalprice"))).alias("total_price"),
    )
    return (
        customer_totals.join(
            customers, F.col("o_custkey") == F.col("c_custkey"), "left"
        )
        .groupBy("c_nationkey", F.col("c_mktsegment").alias("segment"))
        .agg(
            *_sum_columns("order_count", "total_price"),
            F.count("c_custkey").alias("customer_count"),
        )
        .join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .groupBy(F.col("n_name").alias("nation_name"), "segment")
        .agg(*_sum_columns("order_count", "customer_count", "total_price"))
    )


def _sum_columns(*names: str) -> list:
    return [total(name).alias(name) for name in names]


def save_and_cache_table(df: DataFrame, table_name: str, path: str) -> DataFrame:
    """Save an aggregate as the catalog table ``table_name`` and cache it lazily.

    The cache is backed by the saved files, so reads never recompute from the source, even after executor loss.
    """
    spark = df.sparkSession
    paths.require_safe_to_overwrite(spark, path)
    df.write.saveAsTable(
        table_name,
        format="parquet",
        mode="overwrite",
        path=paths.qualify_path(spark, path),
    )
    spark.catalog.cacheTable(table_name)
    return spark.table(table_name)


class CustomerTotals:
    """A table of order totals per customer, refreshed incrementally by merging in new orders."""

    def __init__(self, table: VersionedTable, buckets: int = 16):
        self._merged = MergedTable(
            table, self._per_customer, PartitionSpec("customer_key", buckets)
        )

    def refresh(self, new_orders: DataFrame, batch_id: int) -> None:
        """Upsert the totals for new orders. ``batch_id`` must increase; replaying a batch is a no-op."""
        changes = new_orders.dropna(subset="o_custkey").select(
            F.col("o_custkey").alias("customer_key"),
            F.lit(1).alias("order_count"),
            finite_or_null(F.col("o_totalprice")).alias("total_price"),
            F.col("o_orderdate").alias("last_order_at"),
            F.lit(batch_id).alias("first_refresh"),
            F.lit(batch_id).alias("last_refresh"),
        )
        self._merged.upsert(changes, Batch("refresh", batch_id))

    def read(self) -> DataFrame:
        """Return the totals, marking each row as ``inserted``, ``updated`` or ``kept`` by the latest refresh."""
        latest_batch_id = self._merged.table.head().batches["refresh"]
        action = F.when(F.col("first_refresh") == latest_batch_id, "inserted").when(
            F.col("last_refresh") == latest_batch_id, "updated"
        )
        totals = self._merged.read().withColumn(
            "refresh_action", action.otherwise("kept")
        )
        return totals.drop("first_refresh", "last_refresh")

    @staticmethod
    def _per_customer(totals: DataFrame) -> DataFrame:
        return totals.groupBy("customer_key").agg(
            *_sum_columns("order_count", "total_price"),
            F.max("last_order_at").alias("last_order_at"),
            F.min("first_refresh").alias("first_refresh"),
            F.max("last_refresh").alias("last_refresh"),
        )

"""Deterministic random values for synthetic data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 2_000_000


def generate_record_numbers(spark: SparkSession, count: int) -> DataFrame:
    """Generate ``record_no`` from 0 to ``count - 1``, scaling the number of partitions with the row count."""
    num_partitions = max(spark.sparkContext.defaultParallelism, count // ROWS_PER_TASK)
    return spark.range(count, numPartitions=num_partitions).toDF("record_no")


@dataclass(frozen=True)
class DeterministicRandom:
    """Generator of pseudorandom values that depend only on the seed, the row's ``record_no`` and the given ``name``.

    Unlike ``rand(seed)``, the values are independent of partitioning and cluster size.
    """

    seed: int

    def bits(self, name: str) -> Column:
        """Return a random signed 64-bit integer."""
        return F.xxhash64(F.lit(f"{self.seed}/{name}"), "record_no")

    def between(self, name: str, low: int, high: int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        return F.pmod(self.bits(name), F.lit(high - low + 1)) + low

    def digits(self, name: str, count: int) -> Column:
        """Return a random zero-padded string of ``count`` digits (at most 15)."""
        return F.lpad(self.between(name, 0, 10**count - 1).cast("string"), count, "0")

    def choice(self, name: str, options: Sequence[str]) -> Column:
        """Return a random element of ``options``."""
        return F.lit(list(options))[self.between(name, 0, len(options) - 1).cast("int")]

"""Build an object store inventory, read objects as text and upload files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json_text import utf8_text
from millrace.operators.joins import join_summary
from millrace.sources import objects
from millrace.sources.stores import Location, resolve_location, require_no_overlap


def split_bucket_and_key() -> list[Column]:
    """Split ``key`` into ``bucket_name`` and ``object_key``. Files directly under the root get an empty bucket name."""
    bucket, key = (
        F.regexp_extract("key", r"(?s)\A(?:([^/]*)/)?(.*)", group) for group in (1, 2)
    )
    return [bucket.alias("bucket_name"), key.alias("object_key")]


def build_inventory(spark: SparkSession, root: str | Location) -> DataFrame:
    """List the key and size of each object under ``root``, with its bucket's object count and total size."""
    listing = (
        objects.list_objects(spark, root)
        .filter("size_bytes IS NOT NULL")
        .select(*split_bucket_and_key(), "size_bytes")
    )
    bucket_totals = listing.groupBy("bucket_name").agg(
        F.count("*").alias("bucket_objects"), F.sum("size_bytes").alias("bucket_bytes")
    )
    return join_summary(listing, bucket_totals, ["bucket_name"])


def read_texts(spark: SparkSession, root: str | Location) -> DataFrame:
    """Read each object's full, unmodified ``content``. ``status`` is ``ok``, ``not_utf8`` or ``unreadable``."""
    decoded = objects.read_objects(spark, root).withColumn("content", utf8_text("body"))
    status = (
        F.when(F.isnotnull("content"), "ok")
        .when(F.isnull("error"), "not_utf8")
        .otherwise("unreadable")
    )
    length = F.length("content").cast("bigint")
    return decoded.select(
        *split_bucket_and_key(),
        status.alias("status"),
        "content",
        length.alias("char_count"),
    )


def build_object_key(prefix: str, relative_path: Column) -> Column:
    """Join a prefix and a relative path with one slash, ignoring the prefix's leading and trailing slashes."""
    prefix = prefix.strip("/")
    return F.concat(F.lit(f"{prefix}/"), relative_path) if prefix else relative_path


def upload_tree(
    spark: SparkSession,
    source: str | Location,
    target: str | Location,
    prefix: str = "",
) -> DataFrame:
    """Recursively copy ``source`` to ``target`` under a prefix, preserving relative paths, and return per-file results.

    A failed copy is reported with its ``error`` and does not stop other copies. Reruns overwrite existing files.
    """
    require_no_overlap(
        resolve_location(spark, source), resolve_location(spark, target), prefix
    )
    files = objects.list_objects(spark, source).withColumn(
        "target_key", build_object_key(prefix, F.col("key"))
    )
    return objects.copy_objects(files, source, target).select(
        F.col("key").alias("source_path"),
        "target_key",
        F.when(F.isnull("error"), "copied").otherwise("failed").alias("status"),
        "size_bytes",
        "sha256",
        "error",
    )

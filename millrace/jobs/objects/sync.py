"""Stateless one-way sync between two object stores, based only on their current contents."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.objects.buckets import split_bucket_and_key
from millrace.operators.tasks import map_records
from millrace.sources.connections import Connection
from millrace.sources.objects import list_objects, spread
from millrace.sources.stores import Location, Store, require_no_overlap
from millrace.workspace import materialize


def sync_stores(
    spark: SparkSession, source: Connection, target: Connection
) -> DataFrame:
    """Copy objects that are missing or different in ``target`` and return a result for every object in either store.

    ``action`` is ``added``, ``replaced``, ``unchanged`` or ``target_only``, with the target object's size and SHA-256
    after the sync, or ``failed``, with an ``error``. A failure does not stop other objects. Missing buckets are
    created, every copy is read back and verified, and nothing is deleted.
    """
    origin = source.store(spark)
    destination = target.store(spark)
    require_no_overlap(origin, destination)
    source_df = list_objects(spark, origin).selectExpr(
        "key", "true AS in_source", "size_bytes AS source_bytes"
    )
    target_df = list_objects(spark, destination, missing_ok=True)
    target_df = target_df.selectExpr(
        "key", "true AS in_target", "size_bytes AS target_bytes"
    )
    joined_df = source_df.join(target_df, "key", "full").withColumn(
        "size_bytes", F.greatest("source_bytes", "target_bytes")
    )
    schema = "key string, action string, size_bytes bigint, sha256 string, error string"
    report = map_records(
        spread(joined_df), partial(_sync_objects, origin, destination), schema
    )
    return materialize(
        report.select(
            *split_bucket_and_key(), "action", "size_bytes", "sha256", "error"
        ),
        "synced",
    )


def _sync_objects(
    origin: Location, destination: Location, objects: Iterator[dict]
) -> Iterator[tuple]:
    source, target = origin.open(), destination.open()
    for object_info in objects:
        try:
            yield object_info["key"], *_sync_object(source, target, object_info), None
        except (OSError, pa.ArrowInvalid) as error:
            yield object_info["key"], "failed", None, None, str(error)


def _sync_object(
    source: Store, target: Store, object_info: dict
) -> tuple[str, int, str]:
    key = object_info["key"]
    if not object_info["in_source"]:
        return "target_only", *target.measure(key)
    source_fingerprint = source.measure(key)
    if (
        object_info["target_bytes"] == source_fingerprint[0]
        and target.measure(key) == source_fingerprint
    ):
        return "unchanged", *source_fingerprint
    target.write(key, source.read(key))
    if target.measure(key) != source_fingerprint:
        raise OSError("The copy does not match its source.")
    return "replaced" if object_info["in_target"] else "added", *source_fingerprint

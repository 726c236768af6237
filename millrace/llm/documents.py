"""Shared helpers for text operators: row keys, filtering by key, and batching text for Python UDFs."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from millrace.session import ship_package

# Approximate amount of text a Python worker processes at a time.
SLICE_BYTES = 2 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Broadcast up to this many row keys (about 100 bytes each) to avoid shuffling the texts.
MAX_BROADCAST_KEYS = 500_000


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def row_key(df: DataFrame) -> Column:
    """Build a non-null key whose text hash disambiguates duplicate or null ids. Keys sort by id, nulls last."""
    id_is_null = df["doc_id"].isNull().alias("unnamed")
    text_hash = F.xxhash64(df["text"]).alias("text_hash")
    return F.struct(id_is_null, df["doc_id"], text_hash)


def filter_by_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    how: str,
    broadcast_limit: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Filter ``df`` with a ``left_semi`` or ``left_anti`` join on the ``key`` column of a materialized table."""
    keys_df = lookup_df.select("key")
    return df.join(
        F.broadcast(keys_df) if keys_df.count() <= broadcast_limit else keys_df,
        row_key(df) == keys_df["key"],
        how,
    )


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices, ending each one as soon as its size reaches ``slice_bytes``."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = (end_offsets[start - 1] if start else 0) + slice_bytes
        stop = min(int(np.searchsorted(end_offsets, limit)) + 1, len(texts))
        yield slice(start, stop)
        start = stop
    # Workers are reused across tasks and would otherwise hold on to their peak memory allocation.
    pa.default_memory_pool().release_unused()


def configure_text_udfs(spark: SparkSession) -> None:
    """Ship the package to executors and set a small Arrow batch size, unless the session already configures one.

    Several copies of each batch are held off-heap, where executor memory is limited.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Sequence], result_type: str
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. It receives bounded slices and must return one value per text."""
    configure_text_udfs(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[rows]), arrow_type) for rows in text_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters, which would evaluate it twice.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()(text_or_empty())

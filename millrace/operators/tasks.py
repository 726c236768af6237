"""Run Python on executors for work that has no Spark built-in, such as raw file I/O and API calls."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.session import ship_package

BATCH_ROWS = 10_000
BATCH_BYTES = 2 << 20


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to the records of each partition. It must yield tuples that match ``schema``.

    Rows are transferred in Arrow batches capped by both size and row count, to bound memory use with large values.
    """
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in _batch_records(
            func(record for batch in batches for record in batch.to_pylist())
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*results)], schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def _batch_records(records: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, estimated_bytes = [], 0
    for record in records:
        batch.append(record)
        estimated_bytes += sum(
            len(value) for value in record if isinstance(value, (str, bytes))
        )
        if len(batch) == BATCH_ROWS or estimated_bytes >= BATCH_BYTES:
            yield batch
            batch, estimated_bytes = [], 0
    if batch:
        yield batch

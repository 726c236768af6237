"""Build report DataFrames from a job's step metrics."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_report_df(
    spark: SparkSession, records: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local records. Uses Arrow so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)

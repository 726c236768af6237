"""Helpers for comparing results and building small test inputs."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millrace.operators.reports import create_report_df


def run_duckdb(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def records(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def row_multiset(rows: pa.Table | DataFrame | list[tuple]) -> Counter:
    """Return the rows as a multiset, ignoring order but counting duplicates."""
    return Counter(rows if isinstance(rows, list) else records(rows))


def assert_same(actual: pa.Table | DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for actual_row, expected_row in zip(
        records(actual.sort_by(sort_keys)), records(expected.sort_by(sort_keys))
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from tuples and a DDL schema."""
    return create_report_df(spark, rows, schema)


def write_table(
    spark: SparkSession, data_dir: Path, name: str, rows: list[tuple], schema: str
) -> str:
    """Write a table to ``data_dir`` as multiple Parquet files."""
    make_df(spark, rows, schema).repartition(3).write.parquet(
        str(data_dir / f"{name}.parquet")
    )
    return str(data_dir)


def write_files(base_dir: Path, contents: Mapping[str, str | bytes]) -> str:
    """Write files under ``base_dir`` from a mapping of relative paths to contents."""
    base_dir.mkdir(parents=True, exist_ok=True)
    for relative_path, content in contents.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(base_dir)


def read_files(base_dir: Path) -> dict[str, bytes]:
    """Return the contents of every file under ``base_dir``, keyed by relative path."""
    return {
        path.relative_to(base_dir).as_posix(): path.read_bytes()
        for path in base_dir.rglob("*")
        if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session configuration for the duration of the ``with`` block."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)

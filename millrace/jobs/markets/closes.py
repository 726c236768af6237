"""Prepare index closing prices for training and estimate one index from the others by linear regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.cells import finite_or_null, to_double
from millrace.functions.structs import evaluate_once
from millrace.operators.regression import fit_least_squares
from millrace.operators.reports import create_report_df
from millrace.sources import delimited
from millrace.sources.lines import filter_data_lines, parse_csv_lines
from millrace.sources.transfer import transfer
from millrace.workspace import store

# Columns of a closing-price CSV file, in file order.
INDEX_COLUMNS = (
    "snp_close",
    "nyse_close",
    "djia_close",
    "nikkei_close",
    "hangseng_close",
    "ftse_close",
    "dax_close",
    "aord_close",
)


def transfer_closes(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Copy closing-price CSV files to another store as Parquet. Non-numeric values become null."""
    return transfer(
        spark,
        csv_path,
        "csv",
        parquet_path,
        "parquet",
        csv_types=dict.fromkeys(INDEX_COLUMNS, "double"),
    )


def inspect_csv(
    spark: SparkSession, csv_path: str, preview_rows: int = 20
) -> DataFrame:
    """Print the first rows of CSV files with no declared schema and return the inferred column names and types."""
    df, inferred_schema_df = delimited.read_inferred(spark, csv_path)
    df.show(preview_rows)
    return inferred_schema_df


def parse_closes(lines: DataFrame) -> DataFrame:
    """Parse raw CSV lines into ``file_path``, ``line_no`` and the eight closing prices for each trading day."""
    closes = evaluate_once(**{name: to_double(F.col(name)) for name in INDEX_COLUMNS})
    return parse_csv_lines(filter_data_lines(lines), INDEX_COLUMNS).select(
        "file_path", "line_no", closes
    )


def estimate_index(closes: DataFrame, target: str, coefficients_path: str) -> DataFrame:
    """Regress ``target`` on the other indexes, save the coefficients, and add ``estimate`` to rows with all features.

    Rows missing only the target also get an estimate, which imputes the missing value.
    """
    features = [name for name in INDEX_COLUMNS if name != target]
    valid_df = closes.withColumns(
        {name: finite_or_null(F.col(name)) for name in features}
    ).dropna(subset=features)
    model = fit_least_squares(
        valid_df.withColumn(target, finite_or_null(F.col(target))), target, features
    )
    coefficients = [("intercept", model.intercept), *model.weights.items()]
    store(
        create_report_df(
            closes.sparkSession, coefficients, "term string, weight double"
        ).coalesce(1),
        coefficients_path,
    )
    return valid_df.withColumns(
        {
            "estimate": model.estimate(),
            "training_rows": F.lit(model.training_rows).cast("bigint"),
        }
    )

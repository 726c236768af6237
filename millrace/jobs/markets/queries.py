"""Market queries over the ``index_lines`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.markets.closes import parse_closes, estimate_index
from millrace.sources.folders import read_table
from millrace.workspace import materialize, scratch_folder


def estimated_closes(
    spark: SparkSession, data_dir: str, target: str = "snp_close"
) -> DataFrame:
    """Return the target index's daily closing price and its estimate from the other seven indexes."""
    closes = materialize(
        parse_closes(read_table(spark, data_dir, "index_lines")), "closes"
    )
    estimates = estimate_index(closes, target, scratch_folder(spark, "coefficients"))
    return estimates.select("file_path", "line_no", target, "estimate", "training_rows")

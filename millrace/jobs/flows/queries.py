"""Run the flow jobs on the ``flow_lines`` table in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.flows import quality, traffic
from millrace.jobs.flows.generate import write_flow_csv
from millrace.jobs.flows.layout import parse_flow_lines, cast_fields
from millrace.sources.folders import read_table
from millrace.workspace import scratch_folder


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_fields(parse_flow_lines(read_table(spark, data_dir, "flow_lines")))


def generated_load(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Run a load test that generates one record per input line, writes them as CSV and reads them back."""
    line_count = read_table(spark, data_dir, "flow_lines").count()
    return write_flow_csv(
        spark, line_count, seed, scratch_folder(spark, "generated_flows")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each numeric field that are out of range or would be lost in conversion."""
    return quality.build_quality_report(
        parse_flow_lines(read_table(spark, data_dir, "flow_lines"))
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records and return the quarantined ones with their source location and rejection reason."""
    load_result = quality.load_validated(
        read_table(spark, data_dir, "flow_lines"), scratch_folder(spark, "flows")
    )
    return load_result.quarantined.select("file_path", "line_no", "reason", "line")


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic metrics per source address and hour."""
    return traffic.aggregate_hourly_traffic(_read_records(spark, data_dir))


def heavy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source addresses that account for at least 1% of flows."""
    return traffic.find_heavy_hitters(_read_records(spark, data_dir))


def host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into the connected components of the traffic graph."""
    return traffic.find_connected_hosts(_read_records(spark, data_dir))

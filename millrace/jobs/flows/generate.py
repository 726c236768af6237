"""Generate synthetic flow records for load tests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.draws import DeterministicRandom, generate_record_numbers
from millrace.jobs.flows.layout import FLOW_SCHEMA, FIELDS, UINT64, Field
from millrace.sources import paths

START_DATE = "2021-01-01"
SECONDS_IN_YEAR = 365 * 24 * 3600

# String fields that have the same placeholder value in every record.
PLACEHOLDER_VALUES = {
    "data_string1": "client.example",
    "data_string2": "service.example",
    "data_string3": "loadtest",
    "data_string4": "edge.example",
}


def generate_flows(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate ``count`` records of independent, uniform random values. A seed yields the same rows on any cluster."""
    rng = DeterministicRandom(seed)
    string_columns = {
        name: F.lit(placeholder) for name, placeholder in PLACEHOLDER_VALUES.items()
    } | {
        "timestamp": _random_timestamp(rng),
        "id_string": F.concat(rng.digits("id_high", 9), rng.digits("id_low", 9)),
        "ip_string1": _random_ip_address(rng, "source"),
        "ip_string2": _random_ip_address(rng, "destination"),
    }
    columns = (
        (
            _random_number(rng, field) if field.limit else string_columns[field.name]
        ).alias(field.name)
        for field in FIELDS
    )
    return generate_record_numbers(spark, count).select(*columns)


def write_flow_csv(
    spark: SparkSession, count: int, seed: int, csv_path: str
) -> DataFrame:
    """Overwrite ``csv_path`` with generated records, using the full 27-column header, and read them back."""
    paths.require_safe_to_overwrite(spark, csv_path)
    generate_flows(spark, count, seed).write.csv(
        csv_path, mode="overwrite", header=True
    )
    return spark.read.csv(csv_path, schema=FLOW_SCHEMA, header=True, mode="FAILFAST")


def _random_timestamp(rng: DeterministicRandom) -> Column:
    offset = F.expr("INTERVAL 1 SECOND") * rng.between(
        "timestamp", 0, SECONDS_IN_YEAR - 1
    )
    return F.regexp_replace(
        (F.lit(START_DATE).cast("timestamp_ntz") + offset).cast("string"), "[- :]", ""
    )


def _random_ip_address(rng: DeterministicRandom, name: str) -> Column:
    return F.concat_ws(
        ".",
        *(rng.between(f"{name}_{octet}", 0, 255).cast("string") for octet in range(4)),
    )


def _random_number(rng: DeterministicRandom, field: Field) -> Column:
    if field.limit == UINT64:
        return (rng.bits(field.name) + F.expr(f"{2**63}BD")).cast(field.data_type)
    return rng.between(field.name, 0, field.limit).cast(field.data_type)

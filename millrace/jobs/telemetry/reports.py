"""Reports computed from raw telemetry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import hour_start, seconds_between
from millrace.jobs.telemetry.readings import MEASURES, TEXT_COLUMNS, valid_readings

SECONDS_PER_HOUR = 3600
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def machine_days(raw_df: DataFrame) -> DataFrame:
    """Deduplicate raw rows, then compute reading counts, hours reported and sensor statistics per machine and day."""
    hour_bitmask = F.bit_or(F.expr("shiftleft(1, hour(reading_at))"))
    return (
        valid_readings(raw_df.select(*TEXT_COLUMNS).distinct())
        .groupBy("machineid", F.col("reading_at").cast("date").alias("reading_date"))
        .agg(
            F.count("*").alias("readings"),
            F.bit_count(hour_bitmask).alias("hours_reported"),
            *(F.avg(name).alias(f"avg_{name}") for name in MEASURES),
            F.max("vibration").alias("max_vibration"),
        )
    )


def reporting_gaps(raw_df: DataFrame) -> DataFrame:
    """Find gaps of more than an hour between a machine's consecutive readings.

    Such a gap cannot fall within one clock hour, so only each hour's first and last readings are needed. This limits
    each machine's window partition to 8,784 rows per year, regardless of reporting frequency.
    """
    hourly_bounds = (
        valid_readings(raw_df)
        .groupBy("machineid", hour_start(F.col("reading_at")))
        .agg(F.min("reading_at").alias("gap_end"), F.max("reading_at").alias("last_at"))
    )
    gaps = hourly_bounds.withColumn(
        "gap_start",
        F.lag("last_at").over(Window.partitionBy("machineid").orderBy("gap_end")),
    )
    duration = seconds_between(F.col("gap_start"), F.col("gap_end")).alias(
        "gap_seconds"
    )
    return gaps.select("machineid", "gap_start", "gap_end", duration).filter(
        F.col("gap_seconds") > SECONDS_PER_HOUR
    )


def measure_quantiles(raw_df: DataFrame) -> DataFrame:
    """Compute approximate quantiles per machine and measure, using sketches merged across tasks."""
    probabilities = list(QUANTILES.values())
    estimates = (
        F.percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(name)
        for name in MEASURES
    )
    per_machine = (
        valid_readings(raw_df)
        .groupBy("machineid")
        .agg(F.count("*").alias("readings"), *estimates)
    )
    quantile_columns = (
        F.col("levels")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    per_measure = per_machine.unpivot(
        ["machineid", "readings"], list(MEASURES), "measure", "levels"
    )
    return per_measure.select("machineid", "measure", "readings", *quantile_columns)

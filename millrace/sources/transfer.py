"""Copy datasets between storage systems and file formats."""

from pyspark.sql import DataFrame, SparkSession

from millrace.sources import delimited, paths


def transfer(
    spark: SparkSession,
    source: str,
    source_format: str,
    target: str,
    target_format: str,
    csv_types: dict[str, str] | None = None,
) -> DataFrame:
    """Copy ``source`` to ``target``, overwriting previous output, and return the target as a DataFrame.

    ``csv_types`` maps a CSV source's column names, in order, to their types. If omitted, the schema is inferred,
    which requires an extra pass over the data.
    """
    paths.require_no_overlap(spark, source, target)
    paths.require_safe_to_overwrite(spark, target)
    if source_format != "csv":
        df = spark.read.format(source_format).load(source)
    elif csv_types:
        df = delimited.cast_columns(
            delimited.read_raw_csv(spark, source, list(csv_types)), csv_types
        )
    else:
        df, _ = delimited.read_inferred(spark, source)

    if target_format == "csv":
        delimited.export_csv(df, target, mode="overwrite")
        return delimited.read_export(spark, target, df.schema)
    df.write.format(target_format).mode("overwrite").save(target)
    return spark.read.format(target_format).load(target).to(df.schema)

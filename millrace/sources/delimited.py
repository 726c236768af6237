"""CSV utilities: positional reads, schema inference and round-trip exports."""

from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millrace.functions.cells import to_double, to_integer
from millrace.functions.text import quote_identifier
from millrace.sources.folders import file_stream_reader
from millrace.workspace import materialize

DIALECT = {
    # Fields may be enclosed in double quotes, and embedded quotes are escaped by doubling.
    "quote": '"',
    "escape": '"',
    # If unset, the parser defaults this to NUL and strips NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    # A line with more fields than this fails the whole read, so allow for accidentally concatenated lines.
    "maxColumns": "1000000",
}

_SINGLE_LINE_OPTIONS = DIALECT | {"header": "true", "recursiveFileLookup": "true"}
_EXPORT_OPTIONS = DIALECT | {
    "header": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_ONLY_CONTROL_CHARACTERS = r"\A[ \t]*+[\x00-\x20]++\z"

# Candidate types for schema inference, narrowest first.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def string_schema(columns: Sequence[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in columns])


def read_raw_csv(
    spark: SparkSession, path: str, columns: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Read the CSV files at or under ``path`` as strings, mapping fields to ``columns`` by position.

    Each file's header and blank lines are skipped. Empty and missing fields are null, and extra fields are dropped.
    Records are single-line, so large files are splittable. ``extra_cols`` may reference the file's ``_metadata``.
    """
    return _load_raw_csv(
        lambda schema: spark.read.schema(schema), path, columns, extra_cols
    )


def stream_raw_csv(
    spark: SparkSession, source_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Stream the CSV files that land in ``source_dir``, parsing them like ``read_raw_csv``."""
    return _load_raw_csv(
        lambda schema: file_stream_reader(spark, schema), source_dir, columns, ()
    )


def _load_raw_csv(
    reader_factory: Callable,
    path: str,
    columns: Sequence[str],
    extra_cols: Sequence[Column],
) -> DataFrame:
    """Load CSV files, using a text scan to recover control-character-only lines that Spark skips as blank.

    These lines contain no comma, so the whole line becomes the first field. They are never treated as a header.
    """
    parsed_df = (
        reader_factory(string_schema(columns))
        .options(**_SINGLE_LINE_OPTIONS)
        .csv(path)
        .select("*", *extra_cols)
    )
    lines_df = reader_factory(string_schema(["line"])).text(
        path, recursiveFileLookup=True
    )
    line = F.col("line")
    recovered_df = lines_df.filter(
        (line < "!") & line.rlike(_ONLY_CONTROL_CHARACTERS)
    ).select(line.alias(columns[0]), *extra_cols)
    return parsed_df.unionByName(recovered_df, allowMissingColumns=True)


def read_header_names(spark: SparkSession, path: str) -> dict[str, str]:
    """Map Spark column names to raw header fields, using the first file in path order that has a header.

    They differ when Spark renames duplicate headers, such as ``a,A``. An empty field falls back to the column name.
    """
    for file_path in sorted(
        {unquote(uri) for uri in read_raw_csv(spark, path, ["first"]).inputFiles()}
    ):
        escaped_path = "".join(
            f"\\{char}" if char in "\\[]{}*?" else char for char in file_path
        )
        if (
            columns := spark.read.options(**_SINGLE_LINE_OPTIONS)
            .csv(escaped_path)
            .columns
        ):
            raw_header = (
                spark.read.schema(string_schema(columns))
                .options(**DIALECT)
                .csv(escaped_path)
                .first()
            )
            return {name: field or name for name, field in zip(columns, raw_header)}
    return {}


def profile_columns(df: DataFrame, labels: Iterable[str] | None = None) -> DataFrame:
    """Return one row per string column with its narrowest compatible type, row counts and min/max values.

    Columns are reported under ``labels``, which default to the column names.
    """
    labelled_cols = enumerate(
        zip(df.columns, labels or df.columns, strict=True), start=1
    )
    profiles = [
        _profile_column(column_no, F.col(quote_identifier(name)), label)
        for column_no, (name, label) in labelled_cols
    ]
    return df.agg(F.array(*profiles).alias("columns")).select(F.inline("columns"))


def _profile_column(column_no: int, column: Column, label: str) -> Column:
    numeric_value = to_double(column)
    type_index = (
        F.when(to_integer(column, "int").isNotNull(), 0)
        .when(to_integer(column, "bigint").isNotNull(), 1)
        .when(numeric_value.isNotNull(), 2)
        .when(column.isNotNull(), 3)
    )
    inferred_type = F.coalesce(
        F.get(F.lit(list(INFERRED_TYPES)), F.max(type_index)), F.lit("string")
    )
    return F.struct(
        F.lit(column_no).alias("column_no"),
        F.lit(label).alias("column_name"),
        inferred_type.alias("inferred_type"),
        F.count("*").alias("row_count"),
        F.count(column).alias("non_null_count"),
        F.when(inferred_type != "string", F.min(numeric_value)).alias("min_value"),
        F.when(inferred_type != "string", F.max(numeric_value)).alias("max_value"),
    )


def cast_columns(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    """Cast string columns to the given types. Values that cannot be cast become null."""

    def safe_cast(column: Column, data_type: str) -> Column:
        if data_type in ("int", "bigint"):
            return to_integer(column, data_type)
        return (
            to_double(column) if data_type == "double" else column.try_cast(data_type)
        )

    return df.withColumns(
        {
            name: safe_cast(F.col(quote_identifier(name)), data_type)
            for name, data_type in column_types.items()
        }
    )


def read_inferred(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read CSV files with schema inference and return the typed rows and their column profile.

    Types are inferred from every value in every file, in the same single pass that computes the profile.
    """
    header = read_header_names(spark, path)
    if not header:
        placeholder_df = read_raw_csv(spark, path, ["first"])
        return placeholder_df.select(), profile_columns(placeholder_df).limit(0)
    columns = list(header)
    raw_df = read_raw_csv(spark, path, columns)
    profile_df = materialize(profile_columns(raw_df, header.values()), "csv_columns")
    column_types = {
        columns[row.column_no - 1]: row.inferred_type for row in profile_df.collect()
    }
    return cast_columns(raw_df, column_types), profile_df


def export_csv(df: DataFrame, output_dir: str, mode: str = "append") -> None:
    """Write ``df`` as CSV files with headers, preserving quotes, line breaks and leading/trailing whitespace."""
    df.write.options(**_EXPORT_OPTIONS, quoteAll=True).mode(mode).csv(output_dir)


def read_export(
    spark: SparkSession, export_dir: str, schema: StructType | str
) -> DataFrame:
    """Read files written by ``export_csv``. Empty strings are read as null."""
    return (
        spark.read.options(**_EXPORT_OPTIONS, multiLine=True, mode="FAILFAST")
        .schema(schema)
        .csv(export_dir)
    )

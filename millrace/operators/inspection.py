"""Table inspection: column profiling, head and tail previews, row count reconciliation and diffs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from millrace.functions.text import quote_identifier
from millrace.operators.reports import create_report_df


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, row, non-null and empty-string counts and max length, in one scan."""
    column_stats = [
        _profile_column(position, field)
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def _profile_column(position: int, field: StructField) -> Column:
    value = F.col(quote_identifier(field.name))
    text = (
        value if isinstance(field.dataType, StringType) else F.lit(None).cast("string")
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(position).alias("column_no"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        F.count("*").alias("row_count"),
        F.count(value).alias("non_null_count"),
        F.count_if(text == "").alias("empty_count"),
        F.max(F.length(text)).alias("max_length"),
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[str], n: int, descending: bool = False
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a 1-based ``row_no``. Nulls sort lowest.

    Each task keeps only ``n`` rows, which avoids a full sort.
    """
    columns = [*order_by, *(name for name in df.columns if name not in order_by)]
    top_df = df.orderBy(*order_by, ascending=not descending).limit(n)
    array_df = top_df.agg(
        F.sort_array(F.collect_list(F.struct(*columns)), asc=not descending).alias(
            "rows"
        )
    )
    ranked_df = array_df.select(F.posexplode("rows").alias("place", "row")).selectExpr(
        "place + 1 AS row_no", "row.*"
    )
    return ranked_df.select("row_no", *df.columns)


def head_and_tail(
    df: DataFrame, order_by: Sequence[str], head_rows: int, tail_rows: int
) -> DataFrame:
    """Return the first and last rows by ``order_by``, each with its ``side`` and its ``row_no`` in the full table."""
    row_number = F.col("row_no").cast("bigint")
    head_df = top_n_rows(df, order_by, head_rows).withColumns(
        {"side": F.lit("head"), "row_no": row_number}
    )
    tail_df = top_n_rows(df, order_by, tail_rows, descending=True)
    tail_df = tail_df.withColumns(
        {"side": F.lit("tail"), "row_no": df.count() + 1 - row_number}
    )
    return head_df.unionByName(tail_df).select("side", "row_no", *df.columns)


def reconcile_counts(access_paths: Mapping[str, DataFrame]) -> DataFrame:
    """Eagerly count the rows for each access path and flag whether each count matches the first."""
    counts = {name: df.count() for name, df in access_paths.items()}
    expected = next(iter(counts.values()))
    spark = next(iter(access_paths.values())).sparkSession
    results = [(name, count, count == expected) for name, count in counts.items()]
    return create_report_df(
        spark, results, "access_path string, num_records bigint, matches boolean"
    )


def diff_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the rows ``added`` and ``removed`` between two versions of a keyless table, with counts in ``copies``.

    A column missing from one version is treated as null in that version.
    """
    signed_df = after_df.withColumn("_sign", F.lit(1)).unionByName(
        before_df.withColumn("_sign", F.lit(-1)), allowMissingColumns=True
    )
    columns = [quote_identifier(name) for name in signed_df.columns if name != "_sign"]
    changed_df = (
        signed_df.groupBy(*columns)
        .agg(F.sum("_sign").alias("_net"))
        .filter("_net != 0")
    )
    change_kind = F.when(F.col("_net") > 0, "added").otherwise("removed")
    return changed_df.select(
        *columns, change_kind.alias("change_kind"), F.abs("_net").alias("copies")
    )

"""Validate and run LLM-generated SQL against an allowlist of tables."""

import json
import re
from collections.abc import Mapping

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from millrace.functions.prompts import escape_template
from millrace.functions.sql_text import COMMENT_OR_QUOTED_PATTERN
from millrace.functions.text import quote_identifier

# Spark evaluates these during parsing or analysis, so reject them up front, even inside quotes.
_FORBIDDEN_PATTERNS = {
    "reads a setting or an environment variable": r"\$\{",
    "calls into the JVM": r"(?:reflect|java_method)`?\s*(?:\(|--|/\*)",
    "builds a name at run time": r"identifier\s*(?:\(|--|/\*)",
}

# Logical plan leaf nodes that do not scan a data source.
_ALLOWED_LEAF_NODES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "CTERelationRef",
}


class QueryValidationError(ValueError):
    """Raised before execution when the SQL is not a single valid, read-only query on the allowed tables."""


class SqlValidator:
    """Validates SQL against a table allowlist and returns a DataFrame for queries that pass.

    Validation relies on Spark's analyser. The statement is dry-run in a separate session with each allowed table
    stubbed by a row of nulls, so any data source left in the plan must be outside the allowlist.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]):
        self.spark = spark
        self.tables = dict(tables)
        self._rehearsal = spark.newSession()
        self._rehearsal.conf.set("spark.sql.runSQLOnFiles", "false")
        self._rehearsal.conf.set(
            "spark.sql.caseSensitive", spark.conf.get("spark.sql.caseSensitive")
        )

    def describe(self) -> str:
        """Format the schemas of the allowed tables for an LLM prompt, one table per line."""
        return "\n".join(
            f"{name}({', '.join(f'{column} {data_type}' for column, data_type in df.dtypes)})"
            for name, df in self.tables.items()
        )

    def check(self, sql: str) -> None:
        """Raise ``QueryValidationError`` unless ``sql`` is a single query that reads only the allowed tables."""
        for reason, pattern in _FORBIDDEN_PATTERNS.items():
            if re.search(pattern, sql, re.IGNORECASE):
                raise QueryValidationError(f"The query {reason}.")
        try:
            dry_run_df = self._rehearsal.sql(
                _wrap_with_ctes(
                    sql, {name: _null_row_sql(df) for name, df in self.tables.items()}
                )
            )
        except PySparkException as error:
            raise QueryValidationError(
                f"This is not one query on the allowed tables: {summarize_error(error)}"
            ) from error
        for node_type, is_leaf in _plan_nodes(dry_run_df):
            if node_type == "ScriptTransformation":
                raise QueryValidationError("The query runs a script.")
            if node_type == "View" or (
                is_leaf and node_type not in _ALLOWED_LEAF_NODES
            ):
                raise QueryValidationError(
                    f"The query reads something other than {', '.join(self.tables)}."
                )

    def query(self, sql: str) -> DataFrame:
        """Validate ``sql`` and return its full result."""
        self.check(sql)
        placeholders = {
            name: f"table_{index}" for index, name in enumerate(self.tables)
        }
        statement = _wrap_with_ctes(
            escape_template(sql),
            {name: f"SELECT * FROM {{{key}}}" for name, key in placeholders.items()},
        )
        return self.spark.sql(
            statement, **{key: self.tables[name] for name, key in placeholders.items()}
        )


def _wrap_with_ctes(sql: str, ctes: Mapping[str, str]) -> str:
    """Wrap the statement in parentheses after a WITH clause, where Spark's grammar only accepts a query."""
    masked_sql = re.sub(
        f"(?s){COMMENT_OR_QUOTED_PATTERN}",
        lambda match: (" " if match[0][0] in "-/" else "x") * len(match[0]),
        sql,
    )
    trimmed_sql = sql[: len(masked_sql.rstrip("; \t\r\n"))]
    clauses = ", ".join(
        f"{quote_identifier(name)} AS ({definition})"
        for name, definition in ctes.items()
    )
    return f"WITH {clauses} (\n{trimmed_sql}\n)"


def _null_row_sql(df: DataFrame) -> str:
    return "SELECT " + ", ".join(
        f"CAST(NULL AS {data_type}) AS {quote_identifier(name)}"
        for name, data_type in df.dtypes
    )


def _plan_nodes(df: DataFrame) -> list[tuple[str, bool]]:
    """Return ``(node_type, is_leaf)`` for each operator in the analysed plan, including subqueries."""
    json_objects = []
    json.loads(
        df._jdf.queryExecution().analyzed().toJSON(), object_hook=json_objects.append
    )
    operators = (
        node
        for node in json_objects
        if "num-children" in node and ".catalyst.expressions." not in node["class"]
    )
    return [
        (node["class"].rpartition(".")[2], not node["num-children"])
        for node in operators
    ]


def summarize_error(error: Exception) -> str:
    """Return the first line of an error message, omitting any query plan or stack trace."""
    return str(error).strip().partition("\n")[0]

"""Rule-based text-to-SQL for questions that match a known pattern.

A question asks for a measure, overall or by dimension, or for the top or bottom groups by that measure, and may end
with a time period. The entire question must match a pattern; partial matches produce no SQL.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ORDER_COUNT_SQL = "count(*) AS number_of_orders"
_REVENUE_SQL = (
    "CAST(sum(l_extendedprice * (1 - l_discount)) AS DECIMAL(30, 2)) AS revenue"
)

# Regex patterns for each part of a question, mapped to SQL fragments.
_MEASURES = {
    "how many orders(?: came in| were placed)?|number of orders": _ORDER_COUNT_SQL,
    "how many customers (?:ordered|placed orders)": "count(DISTINCT o_custkey) AS number_of_customers",
    "(?:total )?revenue": _REVENUE_SQL,
    "average order value": "CAST(avg(o_totalprice) AS DECIMAL(30, 2)) AS average_order_value",
    "what share of order lines (?:came back|were returned)": (
        "round(100 * avg(CASE WHEN l_returnflag = 'R' THEN 1 ELSE 0 END), 2) AS percent_returned"
    ),
}
_RANKINGS = {
    "spent (?:the )?(?:most|least)": "CAST(sum(o_totalprice) AS DECIMAL(30, 2)) AS total_spent",
    "brought (?:the )?(?:most|least) revenue": _REVENUE_SQL,
    "placed (?:the )?(?:most|fewest) orders": _ORDER_COUNT_SQL,
}
_DIMENSIONS = {
    "regions?": "r_name AS region",
    "nations?|country|countries": "n_name AS nation",
    "(?:market )?segments?": "c_mktsegment AS market_segment",
    "customers?": "c_custkey AS customer_key, c_name AS customer",
    "years?": "year(o_orderdate) AS order_year",
}
_NUMBER_WORDS = (
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
)

# Join clauses, keyed by the column prefixes that require them.
_JOINS = {
    "l_": "JOIN lineitem ON l_orderkey = o_orderkey",
    "[cnr]_": "JOIN customer ON c_custkey = o_custkey",
    "[nr]_": "JOIN nation ON n_nationkey = c_nationkey",
    "r_": "JOIN region ON r_regionkey = n_regionkey",
}

_YEAR_PATTERN = "((?:19|20)[0-9]{2})"
_PERIOD_PATTERN = rf"(?:,? (?:between|from) {_YEAR_PATTERN} (?:and|to)|,? (before|after|since)|,? (?:in|during|for)|,) {_YEAR_PATTERN}\z"
_MEASURE_QUESTION_PATTERN = rf"\A(?:what (?:is|was) the )?({'|'.join(_MEASURES)})(?: (?:per|by) ({'|'.join(_DIMENSIONS)}))?\z"
_RANKING_QUESTION_PATTERN = (
    rf"\A(?:which|(?:name |list |who are )?the) (?:([0-9]{{1,9}}|{'|'.join(_NUMBER_WORDS)}) )?"
    rf"({'|'.join(_DIMENSIONS)}) (?:who |that )?({'|'.join(_RANKINGS)})\z"
)


def with_sql_statement(questions: DataFrame) -> DataFrame:
    """Add the SQL ``statement`` that answers each ``question``, or null if no pattern matches the entire question."""
    normalised = F.btrim(
        F.regexp_replace(F.lower("question"), r"\s+", " "), F.lit(" .?!")
    )
    base_question = F.regexp_replace("plain", _PERIOD_PATTERN, "")
    measure, measure_dimension = (
        F.regexp_extract("core", _MEASURE_QUESTION_PATTERN, group) for group in (1, 2)
    )
    limit_text, ranking_dimension, ranking = (
        F.regexp_extract("core", _RANKING_QUESTION_PATTERN, group)
        for group in (1, 2, 3)
    )
    limit_from_word = F.nullif(
        F.array_position(F.lit(list(_NUMBER_WORDS)), limit_text), F.lit(0)
    )
    fragments = {
        "measure": F.coalesce(
            _lookup_sql_fragment(measure, _MEASURES),
            _lookup_sql_fragment(ranking, _RANKINGS),
        ),
        "grouping": F.coalesce(
            _lookup_sql_fragment(measure_dimension, _DIMENSIONS),
            _lookup_sql_fragment(ranking_dimension, _DIMENSIONS),
        ),
        "direction": F.when(ranking.rlike("least|fewest"), "ASC NULLS LAST").otherwise(
            "DESC"
        ),
        # A singular dimension ("which region") implies LIMIT 1; a plural ("which regions") returns the full ranking.
        "wanted": F.coalesce(
            limit_text.try_cast("int"),
            limit_from_word,
            F.when(ranking_dimension.rlike("[^s]$"), 1),
        ),
    }
    select_list = F.concat_ws(", ", "grouping", "measure")
    group_and_order_by = F.format_string(
        "GROUP BY ALL ORDER BY %s %s, 1",
        F.substring_index("measure", " ", -1),
        "direction",
    )
    clauses = [
        F.concat(F.lit("SELECT "), select_list, F.lit("\nFROM orders")),
        *(
            F.when(select_list.rlike(rf"\b{prefix}"), join)
            for prefix, join in _JOINS.items()
        ),
        _build_where_clause(),
        F.when(F.isnotnull("grouping"), group_and_order_by),
        F.concat(F.lit("LIMIT "), "wanted"),
    ]
    parsed = (
        questions.withColumn("plain", normalised)
        .withColumn("core", base_question)
        .withColumns(fragments)
    )
    statement = F.when(F.isnotnull("measure"), F.concat_ws("\n", *clauses))
    return parsed.select(*questions.columns, statement.alias("statement"))


def format_as_sentences(result: Column) -> Column:
    """Format a JSON Lines query result as one sentence per row."""

    def format_entry(entry: Column) -> Column:
        return F.concat(
            F.translate(entry["key"], "_", " "),
            F.lit(" is "),
            F.coalesce(entry["value"], F.lit("unknown")),
        )

    def format_line(line: Column) -> Column:
        # Quote numbers to preserve their exact digits; otherwise they are parsed as doubles.
        quoted_json = F.regexp_replace(line, r'(?<=[^\\]":)(-?[0-9][0-9.E+-]*)', '"$1"')
        phrases = F.transform(
            F.map_entries(F.from_json(quoted_json, "map<string, string>")), format_entry
        )
        return F.format_string("The %s.", F.array_join(phrases, " and the "))

    sentences = F.array_join(F.transform(F.split(result, "\n"), format_line), "\n")
    return F.when(result == "", "No rows match the question.").otherwise(sentences)


def _lookup_sql_fragment(phrase: Column, fragments: Mapping[str, str]) -> Column:
    return F.coalesce(
        *(
            F.when(phrase.rlike(rf"\A(?:{pattern})\z"), sql)
            for pattern, sql in fragments.items()
        )
    )


def _build_where_clause() -> Column:
    range_start, operator, year_text = (
        F.regexp_extract("plain", _PERIOD_PATTERN, group) for group in (1, 2, 3)
    )
    year = year_text.try_cast("int")
    start_year = F.when(operator == "after", year + 1).when(
        operator != "before", F.coalesce(range_start.try_cast("int"), year)
    )
    end_year = F.when(operator == "before", year).when(operator == "", year + 1)
    predicates = (
        F.concat(
            F.lit(f"o_orderdate {comparison} TIMESTAMP_NTZ '"),
            bound,
            F.lit("-01-01 00:00:00'"),
        )
        for comparison, bound in ((">=", start_year), ("<", end_year))
    )
    return F.when(
        year.isNotNull(), F.concat(F.lit("WHERE "), F.concat_ws(" AND ", *predicates))
    )

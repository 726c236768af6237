"""DuckDB SQL that computes the expected results of the corpus queries, where they can be expressed in SQL."""


def _words_sql(text_expr: str) -> str:
    lowercased = f"translate(coalesce({text_expr}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return rf"regexp_extract_all({lowercased}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


BENCHMARK_CONTAMINATION = f"""
    WITH texts AS MATERIALIZED (SELECT doc_id, {_words_sql("text")} AS words FROM documents),
    windows AS MATERIALIZED (
        SELECT item_id, width, array_to_string(words[place : place + width - 1], ' ') AS phrase
        FROM (
            SELECT *, least(len(words), 13) AS width, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS place
            FROM (SELECT item_id, {_words_sql("text")} AS words FROM benchmark) WHERE len(words) > 0
        )
    ),
    passages AS (
        SELECT doc_id, width, unnest(places) AS place,
               unnest([array_to_string(words[start : start + width - 1], ' ') FOR start IN places]) AS phrase
        FROM (SELECT *, range(1, len(words) - width + 2) AS places FROM texts, (SELECT DISTINCT width FROM windows))
    ),
    hits AS (
        SELECT doc_id, list_unique(flatten(list(range(place, place + width))))::bigint AS hit_words,
               list_sort(list_distinct(list(item_id::varchar))) AS items
        FROM passages JOIN windows USING (width, phrase) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
           sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)
"""

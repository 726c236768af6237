"""DuckDB SQL for the expected results of the document queries."""

from millrace.jobs.expected_sql import WHITESPACE, filled, trim_or_null

_INVOICE_LINES = """(
    SELECT object_key, modified_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split(try(decode(body)), chr(10)) AS lines FROM stored_objects)
    WHERE bucket_name = 'invoices'
)"""


def _parse_price(expr: str) -> str:
    without_commas = f"replace({expr}, ',', '')"
    return rf"CASE WHEN regexp_full_match({without_commas}, '[0-9]{{1,12}}(\.[0-9]{{1,2}})?') THEN {without_commas}::decimal(14, 2) END"


def _filter_valid_embeddings(table: str) -> str:
    return f"""(
        SELECT *, embedding::double[] AS vector FROM {table}
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
          AND list_bool_or([x <> 0 FOR x IN embedding])
    )"""


INVOICE_ITEMS = f"""
    SELECT object_key, (row_number() OVER (PARTITION BY object_key ORDER BY line_no))::int AS item_no, cells[1] AS item,
           cells[2] AS description, cells[3]::int AS quantity, cells[4] AS unit, {_parse_price("cells[5]")} AS unit_price,
           cells[6] AS rebate, {_parse_price("cells[7]")} AS line_total
    FROM (SELECT *, [{trim_or_null("cell")} FOR cell IN string_split(line, '|')] AS cells FROM {_INVOICE_LINES})
    WHERE len(cells) = 7 AND regexp_full_match(cells[3], '[0-9]{{1,9}}')
"""

SHIPPING_ANSWERS = f"""
    WITH facts AS (
        SELECT *, lower(ltrim(split_part(line, ':', 1), {WHITESPACE} || chr(65279))) AS label,
               {trim_or_null("line[position(':' IN line) + 1:]")} AS stated
        FROM {_INVOICE_LINES}
        WHERE contains(line, ':')
    ),
    sources AS (
        SELECT stated AS invoice_number, last(object_key ORDER BY modified_at, object_key) AS source_key
        FROM facts WHERE label = 'invoice number' GROUP BY stated
    ),
    methods AS (
        SELECT object_key AS source_key, first(stated ORDER BY line_no) AS answer
        FROM facts WHERE label = 'shipping method' GROUP BY object_key
    )
    SELECT question_id, invoice_number, source_key, answer
    FROM (SELECT *, nullif(regexp_extract(question, '[0-9]{{5,}}'), '') AS invoice_number FROM questions)
    LEFT JOIN sources USING (invoice_number)
    LEFT JOIN methods USING (source_key)
    WHERE subject = 'invoices'
"""

ASKED_INVOICE_ITEMS = f"""
    SELECT question_id, invoice_number, source_key, items.* EXCLUDE (object_key)
    FROM ({SHIPPING_ANSWERS}) JOIN ({INVOICE_ITEMS}) items ON object_key = source_key
"""

ALL_SIMILARITIES = f"""
    WITH asked AS MATERIALIZED {_filter_valid_embeddings("questions")}, held AS MATERIALIZED {_filter_valid_embeddings("stored_objects")}
    SELECT question_id,
           (row_number() OVER (PARTITION BY question_id ORDER BY similarity DESC, bucket_name, object_key))::int
               AS rank_no,
           bucket_name, object_key, similarity
    FROM (
        SELECT question_id, bucket_name, object_key, list_cosine_similarity(asked.vector, held.vector) AS similarity
        FROM asked JOIN held ON len(asked.vector) = len(held.vector)
    )
"""

NEAREST_OBJECTS = f"SELECT * FROM ({ALL_SIMILARITIES}) WHERE rank_no <= 5"

OPEN_QUESTION_CONTEXTS = f"""
    WITH sources AS (
        SELECT question_id, rank_no, bucket_name || '/' || object_key AS source, try(decode(body)) AS content
        FROM ({ALL_SIMILARITIES}) JOIN stored_objects USING (bucket_name, object_key) JOIN questions USING (question_id)
        WHERE content IS NOT NULL AND {filled("question")}
        QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY rank_no) <= 5
    )
    SELECT question_id,
           CASE WHEN NOT {filled("question")} THEN 'blank'
                WHEN count(source) = 0 THEN 'no_context' ELSE 'ok' END AS status,
           string_agg(source, chr(10) ORDER BY rank_no) AS sources,
           string_agg(content, chr(10) || chr(10) ORDER BY rank_no) AS context_text
    FROM questions LEFT JOIN sources USING (question_id)
    GROUP BY question_id, question
"""


def _extract_field(label: str) -> str:
    value_sql = trim_or_null(f"line[{len(label) + 2}:]")
    return f"first({value_sql} ORDER BY line_no) FILTER (starts_with(lower(line), '{label}:'))"


INVOICE_REGISTER = f"""
    WITH documents AS (
        SELECT object_key, modified_at, {_extract_field("invoice number")} AS invoice_number, {_extract_field("supplier")} AS supplier,
               {_extract_field("bill to")} AS bill_to, {_extract_field("shipping method")} AS shipping_method,
               {_extract_field("date")} AS written_date, {_extract_field("total")} AS written_total,
               sum({_parse_price(trim_or_null("cells[7]"))}) FILTER (len(cells) = 7) AS summed
        FROM (SELECT *, string_split(line, '|') AS cells FROM {_INVOICE_LINES})
        GROUP BY object_key, modified_at
    )
    SELECT invoice_number, object_key AS source_key, count(*) OVER (PARTITION BY invoice_number) AS document_count,
           supplier, bill_to, shipping_method,
           CASE WHEN written_date SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' THEN try(written_date::date) END
               AS invoice_date,
           {_parse_price("written_total")} AS stated_total, coalesce(summed, 0)::decimal(24, 2) AS items_total,
           coalesce(stated_total = items_total, false) AS totals_agree
    FROM documents
    WHERE invoice_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY modified_at DESC, object_key DESC) = 1
"""

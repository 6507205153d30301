"""DuckDB reference queries for the CSV jobs."""

from txnrisk.plans.common_sql import repeat_sql, forest_scores_sql
from txnrisk.schema import CSV_NAMES, PAYMENT_COLUMNS

_FIELD = '("([^"]|"")*"|[^",]*)'
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_PAYMENT_NAMES = [CSV_NAMES[name] for name in PAYMENT_COLUMNS]
_PAYMENT_VALUES = ", ".join(
    f"numbers[{index}] AS {name}" for index, name in enumerate(PAYMENT_COLUMNS, 1)
)


def _split_fields_sql(line_expr: str) -> str:
    """Build an expression for a CSV line's unquoted, trimmed fields, or null if it is malformed."""
    return f"""if(
        regexp_full_match({line_expr}, '{_FIELD}(,{_FIELD})*'),
        list_transform(
            regexp_extract_all({line_expr} || ',', '{_FIELD},', 1),
            lambda field: trim(if(field LIKE '"%', field[2:-2], field), ' ')
        ),
        NULL
    )"""


def _parse_lines_sql(table: str, columns: list[str]) -> str:
    """Build a subquery that parses the CSV ``columns`` as numbers and adds validation flags.

    ``table`` must have ``header_text`` and ``line_text`` columns.
    """
    return f"""(
        SELECT *, NOT coalesce(list_has_all(header, {columns}), false) AS bad_header,
               cells IS NULL OR len(cells) > len(header) AS bad_fields,
               list_transform(given, lambda cell: if(
                   regexp_full_match(cell, '{_NUMBER}') AND isfinite(try_cast(cell AS DOUBLE)),
                   try_cast(cell AS DOUBLE),
                   NULL
               )) AS numbers,
               list_count(numbers) < list_count(given) AS bad_number
        FROM (
            SELECT *, list_transform(
                       list_transform({columns}, lambda name: cells[list_position(header, name)]),
                       lambda cell: if(lower(cell) IN ('', 'na', 'n/a', 'nan', 'null'), NULL, cell)
                   ) AS given
            FROM (
                SELECT *, {_split_fields_sql("line_text")} AS cells,
                       {_split_fields_sql("regexp_replace(header_text, '^' || chr(65279), '')")} AS header
                FROM {table}
                WHERE trim(line_text, ' ') <> ''
            )
        )
    )"""


_EXPORT_LINES = """(
    SELECT * FROM export_lines
    LEFT JOIN (SELECT file_id, line_text AS header_text FROM export_lines WHERE line_no = 0)
        USING (file_id)
    WHERE line_no <> 0
)"""

INGEST_LABELLED_CSV = f"""
SELECT file_id, line_no, status, {_PAYMENT_VALUES}, numbers[31]::INT AS is_fraud
FROM (
    SELECT file_id, line_no,
           CASE WHEN bad_header THEN 'bad_header' WHEN bad_fields THEN 'bad_fields'
                WHEN bad_number THEN 'bad_number' WHEN numbers[31] IN (0, 1) THEN 'ok'
                ELSE 'bad_label' END AS status,
           if(status = 'ok', numbers, NULL) AS numbers
    FROM {_parse_lines_sql(_EXPORT_LINES, [*_PAYMENT_NAMES, "Class"])}
)
"""

_UPLOAD_LINES = _parse_lines_sql(
    "(SELECT * FROM (SELECT DISTINCT * FROM upload_lines) JOIN uploads USING (upload_id))",
    _PAYMENT_NAMES,
)

UPLOAD_VALIDATION = f"""
SELECT upload_id,
       CASE WHEN lines IS NULL THEN 'empty' WHEN bad_header THEN 'missing_columns'
            WHEN threshold NOT BETWEEN 0.1 AND 0.9 THEN 'bad_threshold'
            WHEN first_bad IS NOT NULL THEN 'bad_line' ELSE 'ok' END AS status,
       coalesce(lines, 0) AS data_lines, if(status = 'bad_line', first_bad, NULL) AS first_bad_line
FROM uploads LEFT JOIN (
    SELECT upload_id, count(*) AS lines, bool_or(bad_header) AS bad_header,
           min(line_no) FILTER (bad_fields OR bad_number) AS first_bad
    FROM {_UPLOAD_LINES} GROUP BY upload_id
) USING (upload_id)
"""

BATCH_SCORE_UPLOADS = f"""
WITH sound AS MATERIALIZED (
    SELECT upload_id, line_no, threshold, {_PAYMENT_VALUES}
    FROM {_UPLOAD_LINES}
    WHERE upload_id IN (SELECT upload_id FROM ({UPLOAD_VALIDATION}) WHERE status = 'ok')
)
SELECT upload_id, line_no, {repeat_sql("{0}", PAYMENT_COLUMNS)}, fraud_probability,
       (fraud_probability >= coalesce(threshold, 0.5))::INT AS prediction,
       if(prediction = 1, 'Fraud', 'Legit') AS verdict
FROM sound JOIN {forest_scores_sql("sound", "upload_id, line_no")} USING (upload_id, line_no)
"""

UPLOAD_SUMMARY = f"""
SELECT upload_id, status, count(prediction) AS scored_rows,
       count(*) FILTER (prediction = 1) AS flagged,
       100 * flagged / nullif(scored_rows, 0) AS flagged_pct
FROM ({UPLOAD_VALIDATION}) LEFT JOIN ({BATCH_SCORE_UPLOADS}) USING (upload_id)
GROUP BY upload_id, status
"""

UPLOAD_PREVIEW = f"""
SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY line_no)::INT AS row_no,
       line_no, fraud_probability, verdict
FROM ({BATCH_SCORE_UPLOADS})
QUALIFY row_no <= 50
"""

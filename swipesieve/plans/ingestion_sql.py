"""DuckDB reference queries for the ingestion jobs."""

from swipesieve.plans.common_sql import (
    CSV_LINES,
    FEATURE_LIST,
    INTEGER_PATTERN,
    LANDING_RECORDS,
    NUMBER_PATTERN,
)
from swipesieve.schema import CSV_SCHEMA, LANDING_SCHEMA

CSV_TO_BRONZE_SILVER_LANDING = f"""
WITH {CSV_LINES}
SELECT position AS transaction_id, if(position < count(*) OVER () // 2, 'bronze', 'landing') AS destination,
       {FEATURE_LIST}, class_label AS fraud
FROM good_lines
"""

CSV_SCHEMA_INFERENCE = f"""
WITH {CSV_LINES},
kinds AS (
    SELECT *, CASE WHEN cell = '' THEN 'empty' WHEN regexp_full_match(cell, '{INTEGER_PATTERN}') THEN 'integer'
                   WHEN regexp_full_match(cell, '{NUMBER_PATTERN}') THEN 'decimal' ELSE 'text' END AS kind
    FROM (SELECT unnest(range(1, 32)) AS column_no, unnest(cells) AS cell
          FROM split_lines WHERE len(cells) = 31 AND cells[1] != 'Time')
)
SELECT column_no::INT AS column_no, column_name,
       CASE WHEN bool_or(kind = 'text') OR count(*) FILTER (kind != 'empty') = 0 THEN 'string'
            WHEN bool_or(kind = 'decimal' OR (kind = 'integer' AND try_cast(cell AS BIGINT) IS NULL)) THEN 'double'
            WHEN bool_or(kind = 'integer' AND try_cast(cell AS INT) IS NULL) THEN 'bigint'
            ELSE 'int' END AS inferred_type,
       count(*) FILTER (kind = 'empty') AS n_empty, count(*) FILTER (kind = 'integer') AS n_integer,
       count(*) FILTER (kind = 'decimal') AS n_decimal, count(*) FILTER (kind = 'text') AS n_text
FROM (SELECT unnest(range(1, 32)) AS column_no, unnest({CSV_SCHEMA.fieldNames()}) AS column_name)
LEFT JOIN kinds USING (column_no)
GROUP BY 1, 2
"""

CSV_QUARANTINE_REPORT = f"""
WITH {CSV_LINES}
SELECT file_id, line_no,
       CASE WHEN line_text = '' THEN 'blank' WHEN len(cells) != 31 THEN 'cell_count'
            WHEN cells[1] = 'Time' THEN 'header' ELSE 'bad_number' END AS reason,
       if(reason = 'bad_number', bad_cell, NULL)::INT AS column_no, line_text
FROM checked_lines WHERE len(cells) != 31 OR bad_cell IS NOT NULL
"""

CSV_APPEND_NEXT_IDS = f"""
WITH {CSV_LINES}
SELECT position + (SELECT coalesce(max(transaction_id), -1) + 1 FROM card_transactions) AS transaction_id,
       file_id, line_no, amount, class_label
FROM good_lines
"""

JSON_LANDING_ROUND_TRIP = "SELECT * FROM card_transactions"

JSON_SCHEMA_WITH_HINTS = f"""
WITH {LANDING_RECORDS},
fields AS (
    SELECT entry.key AS field_name,
           CASE WHEN entry.type NOT LIKE '%BIGINT' THEN nullif(entry.type, 'NULL')
                WHEN try_cast(entry.value::VARCHAR AS BIGINT) IS NULL THEN 'DOUBLE' ELSE 'BIGINT' END AS kind
    FROM documents_by_line, LATERAL json_each(doc) AS entry
)
SELECT field_name, count(kind) AS n_values,
       CASE WHEN bool_and(kind = 'BIGINT') THEN 'bigint' WHEN bool_and(kind IN ('BIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean' WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct' ELSE 'string' END AS inferred_type,
       if(lower(field_name) = 'class', 'int', inferred_type) AS final_type
FROM fields GROUP BY field_name
"""

LANDING_FILE_AUDIT = f"""
WITH {LANDING_RECORDS}
SELECT file_id, count(*) AS n_lines, count(*) - count(doc) AS n_malformed,
       count(doc) - count(transaction_id) AS n_keyless, count(transaction_id) AS n_records,
       count(transaction_id) FILTER (sending > 1) AS n_resent,
       min(transaction_id) AS min_id, max(transaction_id) AS max_id
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, file_id, line_no) AS sending
      FROM keyed_lines)
GROUP BY file_id
"""

LANDING_SCHEMA_DRIFT = f"""
WITH {LANDING_RECORDS},
fields AS (
    SELECT landed_at::DATE AS landed_date, doc, class_label, {LANDING_SCHEMA.fieldNames()} AS declared,
           unnest(list_distinct(json_keys(doc) || {LANDING_SCHEMA.fieldNames()})) AS field_name
    FROM records
),
issues AS (
    SELECT landed_date, field_name, CASE
        WHEN field_name NOT IN declared
            THEN if(lower(field_name) IN [lower(name) FOR name IN declared], 'wrong_case', 'unknown')
        WHEN (doc ->> field_name) IS NULL THEN 'missing'
        WHEN json_type(doc, field_name) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR (field_name = 'Class' AND class_label IS NULL) THEN 'wrong_type' END AS issue
    FROM fields
)
SELECT landed_date, field_name, issue, count(*) AS n_records FROM issues WHERE issue IS NOT NULL GROUP BY ALL
"""

TRANSACTION_ID_GAPS = f"""
WITH {LANDING_RECORDS}
SELECT transaction_id + 1 AS gap_start, lead(transaction_id) OVER (ORDER BY transaction_id) - 1 AS gap_end,
       gap_end - gap_start + 1 AS n_missing
FROM (SELECT transaction_id FROM card_transactions UNION SELECT transaction_id FROM records)
QUALIFY n_missing > 0
"""

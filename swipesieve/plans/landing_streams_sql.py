"""DuckDB reference queries for the landing stream jobs."""

from swipesieve.plans.common_sql import (
    FEATURE_LIST,
    LANDING_RECORDS,
    json_number,
    scoring_ctes,
)

LANDING_FANOUT_STREAM = f"""
WITH {LANDING_RECORDS}
SELECT unnest(['bronze_feed', 'feature_feed']) AS sink, transaction_id, {FEATURE_LIST}, class_label FROM records
"""

FEATURE_TABLE_STREAM_UPSERT = f"""
WITH {LANDING_RECORDS}
SELECT transaction_id, {FEATURE_LIST}
FROM (SELECT * FROM card_transactions UNION ALL BY NAME SELECT * FROM records)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY landed_at DESC NULLS LAST, file_id DESC, line_no DESC) = 1
"""

BRONZE_SILVER_STREAM = f"""
WITH {LANDING_RECORDS},
bronze AS (
    SELECT transaction_id, {FEATURE_LIST}, class_label AS fraud
    FROM (SELECT * FROM card_transactions UNION ALL BY NAME SELECT * FROM records)
)
SELECT 'bronze' AS table_name, * FROM bronze
UNION ALL BY NAME SELECT 'features' AS table_name, * EXCLUDE (fraud) FROM bronze
UNION ALL BY NAME SELECT 'labels' AS table_name, transaction_id, fraud FROM bronze
"""

LANDING_DIRECT_SCORING_STREAM = f"""
WITH RECURSIVE {LANDING_RECORDS}, {scoring_ctes("SELECT * FROM records")}
SELECT file_id, line_no, transaction_id, score, prediction FROM scored
"""

QUARANTINE_REPLAY = f"""
WITH {LANDING_RECORDS},
rejected AS (
    SELECT file_id, line_no, landed_at, {json_number("Amount")} AS amount,
           CASE WHEN json_type(doc, 'transaction_id') = 'VARCHAR'
                     AND regexp_full_match(doc ->> 'transaction_id', '-?[0-9]+')
                THEN try_cast(doc ->> 'transaction_id' AS BIGINT) END AS transaction_id
    FROM keyed_lines WHERE keyed_lines.transaction_id IS NULL
),
final AS (
    SELECT * FROM (SELECT * FROM records UNION ALL BY NAME SELECT * FROM rejected)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT rejected.file_id, rejected.line_no,
       CASE WHEN transaction_id IS NULL THEN 'still_bad'
            WHEN (rejected.file_id, rejected.line_no) = (final.file_id, final.line_no) THEN 'applied'
            ELSE 'superseded' END AS outcome,
       transaction_id, final.amount
FROM rejected LEFT JOIN final USING (transaction_id)
"""

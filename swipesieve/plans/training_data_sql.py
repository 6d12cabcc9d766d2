"""DuckDB SQL reference queries for the expected output of the training data jobs."""

from swipesieve.plans.common_sql import (
    FEATURE_CELLS,
    FEATURE_LIST,
    IN_TRAINING_PERIOD,
    render_per_feature,
)

_LABELS = "(SELECT DISTINCT * FROM label_feed)"

TRAINING_SET_LOOKUP = f"SELECT {FEATURE_LIST}, fraud FROM label_feed LEFT JOIN card_transactions USING (transaction_id)"

POINT_IN_TIME_TRAINING_SET = f"""
WITH versions AS (
    SELECT *, coalesce(occurred_at, changed_at) AS effective_at
    FROM (SELECT * FROM card_transactions UNION ALL BY NAME SELECT * FROM feature_updates)
)
SELECT label_id, verdicts.transaction_id, fraud, effective_at, {FEATURE_LIST}
FROM {_LABELS} AS verdicts
LEFT JOIN versions ON versions.transaction_id = verdicts.transaction_id AND effective_at <= labeled_at
QUALIFY row_number() OVER (PARTITION BY label_id ORDER BY effective_at DESC, update_id DESC NULLS LAST) = 1
"""

MULTI_TABLE_LOOKUP = f"""
SELECT label_id, transaction_id, fraud, payments.card_id, v1, v2, amount,
       profile_id, card_tier, home_region, credit_limit
FROM {_LABELS} LEFT JOIN card_transactions AS payments USING (transaction_id)
LEFT JOIN card_profiles ON card_profiles.card_id = payments.card_id AND valid_from <= occurred_at
QUALIFY row_number() OVER (PARTITION BY label_id ORDER BY valid_from DESC, profile_id DESC) = 1
"""

_IMPUTATION_TEMPLATE = "if({name} IS NULL OR isnan({name}), (SELECT value FROM modes WHERE feature = '{name}'), {name}) AS {name}"

MODE_IMPUTATION = f"""
WITH {FEATURE_CELLS},
modes AS MATERIALIZED (
    SELECT feature, value FROM cells WHERE {IN_TRAINING_PERIOD} AND NOT isnan(value) GROUP BY feature, value
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) = 1
)
SELECT transaction_id, {render_per_feature(_IMPUTATION_TEMPLATE)},
       {render_per_feature("coalesce(isnan(card_transactions.{name}), true)::INT", " + ")} AS n_missing
FROM card_transactions
"""

CONSTANT_IMPUTATION = """
SELECT transaction_id, coalesce(t.entry_mode, 'missing') AS entry_mode,
       coalesce(t.merchant_category, 'missing') AS merchant_category,
       coalesce(t.card_present, 'missing') AS card_present,
       (t.entry_mode IS NULL)::INT + (t.merchant_category IS NULL)::INT + (t.card_present IS NULL)::INT AS n_filled
FROM card_transactions AS t
"""

ONE_HOT_ENCODING = f"""
WITH texts AS (
    SELECT transaction_id, occurred_at, unnest([1, 2]) AS column_no,
           unnest([coalesce(entry_mode, 'missing'), coalesce(merchant_category, 'missing')]) AS category
    FROM card_transactions
),
vocabulary AS (
    SELECT *, (row_number() OVER (ORDER BY column_no, category) - 1)::INT AS slot
    FROM (SELECT DISTINCT column_no, category FROM texts WHERE {IN_TRAINING_PERIOD})
)
SELECT transaction_id, (SELECT count(*) FROM vocabulary)::INT AS vector_size,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_positions
FROM texts LEFT JOIN vocabulary USING (column_no, category) GROUP BY transaction_id
"""

CURRENT_LABELS = f"""
SELECT *, fraud != first_fraud AS overturned
FROM (SELECT transaction_id, last(fraud ORDER BY labeled_at, label_id) AS fraud, max(labeled_at) AS labeled_at,
             first(fraud ORDER BY labeled_at, label_id) AS first_fraud, count(*) AS n_verdicts
      FROM {_LABELS} WHERE transaction_id IS NOT NULL AND fraud IN (0, 1) GROUP BY transaction_id)
"""

LABEL_FEATURE_COVERAGE = f"""
WITH cases AS (
    SELECT labeled_at::DATE AS label_date, (epoch_us(arrived_at) - epoch_us(labeled_at)) / 1e6 AS wait_s,
           CASE WHEN transaction_id IS NULL THEN 'keyless'
                WHEN transaction_id IN (SELECT transaction_id FROM card_transactions) OR arrived_at <= labeled_at
                    THEN 'ready'
                WHEN arrived_at > labeled_at THEN 'early' ELSE 'orphan' END AS kind
    FROM {_LABELS}
    LEFT JOIN (SELECT transaction_id, min(arrived_at) AS arrived_at FROM feature_updates GROUP BY 1)
    USING (transaction_id)
)
SELECT label_date, count(*) AS n_labels, count(*) FILTER (kind = 'keyless') AS n_keyless,
       count(*) FILTER (kind = 'ready') AS n_ready, count(*) FILTER (kind = 'early') AS n_early,
       count(*) FILTER (kind = 'orphan') AS n_orphan,
       avg(wait_s) FILTER (kind = 'early') AS mean_wait_s, max(wait_s) FILTER (kind = 'early') AS max_wait_s
FROM cases GROUP BY label_date
"""

LABEL_FEATURE_PAIRING_STREAM = f"""
SELECT label_id, verdicts.transaction_id, fraud, update_id, amount,
       (epoch_us(arrived_at) - epoch_us(labeled_at)) / 1e6 AS wait_s
FROM {_LABELS} AS verdicts
LEFT JOIN feature_updates ON feature_updates.transaction_id = verdicts.transaction_id
    AND arrived_at BETWEEN labeled_at - INTERVAL 24 HOUR AND labeled_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY label_id ORDER BY arrived_at DESC, update_id DESC) = 1
"""

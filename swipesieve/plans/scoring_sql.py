"""DuckDB SQL reference queries for the expected output of the scoring jobs."""

from swipesieve.plans.common_sql import (
    FEATURE_LIST,
    LATEST_UPDATES,
    feature_snapshot_sql,
    scoring_ctes,
)

_TRANSACTIONS = "SELECT * FROM card_transactions"
_LABELLED_KEYS = (
    "SELECT DISTINCT transaction_id FROM label_feed WHERE transaction_id IS NOT NULL"
)


def _feature_lookup_sql(keys_sql: str, features_sql: str) -> str:
    return f"""
    SELECT transaction_id, {FEATURE_LIST}, features.transaction_id IS NOT NULL AS features_found
    FROM ({keys_sql}) LEFT JOIN ({features_sql}) AS features USING (transaction_id)"""


BATCH_SCORING = f"""
WITH RECURSIVE {scoring_ctes(_feature_lookup_sql("SELECT transaction_id FROM label_feed", _TRANSACTIONS))}
SELECT transaction_id, {FEATURE_LIST}, features_found, margin, prediction FROM scored
"""

DETECT_ANOMALY_SQL_FUNCTION = f"WITH RECURSIVE {scoring_ctes(_TRANSACTIONS)} SELECT transaction_id, prediction FROM scored"

DETECT_ANOMALY_ARROW_FUNCTION = DETECT_ANOMALY_SQL_FUNCTION

GOLD_SCORING_STREAM = f"""
WITH RECURSIVE {scoring_ctes(_feature_lookup_sql(_LABELLED_KEYS, feature_snapshot_sql()))}
SELECT transaction_id, model_version, features_found, score, prediction FROM scored
"""

_BEFORE_AND_AFTER = f"{_feature_lookup_sql(_LABELLED_KEYS, _TRANSACTIONS)} UNION ALL BY NAME ({LATEST_UPDATES})"

GOLD_RESCORE_CHANGED_FEATURES = f"""
WITH RECURSIVE {scoring_ctes(_BEFORE_AND_AFTER)}
SELECT transaction_id, earlier.features_found AS was_found, earlier.score AS old_score,
       earlier.prediction AS old_prediction, later.score AS new_score, later.prediction AS new_prediction
FROM scored AS earlier JOIN scored AS later USING (transaction_id)
WHERE earlier.update_id IS NULL AND later.update_id IS NOT NULL
"""

_LATE_ARRIVALS = """
SELECT * FROM (SELECT transaction_id, min(labeled_at) AS scored_at FROM label_feed GROUP BY ALL)
JOIN (SELECT transaction_id, min(arrived_at) AS features_at FROM feature_updates GROUP BY ALL) USING (transaction_id)
ANTI JOIN card_transactions USING (transaction_id)
WHERE features_at > scored_at"""

GOLD_LATECOMER_REPAIR = f"""
WITH RECURSIVE {scoring_ctes(f"{_LATE_ARRIVALS} UNION ALL BY NAME ({LATEST_UPDATES})")}
SELECT transaction_id, earlier.scored_at, earlier.features_at, earlier.score AS old_score,
       earlier.prediction AS old_prediction, later.score AS new_score, later.prediction AS new_prediction,
       earlier.prediction <> later.prediction AS flipped
FROM scored AS earlier JOIN scored AS later USING (transaction_id)
WHERE earlier.update_id IS NULL AND later.update_id IS NOT NULL
"""

GOLD_MODEL_HANDOVER_STREAM = f"""
WITH RECURSIVE {scoring_ctes(_TRANSACTIONS, "promoted_at IS NOT NULL")},
served AS (
    SELECT transaction_id, model_version, score, prediction
    FROM scored JOIN models USING (model_version) WHERE promoted_at <= occurred_at
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY promoted_at DESC, model_version DESC) = 1
)
SELECT transaction_id, model_version, score, prediction FROM card_transactions LEFT JOIN served USING (transaction_id)
"""

PREDICTION_REASONS = f"""
WITH RECURSIVE {scoring_ctes(_TRANSACTIONS)},
credits AS (
    SELECT transaction_id, parent.feature, sum(child.node_value - parent.node_value) AS contribution
    FROM scored JOIN walk USING (subject, model_version)
    JOIN tree_nodes AS child USING (model_version, tree_no, node_no)
    JOIN tree_nodes AS parent ON parent.tree_no = child.tree_no AND parent.node_no = child.node_no // 2
    WHERE prediction = 1 GROUP BY ALL
)
SELECT transaction_id,
       (row_number() OVER (PARTITION BY transaction_id ORDER BY contribution DESC, feature))::INT AS reason_rank,
       feature, contribution
FROM credits WHERE contribution > 0 QUALIFY reason_rank <= 3
"""

DAILY_TOP_ALERTS = f"""
WITH RECURSIVE {scoring_ctes(_TRANSACTIONS + " WHERE occurred_at IS NOT NULL")}
SELECT occurred_at::DATE AS txn_date,
       (row_number() OVER (PARTITION BY occurred_at::DATE ORDER BY margin DESC, transaction_id))::INT AS alert_rank,
       transaction_id, card_id, amount, score
FROM scored QUALIFY alert_rank <= 20
"""

"""DuckDB reference queries for the feature table jobs."""

from swipesieve.plans.common_sql import (
    FEATURE_LIST,
    render_per_feature,
    feature_snapshot_sql,
)

_CHANGES = (
    "(SELECT * FROM card_transactions UNION ALL BY NAME SELECT * FROM feature_updates)"
)
_NEWEST_FIRST = "ORDER BY batch_no DESC NULLS LAST, arrived_at DESC, update_id DESC"
_LATEST_PER_BATCH = f"""
SELECT * FROM {_CHANGES} WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id, batch_no {_NEWEST_FIRST}) = 1"""

FEATURE_TABLE_BUILD = feature_snapshot_sql()

TIMESTAMPED_FEATURE_TABLE = f"""
SELECT transaction_id, coalesce(occurred_at, changed_at) AS effective_at, {FEATURE_LIST}
FROM {_CHANGES} WHERE transaction_id IS NOT NULL AND effective_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id, effective_at {_NEWEST_FIRST}) = 1
"""

FEATURE_PARTIAL_MERGE = f"""
SELECT transaction_id, {render_per_feature("first({name} " + _NEWEST_FIRST + ") FILTER ({name} IS NOT NULL) AS {name}")}
FROM {_CHANGES} WHERE transaction_id IS NOT NULL GROUP BY transaction_id
"""

_COMPACTION_CUTOFF = "(SELECT coalesce(max(batch_no) - 2, 0) FROM feature_updates)"

FEATURE_LOG_COMPACTION = f"""
SELECT transaction_id, {_COMPACTION_CUTOFF} AS batch_no, {FEATURE_LIST} FROM ({feature_snapshot_sql(f"batch_no <= {_COMPACTION_CUTOFF}")})
UNION ALL
SELECT transaction_id, batch_no, {FEATURE_LIST} FROM ({_LATEST_PER_BATCH}) WHERE batch_no > {_COMPACTION_CUTOFF}
"""

FEATURE_TABLE_ROLLBACK = f"""
SELECT transaction_id, if(past.transaction_id IS NULL, 'delete', 'restore') AS undo_action,
       {render_per_feature("past.{name}")}
FROM ({feature_snapshot_sql()}) AS present LEFT JOIN ({feature_snapshot_sql("batch_no <= 4")}) AS past USING (transaction_id)
WHERE past.transaction_id IS NULL OR {render_per_feature("past.{name} IS DISTINCT FROM present.{name}", " OR ")}
"""

CARD_VELOCITY_FEATURES = """
SELECT this.transaction_id,
       count(*) FILTER (past.occurred_at >= this.occurred_at - INTERVAL 1 HOUR) AS n_1h,
       count(*) FILTER (past.occurred_at >= this.occurred_at - INTERVAL 24 HOUR) AS n_24h,
       round(coalesce(fsum(past.amount) FILTER (
           past.occurred_at >= this.occurred_at - INTERVAL 24 HOUR AND isfinite(past.amount)
       ), 0), 2) + 0.0 AS amount_24h,
       (epoch_us(this.occurred_at) - epoch_us(max(past.occurred_at))) / 1e6 AS seconds_since_previous
FROM card_transactions AS this
LEFT JOIN card_transactions AS past ON past.card_id = this.card_id AND past.occurred_at < this.occurred_at
WHERE this.card_id IS NOT NULL AND this.occurred_at IS NOT NULL
GROUP BY this.transaction_id, this.occurred_at
UNION ALL BY NAME
SELECT transaction_id FROM card_transactions WHERE card_id IS NULL OR occurred_at IS NULL
"""

MERGE_KEY_CONFLICTS = f"""
SELECT batch_no, transaction_id, count(*) AS n_rows, count(DISTINCT [{FEATURE_LIST}]) AS n_variants,
       concat_ws(',', {render_per_feature("if(count(DISTINCT [{name}]) > 1, '{name}', NULL)")}) AS differing,
       first(update_id {_NEWEST_FIRST}) AS winning_update_id
FROM feature_updates WHERE transaction_id IS NOT NULL
GROUP BY batch_no, transaction_id HAVING n_variants > 1
"""

MERGE_BATCH_COUNTS = f"""
WITH steps AS (
    SELECT batch_no, transaction_id, [{FEATURE_LIST}] AS sent,
           lag([{FEATURE_LIST}]) OVER (PARTITION BY transaction_id ORDER BY batch_no NULLS FIRST) AS held
    FROM ({_LATEST_PER_BATCH})
),
batches AS (
    SELECT batch_no, count(*) AS n_rows, count(*) - count(transaction_id) AS n_rejected FROM feature_updates GROUP BY 1
),
counted AS (
    SELECT batch_no, n_rows, n_rejected, count(sent) FILTER (held IS NULL) AS n_inserted,
           count(held) FILTER (held IS DISTINCT FROM sent) AS n_updated,
           count(held) FILTER (held IS NOT DISTINCT FROM sent) AS n_unchanged
    FROM batches LEFT JOIN steps USING (batch_no) GROUP BY ALL
)
SELECT *, n_rows - n_rejected - n_inserted - n_updated - n_unchanged AS n_superseded,
       (SELECT count(DISTINCT transaction_id) FROM steps
        WHERE steps.batch_no IS NULL OR steps.batch_no <= counted.batch_no) AS table_rows
FROM counted
"""

CARD_PROFILE_HISTORY = """
WITH instants AS (
    SELECT *, row(card_tier, home_region, credit_limit) AS attributes FROM card_profiles
    QUALIFY row_number() OVER (PARTITION BY card_id, valid_from ORDER BY profile_id DESC) = 1
),
openings AS (
    SELECT * FROM instants
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY card_id ORDER BY valid_from)
)
SELECT card_id, (row_number() OVER card)::INT AS version_no, valid_from AS start_at,
       lead(valid_from) OVER card AS end_at, card_tier, home_region, credit_limit
FROM openings WINDOW card AS (PARTITION BY card_id ORDER BY valid_from)
"""

FEATURE_HISTORY_SCD2_STREAM = f"""
WITH instants AS (
    SELECT *, [{FEATURE_LIST}] AS sent FROM feature_updates WHERE transaction_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id, changed_at ORDER BY update_id DESC) = 1
),
openings AS (
    SELECT * FROM instants
    QUALIFY sent IS DISTINCT FROM lag(sent) OVER (PARTITION BY transaction_id ORDER BY changed_at)
)
SELECT transaction_id, changed_at AS start_at,
       lead(changed_at) OVER (PARTITION BY transaction_id ORDER BY changed_at) AS end_at, {FEATURE_LIST}
FROM openings
"""

CARD_TOTALS_STREAM = """
SELECT card_id, count(*) AS n_transactions,
       coalesce(fsum(amount) FILTER (isfinite(amount) AND amount > 0), 0) AS total_spent,
       min(occurred_at) AS first_at, max(occurred_at) AS last_at,
       first(amount ORDER BY occurred_at DESC, transaction_id DESC) AS last_amount
FROM card_transactions WHERE card_id IS NOT NULL AND occurred_at IS NOT NULL GROUP BY card_id
"""

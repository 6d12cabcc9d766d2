"""DuckDB reference queries for the evaluation jobs."""

from swipesieve.plans.common_sql import (
    FEATURE_NAMES,
    IN_TRAINING_PERIOD,
    render_per_feature,
    latest_version_sql,
    scoring_ctes,
)

_LABELLED = "SELECT * FROM card_transactions WHERE class_label IN (0, 1)"
_DATED = "SELECT * FROM card_transactions WHERE occurred_at IS NOT NULL"
_LOG_LOSS = "avg(ln(1 + exp(if(class_label = 1, -margin, margin))))"
_CLASS_METRICS = """
count(*) FILTER (class_label = class_no) AS support, count(*) FILTER (prediction = class_no) AS n_predicted,
count(*) FILTER (class_label = class_no AND prediction = class_no) AS n_correct,
coalesce(n_correct / nullif(n_predicted, 0), 0) AS precision_score,
coalesce(n_correct / nullif(support, 0), 0) AS recall_score,
coalesce(2 * n_correct / nullif(support + n_predicted, 0), 0) AS f1_score
FROM (SELECT *, unnest([0, 1]) AS class_no FROM scored)"""

WEIGHTED_CLASS_METRICS = f"""
WITH RECURSIVE {scoring_ctes(_LABELLED + " AND occurred_at IS NOT NULL")},
classes AS (
    SELECT run_id, if({IN_TRAINING_PERIOD}, 'training', 'testing') AS period, {_CLASS_METRICS} GROUP BY run_id, period, class_no
),
measures AS (
    SELECT run_id, support, unnest(['precision_', 'recall_', 'f1_']) || period AS metric,
           unnest([precision_score, recall_score, f1_score]) AS value
    FROM classes
)
SELECT metric, run_id, sum(value * support) / sum(support) AS metric_value,
       round_even(metric_value, 2) AS rounded_value, sum(support)::BIGINT AS n_rows
FROM measures GROUP BY metric, run_id
"""

CLASS_REPORT_BY_VERSION = f"""
WITH RECURSIVE {scoring_ctes(_LABELLED, "true")}
SELECT * RENAME (class_no AS class_label)
FROM (SELECT model_version, class_no, {_CLASS_METRICS} GROUP BY model_version, class_no)
"""

CHAMPION_CHALLENGER = f"""
WITH RECURSIVE {scoring_ctes(_DATED, f"model_version IN ({latest_version_sql('Production')}, {latest_version_sql('Staging')})")}
SELECT a.occurred_at::DATE AS txn_date, count(*) AS n_rows,
       count(*) FILTER (a.prediction = 1 AND b.prediction = 1) AS n_both,
       count(*) FILTER (a.prediction = 1 AND b.prediction = 0) AS n_champion_only,
       count(*) FILTER (a.prediction = 0 AND b.prediction = 1) AS n_challenger_only,
       count(*) FILTER (a.prediction != b.prediction AND a.prediction = a.class_label) AS champion_right,
       count(*) FILTER (a.prediction != b.prediction AND b.prediction = a.class_label) AS challenger_right,
       avg(abs(a.score - b.score)) AS mean_score_gap
FROM scored AS a JOIN scored AS b USING (subject)
WHERE a.model_version = {latest_version_sql("Production")} AND b.model_version = {latest_version_sql("Staging")}
GROUP BY txn_date
"""

THRESHOLD_SWEEP = f"""
WITH trials AS (
    SELECT *, risk_score >= threshold_pct / 100 AS flagged
    FROM (SELECT class_label, risk_score, amount, unnest(range(101))::INT AS threshold_pct
          FROM ({_LABELLED} AND isfinite(risk_score)))
)
SELECT threshold_pct,
       count(*) FILTER (flagged AND class_label = 1) AS tp, count(*) FILTER (flagged AND class_label = 0) AS fp,
       count(*) FILTER (NOT flagged AND class_label = 1) AS fn, count(*) FILTER (NOT flagged AND class_label = 0) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score, coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
       coalesce(fsum(amount) FILTER (NOT flagged AND class_label = 1 AND isfinite(amount) AND amount > 0), 0)
           AS missed_amount
FROM trials GROUP BY threshold_pct
"""

RANKING_METRICS = f"""
WITH RECURSIVE {scoring_ctes(_LABELLED + " AND isfinite(risk_score)")},
ranked AS (
    SELECT *, count(*) OVER at_least AS n_at_least, sum(class_label) OVER at_least AS frauds_at_least,
           sum(class_label) OVER (PARTITION BY scorer, value) AS frauds_tied
    FROM (SELECT class_label, unnest(['model', 'network']) AS scorer, unnest([margin, risk_score]) AS value FROM scored)
    WINDOW at_least AS (PARTITION BY scorer ORDER BY value DESC)
)
SELECT scorer, count(*) FILTER (class_label = 1) AS n_fraud, count(*) FILTER (class_label = 0) AS n_honest,
       sum(frauds_at_least - frauds_tied / 2) FILTER (class_label = 0) / nullif(n_fraud * n_honest, 0) AS roc_auc,
       if(n_honest > 0, avg(frauds_at_least / n_at_least) FILTER (class_label = 1), NULL) AS average_precision
FROM ranked GROUP BY scorer
"""

BOOSTING_ROUND_CURVE = f"""
WITH RECURSIVE {scoring_ctes(_LABELLED)},
stages AS (
    SELECT subject, tree_no AS n_trees, sum(node_value) OVER (PARTITION BY subject ORDER BY tree_no) AS margin
    FROM (SELECT subject, tree_no, node_value FROM leaves UNION ALL SELECT subject, 0, base_margin FROM scored)
)
SELECT n_trees, {_LOG_LOSS} AS log_loss,
       count(*) FILTER (class_label = 0 AND margin > 0) AS fp, count(*) FILTER (class_label = 1 AND margin <= 0) AS fn
FROM stages JOIN subjects USING (subject) GROUP BY n_trees
"""

_ABLATED = f"""
SELECT transaction_id, class_label, blinded, {render_per_feature("if(blinded = '{name}', NULL, {name}) AS {name}")}
FROM (SELECT *, unnest({FEATURE_NAMES} || ['nothing']) AS blinded FROM ({_LABELLED}))"""

FEATURE_ABLATION_IMPORTANCE = f"""
WITH RECURSIVE {scoring_ctes(_ABLATED)}
SELECT blinded AS feature, count(*) FILTER ((margin > 0) != (whole > 0)) AS n_flipped,
       avg(abs(margin - whole)) AS mean_abs_shift, {_LOG_LOSS} AS log_loss
FROM (SELECT *, max(margin) FILTER (blinded = 'nothing') OVER (PARTITION BY transaction_id) AS whole FROM scored)
WHERE blinded IN (SELECT feature FROM fills) GROUP BY blinded
"""

HOURLY_ALERT_RATE_STREAM = f"""
WITH RECURSIVE {scoring_ctes(_DATED)},
filled AS (SELECT DISTINCT subject FROM given JOIN fills USING (feature) WHERE value IS NULL OR isnan(value))
SELECT date_trunc('hour', occurred_at) AS hour_start, count(*) AS n_rows, count(*) FILTER (prediction = 1) AS n_alerts,
       count(filled.subject) AS n_filled, n_alerts / n_rows AS alert_rate, avg(score) AS mean_score
FROM scored LEFT JOIN filled USING (subject) GROUP BY hour_start
"""

RUNNING_CONFUSION_STREAM = f"""
WITH RECURSIVE {scoring_ctes(_DATED)},
verdicts AS (
    SELECT transaction_id, last(fraud ORDER BY labeled_at, label_id) AS fraud
    FROM label_feed WHERE fraud IN (0, 1) GROUP BY transaction_id
)
SELECT occurred_at::DATE AS txn_date,
       count(*) FILTER (prediction = 1 AND fraud = 1) AS tp, count(*) FILTER (prediction = 1 AND fraud = 0) AS fp,
       count(*) FILTER (prediction = 0 AND fraud = 1) AS fn, count(*) FILTER (prediction = 0 AND fraud = 0) AS tn
FROM scored JOIN verdicts USING (transaction_id) GROUP BY txn_date
"""

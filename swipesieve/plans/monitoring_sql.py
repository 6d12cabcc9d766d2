"""DuckDB reference queries for the monitoring jobs."""

from swipesieve.plans.common_sql import (
    FEATURE_CELLS,
    FEATURE_LIST,
    FEATURE_NAMES,
    IN_TRAINING_PERIOD,
    LATEST_UPDATES,
)

FEATURE_PROFILE = f"""
WITH {FEATURE_CELLS}
SELECT CASE class_label WHEN 1 THEN 'fraud' WHEN 0 THEN 'honest' ELSE 'unlabelled' END AS label_group, feature,
       count(*) AS n_rows, count(*) - count(value) AS n_null, count(value) - count(finite) AS n_not_finite,
       count(DISTINCT finite) AS n_distinct, min(finite) AS min_value, max(finite) AS max_value,
       avg(finite) AS mean_value, stddev_samp(finite) AS stddev_value
FROM (SELECT *, if(isfinite(value), value, NULL) AS finite FROM cells) GROUP BY ALL
"""

FEATURE_DRIFT = f"""
WITH {FEATURE_CELLS},
deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted
          FROM cells WHERE {IN_TRAINING_PERIOD} AND isfinite(value) GROUP BY 1)
),
binned AS (
    SELECT if({IN_TRAINING_PERIOD}, NULL, occurred_at::DATE) AS txn_date, feature,
           if(isfinite(value), len([edge FOR edge IN edges IF edge < value]), 10) AS own_bin, unnest(range(11)) AS bin
    FROM cells JOIN deciles USING (feature) WHERE occurred_at IS NOT NULL
),
shares AS (
    SELECT txn_date, feature, bin, count(*) AS n_rows,
           (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 5.5) AS part
    FROM binned GROUP BY ALL
)
SELECT today.txn_date, feature, today.n_rows, sum((today.part - base.part) * ln(today.part / base.part)) AS psi
FROM shares AS today JOIN shares AS base USING (feature, bin)
WHERE today.txn_date IS NOT NULL AND base.txn_date IS NULL GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS (
    SELECT transaction_id, unnest(range(31)) AS position, unnest({FEATURE_NAMES} || ['class_label']) AS name,
           unnest([{FEATURE_LIST}, if(class_label IN (0, 1), class_label, NULL)]) AS value
    FROM card_transactions
),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, isfinite(a.value) AND isfinite(b.value) AS usable,
           if(usable, a.value, NULL) AS x, if(usable, b.value, NULL) AS y
    FROM cells AS a JOIN cells AS b ON a.transaction_id = b.transaction_id AND a.position < b.position
)
SELECT column_a, column_b, count(x) AS n_pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs GROUP BY ALL
"""

TRAINING_SERVING_SKEW = f"""
WITH {FEATURE_CELLS},
served AS (
    SELECT transaction_id, unnest({FEATURE_NAMES}) AS feature, unnest([{FEATURE_LIST}]) AS value FROM ({LATEST_UPDATES})
),
pairs AS (
    SELECT feature, coalesce(isfinite(cells.value), false) AS had, coalesce(isfinite(served.value), false) AS has,
           if(had AND has, nullif(abs(served.value - cells.value), 0), NULL) AS change
    FROM cells JOIN served USING (transaction_id, feature)
)
SELECT feature, count(*) FILTER (had AND has) AS n_compared, count(change) AS n_changed,
       count(*) FILTER (had AND NOT has) AS n_lost, count(*) FILTER (has AND NOT had) AS n_gained,
       avg(change) AS mean_abs_change, max(change) AS max_abs_change
FROM pairs GROUP BY feature
"""

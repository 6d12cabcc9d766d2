"""DuckDB reference queries for the model registry jobs."""

LATEST_VERSION_PER_STAGE = """
SELECT model_name, stage, model_version, run_id, promoted_at, count(*) OVER holders AS n_versions
FROM model_versions WINDOW holders AS (PARTITION BY model_name, stage)
QUALIFY model_version = max(model_version) OVER holders
"""

PROMOTE_AND_ARCHIVE = """
WITH requests AS (
    SELECT * REPLACE (lower(stage) AS stage), row_number() OVER (ORDER BY requested_at, request_id) AS step
    FROM stage_requests
),
own AS (SELECT * FROM requests QUALIFY step = max(step) OVER (PARTITION BY model_name, model_version))
SELECT own.model_name, own.model_version, if(other.step IS NULL, own.stage, 'archived') AS stage,
       coalesce(other.requested_at, own.requested_at) AS set_at, other.model_version AS replaced_by
FROM own LEFT JOIN requests AS other
    ON other.model_name = own.model_name AND other.stage = own.stage AND other.step > own.step
    AND other.archive_existing AND other.stage IN ('staging', 'production')
QUALIFY row_number() OVER (PARTITION BY own.step ORDER BY other.step) = 1
"""

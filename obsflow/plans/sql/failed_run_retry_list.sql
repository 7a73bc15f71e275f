WITH runs AS (
    SELECT *, count(*) OVER (PARTITION BY city, requested_date) AS attempts
    FROM ingest_runs AS run
    WHERE NOT EXISTS (
        SELECT 1 FROM weather_observations AS stored
        WHERE stored.city = run.city AND observation_date = requested_date
    )
)
SELECT city, requested_date, attempts,
       count(*) OVER (PARTITION BY city, requested_date) AS broken_runs,
       batch_id AS last_batch_id, status AS last_status, error_message AS last_error
FROM runs WHERE status = 'RUNNING' OR status = 'FAILED' AND coalesce(rows_loaded, 0) = 0
QUALIFY row_number() OVER (PARTITION BY city, requested_date ORDER BY started_at DESC, batch_id) = 1

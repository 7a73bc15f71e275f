WITH latest AS (
    SELECT * FROM run_updates
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY update_id DESC) = 1
)
SELECT *, NULL::BIGINT AS applied_update_id FROM ingest_runs ANTI JOIN latest USING (batch_id)
UNION ALL
SELECT batch_id, run_type, city, requested_date, latest.status, started_at, latest.finished_at,
       latest.rows_loaded, latest.error_message, update_id
FROM ingest_runs JOIN latest USING (batch_id)

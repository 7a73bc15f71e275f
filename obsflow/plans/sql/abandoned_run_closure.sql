WITH abandoned AS (
    SELECT run.*, message, coalesce(checks_run, 0) AS checks,
           (SELECT count(*) FROM weather_observations WHERE batch_id = run.batch_id) AS stored
    FROM ingest_runs AS run LEFT JOIN batch_verdicts USING (batch_id)
    WHERE status = 'RUNNING' AND epoch(started_at) <= epoch(now()) - 3600
)
SELECT batch_id, run_type, city, requested_date,
       if(stored > 0 AND checks >= 5 AND message IS NULL, 'SUCCESS', 'FAILED') AS status,
       started_at, finished_at, stored AS rows_loaded,
       CASE WHEN stored = 0 THEN 'Abandoned before loading'
            WHEN checks < 5 THEN 'Abandoned before its checks'
            ELSE message
       END AS error_message
FROM abandoned

SELECT batch_id,
       CASE WHEN status = 'SUCCESS' AND checks_failed > 0 THEN 'succeeded_despite_failures'
            WHEN status = 'FAILED' AND rows_loaded > 0 AND checks_failed = 0 AND checks_run >= 5
                 THEN 'failed_despite_passing'
            WHEN status = 'SKIPPED' THEN 'checked_though_skipped'
       END AS conflict,
       status, checks_run, checks_failed
FROM ingest_runs JOIN batch_verdicts USING (batch_id)
WHERE conflict IS NOT NULL

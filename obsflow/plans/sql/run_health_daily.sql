SELECT make_timestamp(epoch_us(started_at))::DATE AS run_day, run_type, count(*) AS run_count,
       count(*) FILTER (status = 'SUCCESS') AS succeeded,
       count(*) FILTER (status = 'SKIPPED') AS skipped,
       count(*) FILTER (status = 'RUNNING') AS running,
       count(*) FILTER (status = 'FAILED' AND rows_loaded > 0) AS quality_failures,
       count(*) FILTER (status = 'FAILED' AND coalesce(rows_loaded, 0) <= 0) AS errors,
       sum(coalesce(rows_loaded, 0))::BIGINT AS rows_loaded,
       avg((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) FILTER (finished_at >= started_at)
           AS avg_seconds
FROM ingest_runs GROUP BY ALL

WITH mentions(batch_id, kind, check_name) AS (
    SELECT batch_id, 'run', NULL FROM ingest_runs
    UNION ALL SELECT batch_id, 'raw', NULL FROM raw_weather_events
    UNION ALL SELECT batch_id, 'observation', NULL FROM weather_observations
    UNION ALL SELECT batch_id, 'check', check_name FROM data_quality_results
), batches AS (
    SELECT batch_id, count(*) FILTER (kind = 'raw') AS raw_rows,
           count(*) FILTER (kind = 'observation') AS observation_rows,
           count(*) FILTER (kind = 'check') AS check_rows, count(DISTINCT check_name) AS names
    FROM mentions GROUP BY batch_id
), problems AS (
    SELECT batch_id,
           unnest(CASE WHEN status IS NULL THEN ['no_run'] WHEN status != 'RUNNING' THEN [
               CASE WHEN rows_loaded != observation_rows THEN 'row_count_differs' END,
               CASE WHEN run_type != 'import' AND raw_rows = 0
                         AND (status IN ('SUCCESS', 'SKIPPED') OR rows_loaded > 0)
                    THEN 'no_raw' END,
               CASE WHEN run_type != 'import' AND rows_loaded > 0 AND names < 5
                    THEN 'checks_incomplete' END
           ] END) AS problem,
           raw_rows, observation_rows, check_rows
    FROM batches LEFT JOIN ingest_runs USING (batch_id)
)
SELECT * FROM problems WHERE problem IS NOT NULL

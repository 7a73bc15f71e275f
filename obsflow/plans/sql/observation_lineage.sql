SELECT stored.city, source, observation_date, stored.batch_id, run_type, status AS run_status,
       started_at AS run_started_at,
       (SELECT min(raw_event_id) FROM raw_weather_events WHERE batch_id = stored.batch_id)
           AS raw_event_id,
       (SELECT count(*) FROM data_quality_results WHERE batch_id = stored.batch_id)
           AS check_results,
       (SELECT count(*) FROM data_quality_results AS result
        WHERE batch_id = stored.batch_id AND result.status = 'FAIL') AS failed_results
FROM weather_observations AS stored LEFT JOIN ingest_runs AS run ON run.batch_id = stored.batch_id

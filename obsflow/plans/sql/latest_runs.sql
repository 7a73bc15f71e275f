SELECT row_number() OVER (ORDER BY run.started_at DESC, batch_id)::INTEGER AS position,
       batch_id, run_type, city, requested_date, status,
       strftime(make_timestamp(epoch_us(started_at)), '%Y-%m-%dT%H:%M:%S+00:00') AS started_at,
       rows_loaded
FROM ingest_runs AS run QUALIFY position <= 10

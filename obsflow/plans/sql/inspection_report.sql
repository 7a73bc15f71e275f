WITH lines(section, position, item, observation_count) AS (
    SELECT 'runs', row_number() OVER (ORDER BY started_at DESC, batch_id), batch_id, NULL
    FROM ingest_runs
    UNION ALL
    SELECT 'observations', row_number() OVER (ORDER BY observation_date DESC, city, source),
           concat_ws('|', city, source, observation_date), NULL
    FROM weather_observations
    UNION ALL
    SELECT 'monthly', row_number() OVER (ORDER BY city, year_month NULLS FIRST),
           city || '|' || coalesce(year_month, 'None'), count(*)
    FROM dated_observations GROUP BY city, year_month
    UNION ALL
    SELECT 'cities', row_number() OVER (ORDER BY city), city, count(*)
    FROM weather_observations GROUP BY city
    UNION ALL
    SELECT 'quality', row_number() OVER (ORDER BY checked_at DESC NULLS LAST, check_id DESC),
           batch_id || '|' || check_name, NULL
    FROM data_quality_results
    UNION ALL
    SELECT 'raw', row_number() OVER (ORDER BY ingestion_timestamp DESC, raw_event_id DESC),
           batch_id, NULL
    FROM raw_weather_events
)
SELECT * FROM lines WHERE section IN ('monthly', 'cities') OR position <= if(section = 'raw', 5, 10)

WITH added(table_name, first_pass, second_pass) AS (
    SELECT 'ingest_runs', count(*), count(*) FROM parsed_requests
    UNION ALL
    SELECT 'raw_weather_events', count(*), count(*) FROM parsed_requests WHERE is_listed AND is_json
    UNION ALL
    SELECT 'weather_observations', count(*), 0 FROM first_loadable_requests
    UNION ALL
    SELECT 'data_quality_results', 5 * count(*), 0 FROM first_loadable_requests
)
SELECT unnest([1, 2]) AS pass_number, table_name,
       unnest([first_pass, first_pass + second_pass]) AS row_count,
       unnest([first_pass, second_pass]) AS rows_added
FROM added

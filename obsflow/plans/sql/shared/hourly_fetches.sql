SELECT source, to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start,
       count(*) AS request_count, count(*) FILTER (problem = 'fetch_failed') AS fetch_failures,
       count(*) FILTER (problem = 'invalid_json') AS invalid_bodies,
       count(*) FILTER (has_null_temperature) AS null_temperatures
FROM parsed_requests GROUP BY ALL

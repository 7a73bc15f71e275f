WITH runs AS (
    SELECT if(run_type = 'manual', 'update', 'screen') AS load_mode, request_id AS input_id,
           is_listed AND is_json AS keeps_body
    FROM parsed_requests
    UNION ALL
    SELECT 'archive', response_id,
           city IN (SELECT city FROM cities) AND coalesce(json_valid(response_text), false)
    FROM archive_responses
), offers AS (
    SELECT 'update' AS load_mode, request_id AS input_id, city, source, observation_date,
           [1, -request_id] AS rank
    FROM loadable_requests WHERE run_type = 'manual'
    UNION ALL
    SELECT 'screen', request_id, city, source, observation_date, [2, request_id]
    FROM loadable_requests
    WHERE run_type != 'manual' AND low_temperature_f < high_temperature_f
      AND coalesce(precipitation_inches, 0) >= 0
    UNION ALL
    SELECT 'archive', response_id, city, source, observation_date, [3, response_id]
    FROM archive_positions WHERE is_loadable AND city IN (SELECT city FROM cities)
), winners AS (
    SELECT load_mode, input_id, city FROM offers
    QUALIFY row_number() OVER (PARTITION BY city, source, observation_date ORDER BY rank) = 1
)
SELECT load_mode, input_id, 1::BIGINT AS ledger_rows, keeps_body::BIGINT AS raw_rows,
       count(city) AS curated_rows, count(city) AS rebuilt_rows
FROM runs LEFT JOIN winners USING (load_mode, input_id)
GROUP BY load_mode, input_id, keeps_body

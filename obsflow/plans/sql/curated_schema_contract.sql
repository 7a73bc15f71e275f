WITH curated AS (
    SELECT *, false AS added FROM weather_observations
    UNION ALL
    SELECT city, source, observation_date, high_temperature_f, low_temperature_f,
           precipitation_inches, weather_condition, weather_code, 'new', now(), true
    FROM added_observations
), cells AS (
    UNPIVOT (SELECT added, COLUMNS(* EXCLUDE (added)) IS NULL FROM curated)
    ON COLUMNS(* EXCLUDE (added)) INTO NAME column_name VALUE is_null
), declared AS (
    SELECT column_name, column_index AS position,
           replace(split_part(lower(data_type), ' ', 1), 'varchar', 'string') AS data_type,
           column_name IN ('city', 'source', 'observation_date', 'batch_id') AS required
    FROM duckdb_columns() WHERE table_name = 'weather_observations'
)
SELECT declared.*, count(added) AS row_count, count(*) FILTER (is_null) AS null_count,
       count(*) FILTER (is_null AND added) AS added_null_count
FROM declared LEFT JOIN cells USING (column_name)
GROUP BY ALL

WITH decided AS (
    SELECT run.*, loader.request_id AS loader_id,
           coalesce(run.request_id = loader.request_id, false) AS loads
    FROM parsed_requests AS run
    LEFT JOIN first_loadable_requests AS loader USING (city, source, observation_date)
), gated AS (
    SELECT *, nullif(concat_ws(', ',
        CASE WHEN bool_or(loads AND low_temperature_f >= high_temperature_f) OVER so_far
             THEN 'low_temp_below_high_temp' END,
        CASE WHEN bool_or(loads AND precipitation_inches < 0) OVER so_far
             THEN 'precipitation_not_negative' END), '') AS failing
    FROM decided WINDOW so_far AS (ORDER BY request_id)
)
SELECT request_id, run_type, city, requested_date,
       CASE WHEN NOT is_listed OR NOT has_temperature_arrays THEN 'FAILED'
            WHEN has_null_temperature OR loader_id < request_id THEN 'SKIPPED'
            WHEN loads AND failing IS NULL THEN 'SUCCESS'
            ELSE 'FAILED'
       END AS status,
       loads::BIGINT AS rows_loaded,
       CASE WHEN loads THEN 'Quality checks failed: ' || failing END AS quality_message
FROM gated

WITH latest AS (
    SELECT *, list_position(['high_temperature_not_null', 'low_temperature_not_null',
                             'low_temp_below_high_temp', 'precipitation_not_negative',
                             'no_duplicate_observations'], check_name) AS check_order
    FROM data_quality_results
    QUALIFY check_id = max(check_id) OVER (PARTITION BY batch_id, check_name)
)
SELECT batch_id, count(*) AS checks_run, count(*) FILTER (status = 'FAIL') AS checks_failed,
       if(checks_failed = 0, 'SUCCESS', 'FAILED') AS verdict,
       'Quality checks failed: '
       || string_agg(check_name, ', ' ORDER BY check_order NULLS LAST, check_name)
          FILTER (status = 'FAIL') AS message
FROM latest GROUP BY batch_id

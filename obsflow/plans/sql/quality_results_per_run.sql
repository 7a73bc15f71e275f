WITH loads AS (
    SELECT request_id, unnest([1, 2, 3, 4, 5]) AS check_order,
           unnest([0, 0,
                   count(*) FILTER (low_temperature_f >= high_temperature_f) OVER so_far,
                   count(*) FILTER (precipitation_inches < 0) OVER so_far, 0]) AS added
    FROM added_observations WINDOW so_far AS (ORDER BY request_id)
)
SELECT request_id, check_name, failed_count + added AS failed_count,
       if(failed_count + added = 0, 'PASS', 'FAIL') AS status
FROM loads JOIN stored_violations USING (check_order) WHERE whole_table

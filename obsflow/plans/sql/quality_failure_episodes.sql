WITH ordered AS (
    SELECT *, row_number() OVER by_check AS place, lead(checked_at) OVER by_check AS next_at
    FROM data_quality_results WHERE checked_at IS NOT NULL
    WINDOW by_check AS (PARTITION BY check_name ORDER BY checked_at, check_id)
), failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY check_name ORDER BY place) AS episode
    FROM ordered WHERE status = 'FAIL'
)
SELECT first(check_id ORDER BY place) AS first_check_id, check_name,
       first(batch_id ORDER BY place) AS first_batch_id, min(checked_at) AS started_at,
       max(checked_at) AS last_failed_at, last(next_at ORDER BY place) AS resolved_at,
       count(*) AS failed_results, max(failed_count) AS max_failed_count
FROM failures GROUP BY check_name, episode

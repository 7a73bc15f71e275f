SELECT *, city IN (SELECT city FROM cities) AS is_listed,
       CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND start_date >= '0001'
            THEN try_cast(start_date AS DATE)
       END AS first_day,
       CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') AND end_date >= '0001'
            THEN try_cast(end_date AS DATE)
       END AS last_day
FROM backfill_requests

SELECT *, strftime(day, '%Y-%m-%d') AS requested_date
FROM (
    SELECT backfill_id, city, source, is_listed,
           unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM dated_backfills WHERE first_day <= last_day
)

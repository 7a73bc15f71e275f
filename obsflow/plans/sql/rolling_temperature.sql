WITH days AS (
    SELECT city, day, avg(midpoint) AS day_avg_f FROM dated_observations
    WHERE day IS NOT NULL AND midpoint IS NOT NULL GROUP BY ALL
)
SELECT city, day AS observation_date, day_avg_f,
       avg(day_avg_f) OVER week AS avg_7d_f, count(*) OVER week AS days_7d,
       avg(day_avg_f) OVER month AS avg_30d_f, count(*) OVER month AS days_30d
FROM days
WINDOW week AS (PARTITION BY city ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING),
       month AS (PARTITION BY city ORDER BY day RANGE INTERVAL 29 DAYS PRECEDING)

WITH months AS (
    SELECT city, year_month, avg(midpoint) AS avg_temperature_f FROM dated_observations
    WHERE day IS NOT NULL AND midpoint IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER other AS other_years, avg(avg_temperature_f) OVER other AS normal_f,
       avg_temperature_f - avg(avg_temperature_f) OVER other AS anomaly_f
FROM months
WINDOW other AS (
    PARTITION BY city, year_month[6:]
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)

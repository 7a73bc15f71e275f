WITH present AS (
    SELECT DISTINCT city, day FROM dated_observations
    WHERE midpoint IS NOT NULL AND day <= DATE '2025-10-31'
)
SELECT city, max(day) AS last_date, (DATE '2025-10-31' - max(day))::INTEGER AS days_behind,
       count(*) FILTER (day >= DATE '2025-10-02') AS days_present_30,
       CASE WHEN last_date IS NULL THEN 'NO_DATA' WHEN days_behind = 0 THEN 'CURRENT'
            ELSE 'BEHIND' END AS status
FROM cities LEFT JOIN present USING (city) GROUP BY city

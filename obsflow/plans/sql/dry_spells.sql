WITH dry AS (
    SELECT city, day, max(high_temperature_f) AS high FROM dated_observations WHERE day IS NOT NULL
    GROUP BY ALL HAVING bool_and(precipitation_inches = 0) FILTER (precipitation_inches >= 0)
), spells AS (
    SELECT *, day - row_number() OVER (PARTITION BY city ORDER BY day)::INTEGER AS spell FROM dry
)
SELECT city, min(day) AS spell_start, max(day) AS spell_end, count(*) AS day_count,
       max(high) AS max_high_f
FROM spells GROUP BY city, spell HAVING count(*) >= 7

WITH days AS (
    SELECT city, day, max(high_temperature_f) AS high, min(low_temperature_f) AS low
    FROM dated_observations SEMI JOIN cities USING (city)
    WHERE day IS NOT NULL AND midpoint IS NOT NULL GROUP BY ALL
), spans AS (
    SELECT city, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM days GROUP BY city
), neighbours AS (
    SELECT here.city, there.city AS donor_city,
           round(2 * 6371 * asin(least(1, sqrt(
               sin(radians(there.latitude - here.latitude) / 2) ^ 2
               + cos(radians(here.latitude)) * cos(radians(there.latitude))
                 * sin(radians(there.longitude - here.longitude) / 2) ^ 2))), 3) AS distance_km
    FROM cities AS here
    JOIN cities AS there ON there.latitude BETWEEN here.latitude - 0.5 AND here.latitude + 0.5
), missing AS (
    SELECT * FROM spans ANTI JOIN days USING (city, day)
), donors AS (
    SELECT missing.city, missing.day, donor_city, distance_km, high, low
    FROM missing
    JOIN neighbours ON neighbours.city = missing.city AND distance_km <= 50
    JOIN days ON days.city = donor_city AND days.day = missing.day
    QUALIFY row_number() OVER (
        PARTITION BY missing.city, missing.day ORDER BY distance_km, donor_city
    ) = 1
)
SELECT city, day AS observation_date, donor_city, distance_km, high AS high_temperature_f,
       low AS low_temperature_f
FROM missing LEFT JOIN donors USING (city, day)

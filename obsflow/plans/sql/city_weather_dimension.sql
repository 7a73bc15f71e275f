SELECT city, observation_count AS total_observations, first_date AS first_observation_date,
       last_date AS last_observation_date, avg_temperature_f AS overall_avg_temperature_f,
       max_temperature_f AS record_high_f, min_temperature_f AS record_low_f,
       total_precipitation_inches
FROM exact_figures WHERE basis = 'stored' AND whole_city

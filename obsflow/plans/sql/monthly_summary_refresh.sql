SELECT city, year_month, avg_temperature_f, max_temperature_f, min_temperature_f,
       total_precipitation_inches, observation_count, rows_added
FROM exact_figures WHERE basis = 'ingested' AND NOT whole_city AND rows_added > 0

SELECT * FROM first_loadable_requests
ANTI JOIN weather_observations USING (city, source, observation_date)

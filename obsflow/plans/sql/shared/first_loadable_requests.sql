SELECT * FROM loadable_requests
QUALIFY request_id = min(request_id) OVER (PARTITION BY city, source, observation_date)

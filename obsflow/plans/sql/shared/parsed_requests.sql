SELECT parsed.* EXCLUDE (origin, id), request_id, run_type, requested_date, requested_at,
       parsed.city IN (SELECT city FROM cities) AS is_listed
FROM parsed_bodies AS parsed
JOIN (SELECT DISTINCT request_id, run_type, requested_date, requested_at FROM api_responses)
  ON origin = 'response' AND id = request_id

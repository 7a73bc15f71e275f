SELECT request_id, city, source, requested_date, observation_date,
       CASE WHEN regexp_full_match(observation_date || requested_date, '(\d{4}-\d\d-\d\d){2}')
                 AND len(observation_date) = 10
                 AND least(observation_date, requested_date) >= '0001'
            THEN try_cast(observation_date AS DATE) - try_cast(requested_date AS DATE)
       END::INTEGER AS day_offset
FROM parsed_requests WHERE observation_date != requested_date

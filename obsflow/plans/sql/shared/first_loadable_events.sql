SELECT parsed.*, raw_event_id, batch_id
FROM parsed_bodies AS parsed
JOIN raw_weather_events ON origin = 'raw' AND id = raw_event_id
WHERE problem IS NULL
QUALIFY id = min(id) OVER (PARTITION BY parsed.city, parsed.source, observation_date)

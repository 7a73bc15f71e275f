SELECT row_number() OVER (ORDER BY event.ingestion_timestamp DESC, raw_event_id DESC)::INTEGER
           AS position,
       raw_event_id, city, requested_date,
       strftime(make_timestamp(epoch_us(ingestion_timestamp)), '%Y-%m-%dT%H:%M:%S+00:00')
           AS ingestion_timestamp,
       batch_id
FROM raw_weather_events AS event QUALIFY position <= 5

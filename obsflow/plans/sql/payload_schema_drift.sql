WITH bodies AS (
    SELECT DISTINCT request_id, requested_at,
           CASE WHEN json_valid(response_text) THEN response_text::JSON END AS body
    FROM api_responses
), members AS (
    SELECT request_id, requested_at, unnest(json_keys(body)) AS path,
           unnest(json_extract(body, '$.*')) AS value
    FROM bodies WHERE json_type(body) = 'OBJECT'
), arrays AS (
    SELECT request_id, requested_at, 'daily.' || unnest(json_keys(value)) AS path,
           unnest(json_extract(value, '$.*')) AS value
    FROM members WHERE members.path = 'daily' AND json_type(members.value) = 'OBJECT'
), shown AS (
    SELECT * FROM members
    UNION ALL SELECT * FROM arrays
    UNION ALL SELECT request_id, requested_at, path || '[0]', value -> 0 FROM arrays
              WHERE json_type(value) = 'ARRAY' AND json_array_length(value) > 0
)
SELECT path,
       CASE WHEN json_type(value) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            ELSE lower(coalesce(json_type(value), 'null'))
       END AS json_type,
       count(DISTINCT request_id) AS request_count,
       min(requested_at) AS first_seen_at, max(requested_at) AS last_seen_at
FROM shown GROUP BY ALL

WITH runs AS (
    SELECT *, (request_id IN (SELECT request_id FROM first_loadable_requests))::BIGINT AS loads
    FROM parsed_requests
)
SELECT request_id, (is_listed AND is_json)::BIGINT AS raw_rows, loads AS observation_rows,
       5 * loads AS quality_rows, 1::BIGINT AS ledger_rows, loads AS rows_loaded, true AS finished
FROM runs

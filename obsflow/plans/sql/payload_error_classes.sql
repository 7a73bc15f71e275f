SELECT request_id, if(is_listed, problem, 'unknown_city') AS problem,
       if(is_listed, field, NULL) AS field
FROM parsed_requests WHERE problem IS NOT NULL OR NOT is_listed

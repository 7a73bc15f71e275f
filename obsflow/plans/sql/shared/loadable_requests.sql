SELECT * FROM parsed_requests WHERE is_listed AND problem IS NULL

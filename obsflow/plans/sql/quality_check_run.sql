SELECT check_name, check_order, if(failed_count = 0, 'PASS', 'FAIL') AS status, failed_count,
       if(failed_count = 0, 'OK', [
           'High temperature is missing.', 'Low temperature is missing.',
           'Low temperature is not below high temperature.', 'Precipitation cannot be negative.',
           'Duplicate observations found.'
       ][check_order]) AS details
FROM stored_violations WHERE whole_table

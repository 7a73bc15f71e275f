SELECT row_number() OVER (ORDER BY result.checked_at DESC NULLS LAST, check_id DESC)::INTEGER
           AS position,
       batch_id, check_name, status, failed_count,
       strftime(make_timestamp(epoch_us(checked_at)), '%Y-%m-%d %H:%M:%S') AS checked_at
FROM data_quality_results AS result QUALIFY position <= 10

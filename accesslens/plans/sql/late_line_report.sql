SELECT source_file, batch_hour, value, create_date,
       CAST(floor((epoch(batch_hour) - epoch(date_trunc('hour', create_date))) / 3600) AS BIGINT) AS delay_hours
FROM events
WHERE create_date IS NOT NULL AND epoch(batch_hour) - epoch(date_trunc('hour', create_date)) > 3600

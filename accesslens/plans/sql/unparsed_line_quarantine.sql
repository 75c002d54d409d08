SELECT source_file, value, min(batch_hour) AS batch_hour, count(*) AS occurrences,
       CASE WHEN value = '' THEN 'empty'
            WHEN split_part(value, ' ', 4) = '-' THEN 'no_backend'
            ELSE 'layout' END AS reason
FROM requests WHERE NOT parsed GROUP BY source_file, value

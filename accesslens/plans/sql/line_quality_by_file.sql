SELECT source_file, min(batch_hour) AS batch_hour, count(*) AS lines,
       count(*) FILTER (WHERE parsed) AS parsed_lines,
       count(*) FILTER (WHERE NOT parsed) AS unparsed_lines,
       count(*) - count(DISTINCT value) AS repeated_lines,
       count(*) FILTER (WHERE parsed AND create_date IS NULL) AS bad_time_lines
FROM events GROUP BY source_file

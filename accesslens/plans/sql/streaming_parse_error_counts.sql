SELECT source_file, min(batch_hour) AS batch_hour, count(*) AS lines,
       count(*) FILTER (WHERE NOT parsed) AS unparsed_lines
FROM requests GROUP BY source_file

SELECT value, count(*) AS copies, count(DISTINCT source_file) AS files
FROM access_lines GROUP BY value HAVING count(*) >= 2

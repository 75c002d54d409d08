WITH copies AS (
  SELECT source_file, value, sum(a) AS a, sum(d) AS d
  FROM (SELECT source_file, value, 1 AS a, 0 AS d FROM request_archive
        UNION ALL SELECT source_file, value, 0, 1 FROM access_lines)
  GROUP BY source_file, value
)
SELECT source_file, CAST(sum(least(a, d)) AS BIGINT) AS kept_lines,
       CAST(sum(a - least(a, d)) AS BIGINT) AS lost_lines,
       CAST(sum(d - least(a, d)) AS BIGINT) AS added_lines, sum(abs(a - d)) = 0 AS same
FROM copies WHERE source_file IS NOT NULL GROUP BY source_file HAVING sum(a) > 0 AND sum(d) > 0

-- uses: store_prelude
, per_hour AS (
  SELECT batch_hour, count(DISTINCT source_file) AS files, count(*) AS lines,
         count(*) FILTER (WHERE parsed) AS parsed_lines
  FROM requests GROUP BY batch_hour
),
replaced AS (
  SELECT f.batch_hour, count(*) AS n
  FROM archive_rows a JOIN (SELECT DISTINCT source_file, batch_hour FROM requests) f USING (source_file)
  GROUP BY f.batch_hour
)
SELECT p.batch_hour, p.files, p.lines, p.parsed_lines,
       CAST((SELECT count(*) FROM archive_rows)
            + sum(p.lines - coalesce(r.n, 0)) OVER (ORDER BY p.batch_hour) AS BIGINT) AS store_rows
FROM per_hour p LEFT JOIN replaced r USING (batch_hour)

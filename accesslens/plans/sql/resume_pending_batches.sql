WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC, batch_id DESC) AS rn
    FROM ingest_batches) WHERE rn = 1
),
actual AS (SELECT source_file, count(*) AS n FROM access_lines GROUP BY source_file)
SELECT l.batch_id, l.source_file, coalesce(a.n, 0) AS lines_loaded, l.declared_lines,
       coalesce(a.n, 0) = l.declared_lines AS matches
FROM latest l LEFT JOIN actual a USING (source_file)
WHERE lower(trim(l.status)) = 'landed'

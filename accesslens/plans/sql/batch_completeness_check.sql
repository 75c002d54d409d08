WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC, batch_id DESC) AS rn
    FROM ingest_batches) WHERE rn = 1
),
actual AS (SELECT source_file, count(*) AS n FROM access_lines GROUP BY source_file),
bounds AS (SELECT min(batch_hour) AS lo, max(batch_hour) AS hi FROM access_lines)
SELECT l.batch_id, l.source_file, lower(trim(l.status)) AS status, l.declared_lines,
       coalesce(a.n, 0) AS actual_lines,
       CASE WHEN coalesce(a.n, 0) = l.declared_lines THEN 'ok'
            WHEN coalesce(a.n, 0) = 0 THEN 'missing' ELSE 'mismatch' END AS verdict
FROM latest l LEFT JOIN actual a USING (source_file), bounds b
WHERE l.batch_hour BETWEEN b.lo AND b.hi

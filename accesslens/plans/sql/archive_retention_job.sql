-- uses: store_prelude
SELECT batch_hour, count(*) AS lines_before,
       CASE WHEN batch_hour < (SELECT max(batch_hour) FROM store) - INTERVAL 7 DAY THEN 0 ELSE count(*) END AS lines_after
FROM store GROUP BY batch_hour

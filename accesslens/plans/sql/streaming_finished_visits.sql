, in_time AS (
  SELECT client_ip, create_date FROM events
  WHERE create_date IS NOT NULL AND epoch(batch_hour) - epoch(date_trunc('hour', create_date)) <= 3600
),
marked AS (
  SELECT *, CASE WHEN create_date - lag(create_date) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM in_time WINDOW w AS (PARTITION BY client_ip ORDER BY create_date)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY client_ip ORDER BY create_date) AS visit FROM marked
)
SELECT client_ip, min(create_date) AS visit_start, max(create_date) AS visit_end, count(*) AS requests
FROM numbered GROUP BY client_ip, visit

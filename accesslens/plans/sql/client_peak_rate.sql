, dated_rows AS (SELECT client_ip, create_date FROM events WHERE create_date IS NOT NULL),
bursts AS (
  SELECT client_ip, create_date,
         count(*) OVER (PARTITION BY client_ip ORDER BY create_date
                        RANGE BETWEEN CURRENT ROW AND INTERVAL 59999999 MICROSECONDS FOLLOWING) AS burst
  FROM dated_rows
)
SELECT client_ip, max(burst) AS peak_requests, arg_min(create_date, (-burst, create_date)) AS peak_start
FROM bursts GROUP BY client_ip

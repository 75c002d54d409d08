, twelve AS (
  SELECT date_trunc('day', create_date)
           + to_hours(CASE WHEN hour(create_date) % 12 = 0 THEN 12 ELSE hour(create_date) % 12 END)
           + to_minutes(minute(create_date)) AS create_ts,
         req_url
  FROM events
)
SELECT create_ts, req_url, count(*) AS number_req,
       CAST((epoch(create_ts) - epoch(TIMESTAMP '2015-07-22 00:00:00')) / 60 AS DOUBLE) AS minutes,
       count(*) AS label
FROM twelve GROUP BY create_ts, req_url

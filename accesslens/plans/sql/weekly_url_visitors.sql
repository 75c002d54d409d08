-- uses: store_prelude
, visits AS (
  SELECT DISTINCT CAST(create_date AS DATE) AS of_day, req_url, client_ip FROM store_events WHERE create_date IS NOT NULL
)
SELECT day, req_url, count(DISTINCT client_ip) AS visitors_7d
FROM (SELECT DISTINCT of_day AS day FROM visits) JOIN visits ON of_day BETWEEN day - 6 AND day
GROUP BY day, req_url

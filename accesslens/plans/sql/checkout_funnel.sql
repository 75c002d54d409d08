, steps AS (
  SELECT DISTINCT client_ip, create_date AS taken,
         CASE WHEN split_part(req_url, '?', 1) LIKE '%/shop/cart' THEN 1
              WHEN split_part(req_url, '?', 1) LIKE '%/checkout/pay' THEN 2
              WHEN split_part(req_url, '?', 1) LIKE '%/checkout/confirm' THEN 3 END AS step
  FROM events WHERE create_date IS NOT NULL
),
paths AS (
  SELECT client_ip, taken AS started_at, 1 AS furthest_step, taken AS reached_at FROM steps WHERE step = 1
  UNION ALL
  SELECT a.client_ip, a.taken, 2, b.taken FROM steps a JOIN steps b USING (client_ip)
  WHERE a.step = 1 AND b.step = 2 AND b.taken > a.taken AND b.taken <= a.taken + INTERVAL 30 MINUTE
  UNION ALL
  SELECT a.client_ip, a.taken, 3, c.taken FROM steps a JOIN steps b USING (client_ip) JOIN steps c USING (client_ip)
  WHERE a.step = 1 AND b.step = 2 AND c.step = 3 AND b.taken > a.taken AND c.taken > b.taken AND c.taken <= a.taken + INTERVAL 30 MINUTE
)
SELECT client_ip, furthest_step, started_at, reached_at FROM paths
QUALIFY row_number() OVER (PARTITION BY client_ip ORDER BY furthest_step DESC, started_at, reached_at) = 1

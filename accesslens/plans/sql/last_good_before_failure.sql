, answers AS (SELECT * FROM events WHERE create_date IS NOT NULL),
good AS (
  SELECT backend_ip, backend_port, create_date, min(request) AS request FROM answers
  WHERE regexp_full_match(backend_status_code, '[23][0-9]{2}') GROUP BY ALL
)
SELECT a.value, a.create_date, a.backend_ip, a.backend_port,
       g.create_date AS last_good_date, g.request AS last_good_request
FROM (SELECT * FROM answers WHERE regexp_full_match(backend_status_code, '5[0-9]{2}')) a
ASOF LEFT JOIN good g
  ON a.backend_ip = g.backend_ip AND a.backend_port = g.backend_port AND a.create_date > g.create_date

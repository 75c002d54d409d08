, parsed_rows AS (
  SELECT client_ip, create_date, elapsed_sec, regexp_extract(request, '^(\S+) (\S+) (\S+)$', 1) AS method,
         split_part(req_url, '?', 1) AS page, elb_status_code, sent_bytes, user_agent
  FROM timeline WHERE client_ip <> ''
),
common_pages AS (SELECT page FROM parsed_rows GROUP BY page HAVING count(DISTINCT client_ip) >= 5),
common_agents AS (SELECT user_agent FROM parsed_rows GROUP BY user_agent HAVING count(DISTINCT client_ip) >= 5)
SELECT client_ip AS client_id, create_date, elapsed_sec, method, common_pages.page AS page, elb_status_code, sent_bytes,
       common_agents.user_agent AS user_agent
FROM parsed_rows p LEFT JOIN common_pages ON p.page = common_pages.page LEFT JOIN common_agents ON p.user_agent = common_agents.user_agent

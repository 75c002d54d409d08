WITH completed AS (
  SELECT regexp_extract(regexp_replace(value, '^([^ ]* [^ ]* [^ ]*) - ', '\1 -:- '),
           '^(\S+) (\S+) (\S+):(\S+) (\S+):(\S+) (\S+) (\S+) (\S+) (\S+) (\S+) (\S+) (\S+) "([^"]*)" "([^"]*)" (\S+) (\S+)$',
           ['time_created', 'elb', 'client_ip', 'client_port', 'backend_ip', 'backend_port', 't1', 't2', 't3',
            'elb_status_code', 'backend_status_code']) AS f
  FROM access_lines
),
classed AS (
  SELECT CASE WHEN year(try_cast(f.time_created AS TIMESTAMP)) >= 1
              THEN CAST(try_cast(f.time_created AS TIMESTAMP) AS DATE) END AS day,
         f.backend_ip AS backend_ip, f.client_ip AS client_ip,
         CASE WHEN regexp_full_match(f.elb_status_code, '[1-5][0-9]{2}')
              THEN f.elb_status_code[1] || 'xx' ELSE 'other' END AS status_class
  FROM completed
)
SELECT day, backend_ip, status_class, grouping(day) = 1 AS all_days, grouping(backend_ip) = 1 AS all_backends,
       grouping(status_class) = 1 AS all_classes, count(*) AS requests, count(DISTINCT client_ip) AS clients
FROM classed GROUP BY CUBE (day, backend_ip, status_class)

WITH completed AS (
  SELECT regexp_extract(regexp_replace(value, '^([^ ]* [^ ]* [^ ]*) - ', '\1 -:- '),
           '^(\S+) (\S+) (\S+):(\S+) (\S+):(\S+) (\S+) (\S+) (\S+) (\S+) (\S+) (\S+) (\S+) "([^"]*)" "([^"]*)" (\S+) (\S+)$',
           ['time_created', 'elb', 'client_ip', 'client_port', 'backend_ip', 'backend_port', 't1', 't2', 't3',
            'elb_status_code', 'backend_status_code']) AS f
  FROM access_lines
),
dated AS (
  SELECT f.client_ip AS client_ip, f.backend_ip AS backend_ip, f.backend_port AS backend_port,
         try_cast(f.time_created AS TIMESTAMP) AS create_date, f.elb_status_code AS code
  FROM completed WHERE year(try_cast(f.time_created AS TIMESTAMP)) >= 1
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY client_ip ORDER BY create_date) AS visit
  FROM (SELECT *, CASE WHEN create_date - lag(create_date) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
        FROM dated WINDOW w AS (PARTITION BY client_ip ORDER BY create_date))
),
visits AS (SELECT client_ip, visit, min(create_date) AS visit_start, max(create_date) AS visit_end FROM numbered GROUP BY ALL),
failed AS (
  SELECT * EXCLUDE opens, sum(starts) OVER (PARTITION BY backend_ip, backend_port ORDER BY create_date) AS outage
  FROM (SELECT *, CASE WHEN create_date - lag(create_date) OVER w <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS starts
        FROM numbered WHERE regexp_full_match(code, '5[0-9]{2}')
        WINDOW w AS (PARTITION BY backend_ip, backend_port ORDER BY create_date))
),
outages AS (
  SELECT backend_ip, backend_port, outage, min(create_date) AS outage_start, max(create_date) AS outage_end,
         count(*) AS failed_requests, count(DISTINCT (client_ip, visit)) AS hit_visits,
         count(DISTINCT CASE WHEN create_date = visit_end THEN (client_ip, visit) END) AS ended_visits
  FROM failed JOIN visits USING (client_ip, visit) GROUP BY ALL
)
SELECT backend_ip, backend_port, outage_start, outage_end, failed_requests,
       (SELECT count(*) FROM visits WHERE visit_start <= outage_end AND visit_end >= outage_start) AS open_visits,
       hit_visits, ended_visits
FROM outages

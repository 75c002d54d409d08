WITH completed AS (
  SELECT regexp_extract(regexp_replace(value, '^([^ ]* [^ ]* [^ ]*) - ', '\1 -:- '),
           '^(\S+) (\S+) (\S+):(\S+) (\S+):(\S+) (\S+) (\S+) (\S+) (\S+) (\S+) (\S+) (\S+) "([^"]*)" "([^"]*)" (\S+) (\S+)$',
           ['time_created', 'elb', 'client_ip', 'client_port', 'backend_ip', 'backend_port', 't1', 't2', 't3',
            'elb_status_code', 'backend_status_code']) AS f
  FROM access_lines
)
SELECT CASE WHEN year(try_cast(f.time_created AS TIMESTAMP)) >= 1
            THEN date_trunc('minute', try_cast(f.time_created AS TIMESTAMP)) END AS create_ts,
       f.backend_ip AS backend_ip, f.backend_port AS backend_port, count(*) AS requests,
       avg(CAST(regexp_full_match(f.elb_status_code, '4[0-9]{2}') AS INTEGER)) AS elb_4xx_share,
       avg(CAST(regexp_full_match(f.elb_status_code, '5[0-9]{2}') AS INTEGER)) AS elb_5xx_share,
       avg(CAST(regexp_full_match(f.backend_status_code, '4[0-9]{2}') AS INTEGER)) AS backend_4xx_share,
       avg(CAST(regexp_full_match(f.backend_status_code, '5[0-9]{2}') AS INTEGER)) AS backend_5xx_share
FROM completed GROUP BY ALL

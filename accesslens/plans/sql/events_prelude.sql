-- Request events from access_lines: the 17 fields (all '' for a line without
-- the layout), the event time (NULL unless a real instant) and the URL.
WITH matched AS (
  SELECT value, source_file, batch_hour,
         regexp_matches(value, '^(\S+) (\S+) (\S+):(\S+) (\S+):(\S+) (\S+) (\S+) (\S+) (\S+) (\S+) (\S+) (\S+) "([^"]*)" "([^"]*)" (\S+) (\S+)$') AS parsed,
         regexp_extract(value, '^(\S+) (\S+) (\S+):(\S+) (\S+):(\S+) (\S+) (\S+) (\S+) (\S+) (\S+) (\S+) (\S+) "([^"]*)" "([^"]*)" (\S+) (\S+)$',
           ['time_created', 'elb', 'client_ip', 'client_port', 'backend_ip', 'backend_port',
            'request_processing_time', 'backend_processing_time', 'response_processing_time',
            'elb_status_code', 'backend_status_code', 'received_bytes', 'sent_bytes',
            'request', 'user_agent', 'ssl_cipher', 'ssl_protocol']) AS f
  FROM access_lines
),
requests AS (
  SELECT value, f.time_created, f.elb, f.client_ip, f.client_port, f.backend_ip, f.backend_port,
         f.request_processing_time, f.backend_processing_time, f.response_processing_time,
         f.elb_status_code, f.backend_status_code, f.received_bytes, f.sent_bytes,
         f.request, f.user_agent, f.ssl_cipher, f.ssl_protocol,
         parsed, source_file, (batch_hour AT TIME ZONE 'UTC') AS batch_hour
  FROM matched
),
events AS (
  SELECT *,
         CASE WHEN year(try_cast(time_created AS TIMESTAMP)) >= 1
              THEN try_cast(time_created AS TIMESTAMP) END AS create_date,
         regexp_extract(request, '^(\S+) (\S+) (\S+)$', 2) AS req_url
  FROM requests
),
timeline AS (
  SELECT value, time_created, elb, client_ip, client_port, backend_ip, backend_port,
         request_processing_time, backend_processing_time, response_processing_time,
         elb_status_code, backend_status_code, received_bytes, sent_bytes,
         request, user_agent, ssl_cipher, ssl_protocol,
         min(create_date) OVER (PARTITION BY client_ip) AS min_date,
         create_date, req_url,
         CAST(floor(epoch(create_date)) - floor(epoch(min(create_date) OVER (PARTITION BY client_ip))) AS BIGINT) AS elapsed_sec,
         source_file, batch_hour
  FROM events
),
timeline_full AS (
  SELECT * EXCLUDE (source_file, batch_hour),
         CAST(round(elapsed_sec / 60) AS DOUBLE) AS elapsed_min,
         CAST(round(elapsed_sec / 3600) AS DOUBLE) AS elapsed_hr,
         source_file, batch_hour
  FROM timeline
),
spans AS (
  SELECT client_ip, count(*) AS requests, count(DISTINCT req_url) AS num_unique_url_access,
         min(create_date) AS first_seen, max(create_date) AS last_seen,
         CAST(floor(epoch(max(create_date))) - floor(epoch(min(create_date))) AS BIGINT) AS total_time_session,
         count(*) - count(create_date) AS bad_time_rows
  FROM events GROUP BY client_ip
),
features AS (
  SELECT t.* EXCLUDE (source_file, batch_hour), s.num_unique_url_access, s.total_time_session
  FROM timeline_full t JOIN spans s USING (client_ip)
),
model_rows AS (
  SELECT * FROM (
    SELECT client_ip,
           try_cast(request_processing_time AS DOUBLE) AS request_processing_time,
           try_cast(backend_processing_time AS DOUBLE) AS backend_processing_time,
           try_cast(response_processing_time AS DOUBLE) AS response_processing_time,
           try_cast(elb_status_code AS DOUBLE) AS elb_status_code,
           try_cast(backend_status_code AS DOUBLE) AS backend_status_code,
           try_cast(received_bytes AS DOUBLE) AS received_bytes,
           try_cast(sent_bytes AS DOUBLE) AS sent_bytes,
           req_url, user_agent, ssl_cipher, ssl_protocol, num_unique_url_access, total_time_session
    FROM features)
  WHERE client_ip IS NOT NULL AND request_processing_time IS NOT NULL
    AND backend_processing_time IS NOT NULL AND response_processing_time IS NOT NULL
    AND elb_status_code IS NOT NULL AND backend_status_code IS NOT NULL
    AND received_bytes IS NOT NULL AND sent_bytes IS NOT NULL
    AND req_url IS NOT NULL AND user_agent IS NOT NULL AND ssl_cipher IS NOT NULL
    AND ssl_protocol IS NOT NULL AND num_unique_url_access IS NOT NULL
    AND total_time_session IS NOT NULL
),
splits AS (
  SELECT client_ip, CAST(bucket AS INTEGER) AS bucket, CASE WHEN bucket = 0 THEN 'test' ELSE 'train' END AS split
  FROM (SELECT DISTINCT client_ip FROM model_rows) c,
       LATERAL (SELECT ('0x' || substr(md5('12345:' || c.client_ip), 1, 8))::UBIGINT % 10 AS bucket)
),
train_values AS (
  SELECT 'ssl_cipher' AS column_name, ssl_cipher AS value FROM model_rows JOIN splits USING (client_ip) WHERE split = 'train'
  UNION ALL SELECT 'ssl_protocol', ssl_protocol FROM model_rows JOIN splits USING (client_ip) WHERE split = 'train'
  UNION ALL SELECT 'req_url', req_url FROM model_rows JOIN splits USING (client_ip) WHERE split = 'train'
  UNION ALL SELECT 'user_agent', user_agent FROM model_rows JOIN splits USING (client_ip) WHERE split = 'train'
),
cat_index AS (
  SELECT column_name, value, frequency,
         row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS category_index
  FROM (SELECT column_name, value, count(*) AS frequency FROM train_values GROUP BY ALL)
),
cat_sizes AS (SELECT column_name, count(*) AS n FROM cat_index GROUP BY column_name),
cells AS (
  SELECT create_ts, req_url, number_req,
         CAST((epoch(create_ts) - epoch(TIMESTAMP '2015-07-22 00:00:00')) / 60 AS DOUBLE) AS minutes,
         number_req AS label
  FROM (SELECT date_trunc('minute', create_date) AS create_ts, req_url, count(*) AS number_req
        FROM events GROUP BY ALL)
),
dated AS (SELECT * FROM cells WHERE create_ts IS NOT NULL),
line AS (
  SELECT coalesce(regr_slope(label, minutes), 0) AS slope,
         avg(label) - coalesce(regr_slope(label, minutes), 0) * avg(minutes) AS intercept
  FROM dated
),
detrended AS (
  SELECT d.*, l.intercept + l.slope * d.minutes AS prediction,
         d.minutes - (l.intercept + l.slope * d.minutes) AS close_detrend
  FROM dated d, line l
),
per_minute AS (SELECT create_ts, sum(number_req) AS n FROM dated GROUP BY create_ts),
minute_totals AS (
  SELECT g.create_ts, CAST(coalesce(p.n, 0) AS BIGINT) AS number_req,
         CAST(coalesce(p.n, 0) / 60 AS DOUBLE) AS requests_per_sec,
         CAST((epoch(g.create_ts) - epoch(TIMESTAMP '2015-07-22 00:00:00')) / 60 AS DOUBLE) AS minutes
  FROM (SELECT unnest(generate_series((SELECT min(create_ts) FROM per_minute),
                                      (SELECT max(create_ts) FROM per_minute), INTERVAL 1 MINUTE)) AS create_ts) g
  LEFT JOIN per_minute p USING (create_ts)
)

,
-- The archive as stored, and the store after upserting every delivered file:
-- archive rows of files that were not delivered again, plus all parsed lines.
archive_rows AS (
  SELECT value, time_created, elb, client_ip, client_port, backend_ip, backend_port,
         request_processing_time, backend_processing_time, response_processing_time,
         elb_status_code, backend_status_code, received_bytes, sent_bytes,
         request, user_agent, ssl_cipher, ssl_protocol,
         source_file, (batch_hour AT TIME ZONE 'UTC') AS batch_hour
  FROM request_archive
),
store AS (
  SELECT * FROM archive_rows a
  WHERE NOT EXISTS (SELECT 1 FROM access_lines l WHERE l.source_file = a.source_file)
  UNION ALL
  SELECT value, time_created, elb, client_ip, client_port, backend_ip, backend_port,
         request_processing_time, backend_processing_time, response_processing_time,
         elb_status_code, backend_status_code, received_bytes, sent_bytes,
         request, user_agent, ssl_cipher, ssl_protocol, source_file, batch_hour
  FROM requests
),
store_events AS (
  SELECT *,
         CASE WHEN year(try_cast(time_created AS TIMESTAMP)) >= 1
              THEN try_cast(time_created AS TIMESTAMP) END AS create_date,
         regexp_extract(request, '^(\S+) (\S+) (\S+)$', 2) AS req_url
  FROM store
),
store_timeline AS (
  SELECT value, time_created, elb, client_ip, client_port, backend_ip, backend_port,
         request_processing_time, backend_processing_time, response_processing_time,
         elb_status_code, backend_status_code, received_bytes, sent_bytes,
         request, user_agent, ssl_cipher, ssl_protocol,
         min(create_date) OVER (PARTITION BY client_ip) AS min_date, create_date, req_url,
         CAST(floor(epoch(create_date)) - floor(epoch(min(create_date) OVER (PARTITION BY client_ip))) AS BIGINT) AS elapsed_sec,
         source_file, batch_hour
  FROM store_events
),
archive_events AS (
  SELECT *,
         CASE WHEN year(try_cast(time_created AS TIMESTAMP)) >= 1
              THEN try_cast(time_created AS TIMESTAMP) END AS create_date,
         regexp_extract(request, '^(\S+) (\S+) (\S+)$', 2) AS req_url
  FROM archive_rows
),
archive_timeline AS (
  SELECT value, time_created, elb, client_ip, client_port, backend_ip, backend_port,
         request_processing_time, backend_processing_time, response_processing_time,
         elb_status_code, backend_status_code, received_bytes, sent_bytes,
         request, user_agent, ssl_cipher, ssl_protocol,
         min(create_date) OVER (PARTITION BY client_ip) AS min_date, create_date, req_url,
         CAST(floor(epoch(create_date)) - floor(epoch(min(create_date) OVER (PARTITION BY client_ip))) AS BIGINT) AS elapsed_sec
  FROM archive_events
)

WITH reparsed AS (
  SELECT *, regexp_extract(value, '^(\S+) (\S+) (\S+):(\S+) (\S+):(\S+) (\S+) (\S+) (\S+) (\S+) (\S+) (\S+) (\S+) "([^"]*)" "([^"]*)" (\S+) (\S+)$',
           ['time_created', 'elb', 'client_ip', 'client_port', 'backend_ip', 'backend_port',
            'request_processing_time', 'backend_processing_time', 'response_processing_time',
            'elb_status_code', 'backend_status_code', 'received_bytes', 'sent_bytes',
            'request', 'user_agent', 'ssl_cipher', 'ssl_protocol']) AS p
  FROM request_archive
)
SELECT source_file, (batch_hour AT TIME ZONE 'UTC') AS batch_hour, count(*) AS rows,
       count(*) FILTER (WHERE time_created IS DISTINCT FROM p.time_created OR elb IS DISTINCT FROM p.elb
         OR client_ip IS DISTINCT FROM p.client_ip OR client_port IS DISTINCT FROM p.client_port
         OR backend_ip IS DISTINCT FROM p.backend_ip OR backend_port IS DISTINCT FROM p.backend_port
         OR request_processing_time IS DISTINCT FROM p.request_processing_time
         OR backend_processing_time IS DISTINCT FROM p.backend_processing_time
         OR response_processing_time IS DISTINCT FROM p.response_processing_time
         OR elb_status_code IS DISTINCT FROM p.elb_status_code
         OR backend_status_code IS DISTINCT FROM p.backend_status_code
         OR received_bytes IS DISTINCT FROM p.received_bytes OR sent_bytes IS DISTINCT FROM p.sent_bytes
         OR request IS DISTINCT FROM p.request OR user_agent IS DISTINCT FROM p.user_agent
         OR ssl_cipher IS DISTINCT FROM p.ssl_cipher OR ssl_protocol IS DISTINCT FROM p.ssl_protocol) AS mismatched_rows,
       count(*) FILTER (WHERE time_created IS NULL OR elb IS NULL OR client_ip IS NULL OR client_port IS NULL
         OR backend_ip IS NULL OR backend_port IS NULL OR request_processing_time IS NULL
         OR backend_processing_time IS NULL OR response_processing_time IS NULL
         OR elb_status_code IS NULL OR backend_status_code IS NULL OR received_bytes IS NULL
         OR sent_bytes IS NULL OR request IS NULL OR user_agent IS NULL OR ssl_cipher IS NULL
         OR ssl_protocol IS NULL) AS null_field_rows
FROM reparsed GROUP BY source_file, batch_hour

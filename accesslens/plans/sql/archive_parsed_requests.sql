-- uses: store_prelude
SELECT * FROM archive_rows
UNION ALL
SELECT value, time_created, elb, client_ip, client_port, backend_ip, backend_port,
       request_processing_time, backend_processing_time, response_processing_time,
       elb_status_code, backend_status_code, received_bytes, sent_bytes,
       request, user_agent, ssl_cipher, ssl_protocol, source_file, batch_hour
FROM requests

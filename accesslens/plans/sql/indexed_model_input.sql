, indexed AS (
  SELECT m.client_ip, s.split,
         CAST(coalesce(iu.category_index, (SELECT n FROM cat_sizes WHERE column_name = 'req_url')) AS DOUBLE) AS req_url_index,
         CAST(coalesce(ia.category_index, (SELECT n FROM cat_sizes WHERE column_name = 'user_agent')) AS DOUBLE) AS user_agent_index,
         CAST(coalesce(ic.category_index, (SELECT n FROM cat_sizes WHERE column_name = 'ssl_cipher')) AS DOUBLE) AS ssl_cipher_index,
         CAST(coalesce(ip.category_index, (SELECT n FROM cat_sizes WHERE column_name = 'ssl_protocol')) AS DOUBLE) AS ssl_protocol_index,
         m.*
  FROM model_rows m
  JOIN splits s USING (client_ip)
  LEFT JOIN cat_index iu ON iu.column_name = 'req_url' AND iu.value = m.req_url
  LEFT JOIN cat_index ia ON ia.column_name = 'user_agent' AND ia.value = m.user_agent
  LEFT JOIN cat_index ic ON ic.column_name = 'ssl_cipher' AND ic.value = m.ssl_cipher
  LEFT JOIN cat_index ip ON ip.column_name = 'ssl_protocol' AND ip.value = m.ssl_protocol
)
SELECT client_ip, split, req_url_index, user_agent_index, ssl_cipher_index, ssl_protocol_index,
       [request_processing_time, backend_processing_time, response_processing_time, elb_status_code,
        backend_status_code, received_bytes, sent_bytes, req_url_index, user_agent_index,
        ssl_cipher_index, ssl_protocol_index] AS features,
       num_unique_url_access, total_time_session
FROM indexed

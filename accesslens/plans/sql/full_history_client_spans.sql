-- uses: store_prelude
SELECT client_ip, count(*) AS requests, min(create_date) AS first_seen, max(create_date) AS last_seen,
       CAST(floor(epoch(max(create_date))) - floor(epoch(min(create_date))) AS BIGINT) AS total_time_session
FROM store_events GROUP BY client_ip

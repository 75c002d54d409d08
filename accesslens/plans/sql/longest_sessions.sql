SELECT CAST(row_number() OVER (ORDER BY total_time_session DESC, client_ip) AS INTEGER) AS rank,
       client_ip, total_time_session
FROM spans WHERE total_time_session IS NOT NULL
ORDER BY rank LIMIT 10

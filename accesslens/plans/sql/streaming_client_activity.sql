SELECT client_ip, requests, first_seen, last_seen, total_time_session FROM spans WHERE first_seen IS NOT NULL

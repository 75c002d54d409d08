SELECT client_ip, requests, num_unique_url_access, first_seen, last_seen, total_time_session, bad_time_rows FROM spans

SELECT client_ip, total_time_session FROM spans

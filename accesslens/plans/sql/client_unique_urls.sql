SELECT client_ip, num_unique_url_access FROM spans

SELECT DISTINCT client_ip, req_url FROM events

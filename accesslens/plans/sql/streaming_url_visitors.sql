SELECT req_url, count(DISTINCT client_ip) AS hits_session FROM events GROUP BY req_url

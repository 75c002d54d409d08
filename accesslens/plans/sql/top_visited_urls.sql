SELECT CAST(row_number() OVER (ORDER BY hits_session DESC, req_url) AS INTEGER) AS rank, req_url, hits_session
FROM (SELECT req_url, count(DISTINCT client_ip) AS hits_session FROM events GROUP BY req_url)
ORDER BY rank LIMIT 3

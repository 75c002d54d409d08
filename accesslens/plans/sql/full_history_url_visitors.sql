-- uses: store_prelude
SELECT req_url, count(DISTINCT client_ip) AS hits_session FROM store_events GROUP BY req_url

SELECT value, request,
       regexp_extract(request, '^(\S+) (\S+) (\S+)$', 1) AS method,
       regexp_extract(request, '^(\S+) (\S+) (\S+)$', 2) AS req_url,
       regexp_extract(request, '^(\S+) (\S+) (\S+)$', 3) AS protocol
FROM requests

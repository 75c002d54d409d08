, stats AS (SELECT avg(close_detrend) AS m, stddev_samp(close_detrend) AS s, count(*) AS n FROM detrended)
SELECT create_ts, minutes, number_req, req_url,
       CASE WHEN n < 2 OR s = 0 THEN 0.0 ELSE (close_detrend - m) / s END AS close_detrend_scale
FROM detrended, stats

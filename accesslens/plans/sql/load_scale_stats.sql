SELECT avg(close_detrend) AS mean, CASE WHEN count(*) < 2 THEN 0.0 ELSE stddev_samp(close_detrend) END AS std FROM detrended

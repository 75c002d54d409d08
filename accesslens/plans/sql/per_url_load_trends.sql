SELECT req_url, count(*) AS cells, regr_intercept(label, minutes) AS intercept,
       regr_slope(label, minutes) * 1440 AS slope_per_day
FROM dated GROUP BY req_url HAVING min(minutes) < max(minutes)

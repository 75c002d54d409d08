, tline AS (
  SELECT coalesce(regr_slope(number_req, minutes), 0) AS slope,
         avg(number_req) - coalesce(regr_slope(number_req, minutes), 0) * avg(minutes) AS intercept,
         max(create_ts) + INTERVAL 1 MINUTE AS create_ts, max(minutes) + 1 AS next_minutes
  FROM minute_totals
)
SELECT create_ts, intercept + slope * next_minutes AS predicted_requests,
       (intercept + slope * next_minutes) / 60 AS requests_per_sec, slope * 1440 AS slope_per_day
FROM tline

, numbered AS (SELECT create_ts, number_req, row_number() OVER (ORDER BY create_ts) - 1 AS k FROM minute_totals),
lines AS (
  SELECT create_ts, number_req, k, lag(number_req) OVER w AS previous_req,
         regr_slope(number_req, k) OVER earlier AS slope, regr_intercept(number_req, k) OVER earlier AS intercept
  FROM numbered
  WINDOW w AS (ORDER BY k), earlier AS (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT create_ts, number_req, intercept + slope * k AS predicted_requests, previous_req FROM lines WHERE k >= 2

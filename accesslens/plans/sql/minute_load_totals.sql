SELECT create_ts, number_req, requests_per_sec, minutes FROM minute_totals

SELECT create_ts, req_url, minutes, number_req, close_detrend, prediction FROM detrended

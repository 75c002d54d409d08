SELECT create_ts, req_url, minutes, label, prediction, label - prediction AS residual FROM detrended

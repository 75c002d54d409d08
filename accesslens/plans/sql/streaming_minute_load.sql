SELECT create_ts, req_url, number_req FROM dated

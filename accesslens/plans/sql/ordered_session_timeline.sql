SELECT * EXCLUDE (source_file, batch_hour) FROM timeline_full ORDER BY client_ip, time_created

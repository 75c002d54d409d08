SELECT value, time_created, create_date, create_date IS NOT NULL AS valid_time FROM events

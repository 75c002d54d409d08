SELECT CAST(avg(total_time_session) AS DOUBLE) AS avg_session_sec, count(total_time_session) AS sessions FROM spans

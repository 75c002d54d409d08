-- uses: store_prelude
, client_days AS (
  SELECT DISTINCT client_ip, CAST(create_date AS DATE) AS day FROM store_events WHERE create_date IS NOT NULL
),
cohorts AS (SELECT client_ip, min(day) AS cohort_day FROM client_days GROUP BY client_ip),
cohort_sizes AS (SELECT cohort_day, count(*) AS cohort_clients FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_offset, cohort_clients,
       count(*) AS active_clients, count(*) / cohort_clients AS retained_share
FROM client_days JOIN cohorts ON cohorts.client_ip IS NOT DISTINCT FROM client_days.client_ip JOIN cohort_sizes USING (cohort_day)
GROUP BY cohort_day, day, cohort_clients

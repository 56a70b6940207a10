WITH weeks AS (
  SELECT DISTINCT passenger_id, CAST(date_trunc('week', start_time) AS DATE) AS week FROM trips
  WHERE passenger_id IS NOT NULL AND start_time IS NOT NULL
), cohorts AS (SELECT passenger_id, MIN(week) AS cohort_week FROM weeks GROUP BY passenger_id),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, ANY_VALUE(cohort_size) AS cohort_size,
       COUNT(*) AS active_passengers, COUNT(*) / ANY_VALUE(cohort_size) AS active_share
FROM weeks JOIN cohorts USING (passenger_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week

SELECT min(timezone('UTC', start_time)) AS first_start, max(timezone('UTC', start_time)) AS last_start,
       count(start_time) AS timed_trips, count(*) - count(start_time) AS untimed_trips
FROM trips

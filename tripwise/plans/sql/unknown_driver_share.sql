WITH known AS (SELECT DISTINCT driver_id FROM drivers WHERE driver_id IS NOT NULL),
x AS (
    SELECT CAST(timezone('UTC', t.start_time) AS DATE) AS day, (k.driver_id IS NULL) AS unmatched
    FROM trips t LEFT JOIN known k ON t.driver_id = k.driver_id
    WHERE t.start_time IS NOT NULL
)
SELECT day, count(*) AS trips, sum(CASE WHEN unmatched THEN 1 ELSE 0 END) AS unmatched_trips,
       sum(CASE WHEN unmatched THEN 1 ELSE 0 END) / count(*) AS unmatched_share
FROM x GROUP BY day

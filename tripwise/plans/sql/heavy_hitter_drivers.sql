WITH c AS (SELECT coalesce(driver_id, 'unknown') AS driver_id, count(*) AS trips_estimate FROM trips GROUP BY 1),
n AS (SELECT count(*) AS n FROM trips)
SELECT driver_id, trips_estimate FROM c, n WHERE trips_estimate >= 0.01 * n.n

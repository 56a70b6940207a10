WITH recorded AS (
  SELECT driver_id, updated_at, max(vehicle_type) AS vehicle_type FROM drivers GROUP BY ALL
), newest AS (
  SELECT driver_id, vehicle_type FROM recorded QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY updated_at DESC) = 1
), t AS (
  SELECT driver_id, start_time, CASE WHEN isnan(distance_km) THEN 0 ELSE coalesce(distance_km, 0) END AS distance,
         CASE WHEN isnan(price) THEN 0 ELSE coalesce(price, 0) END AS price
  FROM trips
  WHERE start_time IS NOT NULL AND NOT coalesce(isinf(duration_min), false) AND NOT coalesce(isinf(distance_km), false)
    AND NOT coalesce(isinf(price), false)
)
SELECT t.start_time::DATE AS day, coalesce(n.vehicle_type, 'unknown') AS current_type,
       coalesce(r.vehicle_type, 'unknown') AS type_at_start, count(*) AS trip_count,
       sum(t.distance) AS total_distance, sum(t.price) AS total_revenue
FROM t LEFT JOIN newest n ON t.driver_id = n.driver_id
ASOF LEFT JOIN recorded r ON t.driver_id = r.driver_id AND t.start_time >= r.updated_at
GROUP BY ALL

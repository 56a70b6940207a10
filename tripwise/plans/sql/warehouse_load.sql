WITH recorded AS (
  SELECT driver_id, updated_at, max(vehicle_type) AS vehicle_type FROM drivers GROUP BY ALL
), versions AS (
  SELECT * FROM recorded
  WINDOW w AS (PARTITION BY driver_id ORDER BY updated_at)
  QUALIFY row_number() OVER w = 1 OR vehicle_type IS DISTINCT FROM lag(vehicle_type) OVER w
)
SELECT t.trip_id, t.start_time::DATE AS start_day, t.driver_id, v.updated_at AS version_from,
       coalesce(v.vehicle_type, 'unknown') AS vehicle_type, t.passenger_id, t.start_location_id, t.end_location_id, t.start_time,
       t.duration_min, t.distance_km, t.price, t.payment_type, t.arrival_ts
FROM (SELECT DISTINCT * FROM trips) t
ASOF LEFT JOIN versions v ON t.driver_id = v.driver_id AND t.start_time >= v.updated_at

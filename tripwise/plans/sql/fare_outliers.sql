WITH dim AS (
  SELECT driver_id, vehicle_type FROM drivers WHERE driver_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY updated_at DESC, vehicle_type DESC NULLS LAST) = 1
), priced AS (
  SELECT DISTINCT trip_id, COALESCE(vehicle_type, 'unknown') AS vehicle_type, price, FLOOR(distance_km) AS km
  FROM trips LEFT JOIN dim USING (driver_id) WHERE isfinite(price) AND isfinite(distance_km)
), usual AS (SELECT *, MEDIAN(price) OVER (PARTITION BY vehicle_type, km) AS usual_price FROM priced),
spread AS (SELECT *, MEDIAN(ABS(price - usual_price)) OVER (PARTITION BY vehicle_type, km) AS spread FROM usual)
SELECT trip_id, vehicle_type, price, usual_price, spread FROM spread WHERE ABS(price - usual_price) > 5 * spread

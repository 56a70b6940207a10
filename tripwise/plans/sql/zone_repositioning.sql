WITH t AS (
  SELECT DISTINCT trip_id, driver_id, start_location_id, end_location_id, epoch_us(start_time) AS s,
         epoch_us(start_time) + round(duration_min * 60000000)::BIGINT AS e
  FROM trips
  WHERE driver_id IS NOT NULL AND start_time IS NOT NULL AND isfinite(duration_min) AND round(duration_min * 60000000) > 0
), pairs AS (
  SELECT *, lead(s) OVER w AS next_s, lead(start_location_id) OVER w AS next_zone
  FROM t WINDOW w AS (PARTITION BY driver_id ORDER BY s, trip_id)
)
SELECT coalesce(end_location_id::VARCHAR, 'unknown') AS from_zone, coalesce(next_zone::VARCHAR, 'unknown') AS to_zone,
       count(*) AS moves, median(next_s - e) / 60000000 AS median_idle_minutes
FROM pairs WHERE next_s >= e GROUP BY ALL
